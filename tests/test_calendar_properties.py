"""Calendar arithmetic agrees with a day-by-day count on random dates."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.functions import trading_days_between


def _trading(d):
    return d.weekday() < 5 and (d.month, d.day) not in {(1, 1), (7, 4), (12, 25)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1960, 1, 1), dt.date(2090, 12, 31)),
                          st.integers(min_value=1, max_value=3000)), min_size=20, max_size=60))
def test_trading_days_between_matches_day_by_day(spark, pairs):
    rows = [(a, a + dt.timedelta(days=gap)) for a, gap in pairs]
    df = spark.createDataFrame(rows, "a date, b date").select(
        "a", "b", trading_days_between("a", "b").alias("n"))
    for r in df.collect():
        expected = sum(_trading(r.a + dt.timedelta(days=k)) for k in range(1, (r.b - r.a).days))
        assert r.n == expected, (r.a, r.b)
