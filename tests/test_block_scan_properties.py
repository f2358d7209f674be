"""The block scan equals the sequential recurrence on random series."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.operators import indicators as ind

closes = st.lists(st.one_of(st.none(), st.just(float("nan")),
                            st.floats(min_value=0.01, max_value=1e4, allow_nan=False)),
                  min_size=0, max_size=60)


def _ema(xs, span):
    e, out = None, []
    for x in xs:
        if x is not None and not math.isnan(x):
            e = x if e is None else e + 2.0 / (span + 1) * (x - e)
        out.append(e)
    return out


@settings(max_examples=8, deadline=None)
@given(closes, st.integers(min_value=2, max_value=40), st.integers(min_value=2, max_value=9))
def test_block_scan_matches_recurrence(spark, xs, span, block_rows):
    # Made-up closes, with missing and NaN values mixed in.
    rows = [("A", dt.date(2000, 1, 1) + dt.timedelta(days=i), x, 1) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, volume long")
    got = ind.compute_indicators(df, spans=(span,), macd_spans=None, sma_rows=None, volume_lag=None,
                                 block_rows=block_rows).orderBy("date").collect()
    for row, expected in zip(got, _ema(xs, span)):
        value = row[f"ema_{span}"]
        if expected is None:
            assert value is None
        else:
            assert math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
