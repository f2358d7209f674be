"""Reports from daily summaries against exact values."""

import math

import pytest

from barflow.operators import indicators, periods
from barflow.plans import queries as q
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_stay_within_their_bounds(spark, scale):
    tables = data_dir(scale)
    exact = {(r[0], r[1]): r[2:] for r in duck(tables).execute(f"""
        SELECT unit, CAST(date_trunc(unit, r.date) AS DATE), count(*), count(DISTINCT symbol),
               list_sort(list(ret_1) FILTER (WHERE ret_1 IS NOT NULL))
        FROM ({indicators.RETURNS_SQL}) r, (SELECT unnest(['month', 'quarter', 'year']) AS unit) u GROUP BY 1, 2""").fetchall()}
    got = q.profile_any_period(spark, tables).collect()
    assert len(got) == len(exact) > 3
    for row in got:
        rows, symbols, values = exact[row.unit, row.start]
        values = values or []
        assert (row.rows, row.n) == (rows, len(values))
        assert abs(row.approx_symbols - symbols) <= 0.05 * symbols + 1
        for name, share in periods.QUANTILES.items():
            if not values:
                assert row[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, row[name], rel_tol=1e-12, abs_tol=1e-15)]
            assert ranks and min(abs(r - share * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_new_days_leave_stored_ones_alone(spark, tmp_path):
    bars, store = q.Tables(spark, data_dir("sf0.001")).bars(), str(tmp_path / "days")
    dates = sorted(r.date for r in bars.select("date").distinct().collect())
    earlier = bars.where(periods.F.col("date") < dates[len(dates) // 2])
    before = {r.date: r for r in periods.store_new_days(earlier, store).collect()}
    after = {r.date: r for r in periods.store_new_days(bars, store).collect()}
    assert 0 < len(before) < len(after) == len(dates)
    assert all(after[d] == r for d, r in before.items())
    assert periods.store_new_days(bars, store).count() == len(after)


def test_not_a_number_comes_after_all_numbers(spark):
    inf = float("inf")
    closes = {"A": [1.0, 2.0], "B": [inf, inf], "C": [inf, inf]}
    bars = spark.createDataFrame([(s, f"2026-01-0{i + 1}", c) for s, cs in closes.items() for i, c in enumerate(cs)],
                                 "symbol string, date string, close double").withColumn("date", periods.F.to_date("date"))
    row = periods.profile_periods(periods.daily_summaries(bars), ["year"]).first()
    assert row.n == 3 and row.p05 == 1.0 and math.isnan(row.p50) and math.isnan(row.p95)
