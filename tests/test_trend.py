"""Smoothed level and trend against a step per close."""

import datetime as dt
import math

import numpy as np
import pytest

from barflow.operators.trend import SPANS, TrendSmoother, trend_forecast
from barflow.plans import queries as q
from tests.conftest import data_dir


def smoothed(closes, level_span, trend_span):
    a, b = 2 / (level_span + 1), 2 / (trend_span + 1)
    level, trend, squares = closes[0], 0.0, 0.0
    for close in closes[1:]:
        predicted = level + trend
        squares += (close - predicted) ** 2
        before, level = level, predicted + a * (close - predicted)
        trend += b * (level - before - trend)
    return level, trend, squares


def test_blocks_equal_single_steps():
    closes = 40 + np.cumsum(np.random.default_rng(4).normal(size=500))
    pairs = [(a, b) for a in SPANS for b in SPANS]
    for n in (1, 2, 64, 65, 66, 500):
        state, squares = TrendSmoother(pairs).run(closes[:n])
        for pair, own, total in zip(pairs, state, squares):
            assert (*own, total) == pytest.approx(smoothed(closes[:n], *pair), rel=1e-8, abs=1e-8)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_best_spans_and_forecasts(spark, scale):
    bars, series = q.Tables(spark, data_dir(scale)).bars(), {}
    for r in bars.orderBy("date").collect():
        if r.close is not None and math.isfinite(r.close):
            series.setdefault(r.symbol, []).append(r.close)
    rows = {(r.symbol, r.horizon): r for r in trend_forecast(bars).collect()}
    assert rows.keys() == {(s, h) for s in series for h in range(1, 6)}
    for symbol, closes in series.items():
        tried = {(a, b): smoothed(closes, a, b) for a in SPANS for b in SPANS}
        row = rows[symbol, 5]
        level, trend, squares = tried[row.level_span, row.trend_span]
        assert squares <= min(t[2] for t in tried.values()) * (1 + 1e-9) + 1e-12
        assert row.forecast == pytest.approx(level + 5 * trend, rel=1e-9)
        assert row.rmse == (pytest.approx(math.sqrt(squares / (len(closes) - 1))) if len(closes) > 1 else None)


def test_equal_closes_and_single_close(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(100)]
    rows = [("FLAT", d, 10.1) for d in days] + [("NEW", days[0], 3.3), ("NONE", days[0], None)]  # made-up prices
    got = trend_forecast(spark.createDataFrame(rows, "symbol string, date date, close double")).collect()
    assert {(r.symbol, r.level_span, r.trend_span, r.rmse, r.forecast) for r in got} == {("FLAT", 1, 1, 0.0, 10.1), ("NEW", 1, 1, None, 3.3)}
    assert len(got) == 10
