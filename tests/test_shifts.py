"""Level shifts against a search through all segmentations."""

import math

import numpy as np
import pytest

from barflow.operators.shifts import best_cuts, change_points
from barflow.plans import queries as q
from tests.conftest import data_dir


def cheapest(values, penalty, least):
    """The lowest cost over all segmentations, and its fewest cuts, without leaving any place out."""
    best, apart = {0: (-penalty, -1)}, values - values.mean()
    sums, squares = ([0.0, *np.cumsum(x).tolist()] for x in (apart, apart ** 2))
    for end in range(least, len(values) + 1):
        ways = [(best[b][0] + penalty + squares[end] - squares[b] - (sums[end] - sums[b]) ** 2 / (end - b), best[b][1] + 1)
                for b in best if end - b >= least]
        if ways:
            low = min(w[0] for w in ways)
            best[end] = (low, min(c for w, c in ways if w <= low + 1e-9))
    return best[len(values)]


def paid(values, begins, penalty):
    ends = [*begins[1:], len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(begins, ends)) + penalty * (len(begins) - 1)


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_cheapest(seed):
    random = np.random.default_rng(seed)
    levels = np.repeat(random.normal(scale=2, size=6), random.integers(3, 60, 6))
    values = levels + random.normal(scale=random.choice([0.0, 0.3, 1.0]), size=len(levels))
    for least, penalty in ((3, 2.0), (10, 0.1), (20, 8.0)):
        if len(values) >= 2 * least:
            begins = best_cuts(values, penalty, least)
            cost, cuts = cheapest(values, penalty, least)
            assert min(np.diff([*begins, len(values)])) >= least
            assert paid(values, begins, penalty) == pytest.approx(cost, abs=1e-8) and len(begins) - 1 == cuts


def test_level_series_is_one_run():
    assert best_cuts(np.full(200, 0.1), 0.0) == [0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runs_of_stored_bars(spark, scale):
    bars, series = q.Tables(spark, data_dir(scale)).bars(), {}
    for r in bars.orderBy("date").collect():
        prices = [r.open, r.high, r.low, r.close]
        if None in prices or r.volume is None or not all(map(math.isfinite, prices)) or min(prices) <= 0 or r.volume < 0:
            continue
        if r.low <= min(r.open, r.close) and r.high >= max(r.open, r.close):
            series.setdefault((r.symbol, "volatility"), []).append((r.date, math.log(r.high / r.low)))
            if r.volume:
                series.setdefault((r.symbol, "volume"), []).append((r.date, math.log(r.volume)))
    got = {}
    for r in change_points(bars).orderBy("start_date").collect():
        got.setdefault((r.symbol, r.series), []).append(r)
    assert got.keys() == series.keys()
    for key, rows in got.items():
        dates, values = [d for d, _ in series[key]], np.array([x for _, x in series[key]])
        begins = [dates.index(r.start_date) for r in rows]
        ends = [dates.index(r.end_date) + 1 for r in rows]
        assert begins == [0, *ends[:-1]] and ends[-1] == len(dates) and [r.bars for r in rows] == [b - a for a, b in zip(begins, ends)]
        assert [r.level for r in rows] == pytest.approx([values[a:b].mean() for a, b in zip(begins, ends)])
        if len(values) >= 40:
            penalty = (np.diff(values) ** 2).mean() * math.log(len(values))
            assert paid(values, begins, penalty) == pytest.approx(cheapest(values, penalty, 20)[0], abs=1e-8)
        else:
            assert len(rows) == 1
