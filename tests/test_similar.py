"""Similar stretches of prices against a search through all of them."""

import datetime as dt
import math

import numpy as np
import pytest

from barflow.operators.similar import similar_windows
from barflow.plans import queries as q
from tests.conftest import data_dir


def searched(bars, k=5):
    """Every stretch of every symbol, compared and taken one by one."""
    series = {}
    for r in sorted(bars, key=lambda r: (r.symbol, r.date)):
        series.setdefault(r.symbol, []).append((r.date, math.nan if r.close is None else r.close))
    usable = lambda closes: np.isfinite(closes).all() and len(set(closes)) > 1
    stretches = []
    for symbol, rows in series.items():
        closes = [c for _, c in rows]
        for end in range(59, len(rows) - 5):
            if usable(closes[end - 59:end + 1]):
                with np.errstate(all="ignore"):
                    change = np.float64(closes[end + 5]) / closes[end] - 1
                stretches.append((symbol, end, rows[end][0], rows[end + 5][0], closes[end - 59:end + 1], change))
    units = np.array([s[4] for s in stretches]).reshape(-1, 60)
    units = units - units.mean(1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    out = {}
    for symbol, rows in series.items():
        latest = [c for _, c in rows[-60:]]
        if len(latest) < 60 or not usable(latest):
            continue
        own = np.array(latest) - np.mean(latest)
        likeness = units @ (own / np.linalg.norm(own))
        taken = []
        for i in np.argsort(-likeness, kind="stable"):
            s = stretches[i]
            if s[3] < rows[-60][0] and all(s[0] != t[0] or abs(s[1] - t[1]) >= 60 for t in taken):
                taken.append(s)
                out[symbol, len(taken)] = (s[0], s[2], likeness[i], s[5] if np.isfinite(s[5]) else None)
            if len(taken) == k:
                break
    return out


def compared(frame, want):
    got = {(r.symbol, r.rank): (r.match_symbol, r.match_date, r.similarity, r.next_change) for r in frame.collect()}
    assert got.keys() == want.keys() and got
    for key, (symbol, date, likeness, change) in want.items():
        assert got[key][2] == pytest.approx(likeness, abs=1e-9), key
        assert got[key][:2] == (symbol, date) and got[key][3] == (None if change is None else pytest.approx(change)), key


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_equal_a_full_search(spark, scale):
    bars = q.Tables(spark, data_dir(scale)).bars()
    want = searched(bars.collect())
    if want:
        compared(similar_windows(bars), want)
    else:  # series this short leave no room for earlier stretches
        assert similar_windows(bars).count() == 0


def test_made_up_series_and_scaling(spark):
    random, rows = np.random.default_rng(8), []
    for n, symbol in enumerate(["AAA", "BBB", "CCC", "DDD", "FLAT", "NEW"]):  # made-up prices
        closes = 50 + np.cumsum(random.normal(size=[900, 400, 200, 130, 300, 40][n]))
        closes = np.full(300, 7.0) if symbol == "FLAT" else closes
        closes[20:22] = math.nan
        rows += [(symbol, dt.date(2020, 1, 1) + dt.timedelta(days=900 - len(closes) + i), float(c)) for i, c in enumerate(closes)]
    schema = "symbol string, date date, close double"
    bars = spark.createDataFrame(rows, schema)
    want = searched(bars.collect())
    assert {s for s, _ in want} == {"AAA", "BBB", "CCC", "DDD"}
    compared(similar_windows(bars), want)
    compared(similar_windows(spark.createDataFrame([(s, d, c * 8 if s == "BBB" else c) for s, d, c in rows], schema)), want)
