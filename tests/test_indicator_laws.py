"""Indicator values on hand-made series, and the laws they must obey."""

import datetime as dt
import math
import random

import pytest

from barflow import schemas
from barflow.operators import indicators as ind

D0 = dt.date(2024, 1, 1)
NAN = float("nan")


def bars(spark, rows):
    """rows: (symbol, day offset, close, volume)."""
    data = [(s, D0 + dt.timedelta(days=d), c, v) for s, d, c, v in rows]
    return spark.createDataFrame(data, "symbol string, date date, close double, volume long")


def by_key(df):
    return {(r.symbol, r.date): r.asDict() for r in df.collect()}


def close_enough(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def assert_same(left, right, cols=schemas.FEATURE_COLUMNS[2:]):
    assert left.keys() == right.keys()
    for k in left:
        for c in cols:
            assert close_enough(left[k][c], right[k][c]), (k, c, left[k][c], right[k][c])


SIX = [10, 11, 12, 11, 13, 13]
SIX_VOL = [100, 150, 0, 200, 200, 50]
# Expected values computed from the definitions by hand (6 decimals).
SIX_EXPECTED = [
    (10.0, 10.0, 10.0, 0.0, 10.0, None, None, None, None, None),
    (10.181818, 10.153846, 10.074074, 0.079772, 10.5, 0.707107, 11.914214, 9.085786, 100, 50.0),
    (10.512397, 10.437870, 10.216735, 0.221135, 11.0, 1.0, 13.0, 9.0, 150, -100.0),
    (10.601052, 10.524351, 10.274755, 0.249597, 11.0, 0.816497, 12.632993, 9.367007, 0, None),
    (11.037224, 10.905220, 10.476625, 0.428596, 11.4, 1.140175, 13.680351, 9.119649, 200, 0.0),
    (11.394093, 11.227494, 10.663542, 0.563953, 11.666667, 1.211060, 14.088787, 9.244546, 200, -75.0),
]


def test_six_bar_golden_vector(spark):
    df = bars(spark, [("A", i, float(c), v) for i, (c, v) in enumerate(zip(SIX, SIX_VOL))])
    got = ind.all_features(df).orderBy("date").collect()
    cols = ["ema_10", "ema_12", "ema_26", "macd", "sma_20", "std_20", "upper_band", "lower_band",
            "prev_volume", "volume_change_perc"]
    for row, exp in zip(got, SIX_EXPECTED):
        for c, e in zip(cols, exp):
            if e is None:
                assert row[c] is None, (c, row[c])
            else:
                assert abs(row[c] - e) < 1e-6, (c, row[c], e)


def test_ramp_golden_vector(spark):
    df = bars(spark, [("A", i, float(i + 1), 1) for i in range(25)])
    got = {r.close: r for r in ind.all_features(df).collect()}
    expected = {
        19: (14.621481, 13.771926, 9.628113, 4.143813, 10.0, 5.627314, 21.254629, -1.254629),
        20: (15.599394, 14.730091, 10.396401, 4.333690, 10.5, 5.916080, 22.332160, -1.332160),
        21: (16.581322, 15.694693, 11.181853, 4.512840, 11.5, 5.916080, 23.332160, -0.332160),
        25: (20.536443, 19.599804, 14.471242, 5.128562, 15.5, 5.916080, 27.332160, 3.667840),
    }
    cols = ["ema_10", "ema_12", "ema_26", "macd", "sma_20", "std_20", "upper_band", "lower_band"]
    for close, exp in expected.items():
        for c, e in zip(cols, exp):
            assert abs(got[float(close)][c] - e) < 1e-6, (close, c)


def test_missing_closes_carry_the_ema(spark):
    df = bars(spark, [("A", 0, None, 1), ("A", 1, 10.0, 1), ("A", 2, NAN, 1), ("A", 3, 20.0, 1)])
    got = [r.ema_3 for r in ind.ema(df, span=3, output="ema_3").orderBy("date").collect()]
    assert got[0] is None and got[1:] == [10.0, 10.0, 15.0]


def test_empty_input_keeps_the_schema(spark):
    out = ind.extended_features(bars(spark, []))
    assert out.count() == 0
    assert out.columns == [*schemas.FEATURE_COLUMNS, "rsi_14", "ret_1"]


def _random_rows(seed, symbols=4, length=700):
    """Made-up random-walk closes with missing, NaN and zero/NULL volumes mixed in."""
    rnd = random.Random(seed)
    rows = []
    for s in range(symbols):
        price = 50.0
        for d in range(length):
            price = max(0.5, price + rnd.gauss(0, 1))
            r = rnd.random()
            close = None if r < 0.03 else NAN if r < 0.05 else round(price, 2)
            vol = None if r > 0.98 else 0 if r > 0.96 else rnd.randint(1, 10_000)
            rows.append((f"S{s}", d, close, vol))
    return rows


def test_order_partitioning_and_other_symbols_do_not_matter(spark):
    rows = _random_rows(7)
    base = by_key(ind.extended_features(bars(spark, rows)))
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    again = by_key(ind.extended_features(bars(spark, shuffled).repartition(7)))
    alone = by_key(ind.extended_features(bars(spark, [r for r in rows if r[0] == "S2"])))
    cols = [*schemas.FEATURE_COLUMNS[2:], "rsi_14", "ret_1"]
    assert_same(base, again, cols)
    assert_same({k: v for k, v in base.items() if k[0] == "S2"}, alone, cols)


def test_later_bars_never_change_earlier_rows(spark):
    rows = _random_rows(11, symbols=2, length=600)
    full = by_key(ind.extended_features(bars(spark, rows)))
    early = by_key(ind.extended_features(bars(spark, [r for r in rows if r[1] < 400])))
    cols = [*schemas.FEATURE_COLUMNS[2:], "rsi_14", "ret_1"]
    assert_same({k: v for k, v in full.items() if k in early}, early, cols)


@pytest.mark.parametrize("block_rows", [3, 16, 256])
def test_block_scan_equals_sequential_recurrence(spark, block_rows):
    rows = _random_rows(5, symbols=2, length=900)
    got = by_key(ind.compute_indicators(bars(spark, rows), spans=(2, 10, 26), macd_spans=None,
                                        sma_rows=None, volume_lag=None, block_rows=block_rows))
    for sym in ("S0", "S1"):
        states = {2: None, 10: None, 26: None}
        for _, d, c, _ in [r for r in rows if r[0] == sym]:
            key = (sym, D0 + dt.timedelta(days=d))
            for span in states:
                if c is not None and not math.isnan(c):
                    e = states[span]
                    states[span] = c if e is None else e + 2.0 / (span + 1) * (c - e)
                assert close_enough(got[key][f"ema_{span}"], states[span], 1e-12), (key, span)


def test_smoothing_factor_is_checked(spark):
    with pytest.raises(ValueError):
        ind.ema(bars(spark, [("A", 0, 1.0, 1)]), span=1).collect()


def _wilder(closes, period=14):
    """Sequential Wilder RSI over the usable closes; None elsewhere."""
    out = [None] * len(closes)
    idx = [i for i, c in enumerate(closes) if c is not None and not math.isnan(c)]
    vals = [closes[i] for i in idx]
    g = l_ = None
    for k in range(1, len(vals)):
        c = vals[k] - vals[k - 1]
        gain, loss = max(c, 0.0), max(-c, 0.0)
        if k < period:
            continue
        if k == period:
            ch = [vals[j] - vals[j - 1] for j in range(1, period + 1)]
            g = sum(max(x, 0.0) for x in ch) / period
            l_ = sum(max(-x, 0.0) for x in ch) / period
        else:
            g, l_ = g + (gain - g) / period, l_ + (loss - l_) / period
        out[idx[k]] = None if g + l_ == 0 else 100 * g / (g + l_)
    return out


@pytest.mark.parametrize("block_rows", [5, 64])
def test_rsi_block_scan_equals_wilder(spark, block_rows):
    rows = _random_rows(21, symbols=2, length=800)
    got = by_key(ind.compute_indicators(bars(spark, rows), spans=(), macd_spans=None, sma_rows=None,
                                        volume_lag=None, rsi_period=14, block_rows=block_rows))
    for sym in ("S0", "S1"):
        series = [r for r in rows if r[0] == sym]
        expected = _wilder([c for _, _, c, _ in series])
        for (_, d, _, _), e in zip(series, expected):
            assert close_enough(got[(sym, D0 + dt.timedelta(days=d))]["rsi_14"], e, 1e-10), (sym, d)
