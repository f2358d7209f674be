"""Approximate reports stay within their stated error; selection finds planted signal."""

import datetime as dt
import math
import random

import duckdb
import pytest

from barflow.operators import forecast
from barflow.plans import queries as q
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_close_quantiles_rank_bound(spark, scale):
    tables = data_dir(scale)
    con = duckdb.connect()
    closes = {}
    for sym, close in con.execute(
            f"SELECT symbol, close FROM '{tables}/daily_bars.parquet' WHERE close IS NOT NULL").fetchall():
        if not math.isnan(close):
            closes.setdefault(sym, []).append(close)
    got = {r.symbol: r for r in q.approx_close_quantiles(spark, tables).collect()}
    assert got.keys() == closes.keys()
    for sym, values in closes.items():
        values.sort()
        n = len(values)
        assert got[sym].n == n
        for qv, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[sym][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (sym, col, v)
            assert min(abs(r - qv * n) for r in ranks) <= 0.01 * n + 1, (sym, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_symbol_counts_error_bound(spark, scale):
    tables = data_dir(scale)
    exact = dict(duckdb.connect().execute(
        f"""SELECT CAST(date_trunc('month', CAST("Date" AS DATE)) AS DATE) AS m, count(DISTINCT upper(trim(symbol)))
            FROM '{tables}/feed.parquet' GROUP BY 1""").fetchall())
    rows = dict(duckdb.connect().execute(
        f"""SELECT CAST(date_trunc('month', CAST("Date" AS DATE)) AS DATE), count(*) FROM '{tables}/feed.parquet'
            GROUP BY 1""").fetchall())
    got = q.approx_symbol_counts(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.rows == rows[r.month]
        assert abs(r.approx_symbols - exact[r.month]) <= 0.05 * exact[r.month] + 1


def test_forward_select_finds_planted_features(spark):
    # Made-up indicator table: the next close depends on f2 and f4 only.
    rnd = random.Random(4)
    rows = []
    for sym in ("AAA", "BBB"):
        f = [[rnd.gauss(0, 1) for _ in range(4)] for _ in range(400)]
        for t in range(400):
            nxt = 3 * f[t][1] - 2 * f[t][3] + rnd.gauss(0, 0.01) if t + 1 < 400 else 0.0
            rows.append((sym, dt.date(2020, 1, 1) + dt.timedelta(days=t), *f[t], nxt))
    df = spark.createDataFrame(rows, "symbol string, date date, f1 double, f2 double, f3 double, "
                                     "f4 double, next_close double")
    # The selection models the next row's close: shift the planted target into 'close'.
    from pyspark.sql import Window, functions as F
    w = Window.partitionBy("symbol").orderBy("date")
    df = df.withColumn("close", F.lag("next_close").over(w)).where("close IS NOT NULL")
    steps = forecast.forward_select(df, ["f1", "f2", "f3", "f4"]).orderBy("symbol", "step").collect()
    for sym in ("AAA", "BBB"):
        chosen = [r.feature for r in steps if r.symbol == sym]
        assert chosen[0] == "(intercept)"
        assert set(chosen[1:3]) == {"f2", "f4"}, chosen
        errors = [r.holdout_rmse for r in steps if r.symbol == sym]
        assert errors == sorted(errors, reverse=True)
        assert errors[2] < 0.05


def test_psi_between_two_samples_by_hand(spark):
    from barflow.operators.drift import psi_between
    # Made-up samples: baseline spread evenly over [0, 10), current piled up high.
    base = [("A", float(v)) for v in range(10)] + [("A", None)]
    cur = [("A", 9.5), ("A", 9.9), ("A", 12.0), ("A", -3.0)]
    b = spark.createDataFrame(base, "symbol string, x double")
    c = spark.createDataFrame(cur, "symbol string, x double")
    row = psi_between(b, c, ["symbol"], ["x"]).first()
    assert (row.baseline_rows, row.current_rows) == (10, 4)
    # Baseline range [0, 9]: bins of width 0.9; 9.5, 9.9 and 12 land in bin 9, -3 in bin 0.
    shares_b = [0.1] * 10
    shares_c = [0.25] + [0.0] * 8 + [0.75]
    expected = sum((max(c_, 1e-6) - b_) * math.log(max(c_, 1e-6) / b_) for b_, c_ in zip(shares_b, shares_c))
    assert math.isclose(row.psi, expected, rel_tol=1e-12)


def test_multi_feature_forecast_recovers_planted_coefficients(spark):
    # Made-up series where the next close is an exact linear function of two columns.
    rnd = random.Random(9)
    rows, close = [], 50.0
    for t in range(300):
        x1, x2 = rnd.gauss(0, 1), rnd.gauss(0, 1)
        rows.append(("AAA", dt.date(2020, 1, 1) + dt.timedelta(days=t), close, x1, x2))
        close = 2.0 + 0.5 * x1 - 1.5 * x2
    df = spark.createDataFrame(rows, "symbol string, date date, close double, x1 double, x2 double")
    fits = {r.horizon: r for r in forecast.linear_forecast_on(df, ["x1", "x2"], horizons=(1, 2)).collect()}
    assert fits[1].n_train == 299 and fits[2].n_train == 298
    assert all(abs(a - b) < 1e-8 for a, b in zip(fits[1].coefficients, [2.0, 0.5, -1.5]))
    last = rows[-1]
    assert abs(fits[1].forecast - (2.0 + 0.5 * last[3] - 1.5 * last[4])) < 1e-8
    cut = forecast.linear_forecast_on(df, ["x1", "x2"], horizons=(1,), cutoff=dt.date(2020, 2, 1)).first()
    assert cut.n_train == 30


def test_psi_with_an_empty_side_is_null_not_an_error(spark):
    from barflow.operators.drift import data_drift
    # Made-up bars: the last 60 volumes are all NULL, so the current side is empty.
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0,
             (i % 7) if i < 40 else None, None, None) for i in range(100)]
    from barflow import schemas
    out = data_drift(spark.createDataFrame(rows, schemas.BARS)).first()
    assert (out.baseline_rows, out.current_rows, out.psi) == (40, 0, None)
