"""Fits against direct least squares; adjusted closes and odd values by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions import canonical_symbol
from barflow.operators import indicators, quality
from barflow.operators.ingest import trading_date
from barflow.plans import queries as q
from tests.conftest import data_dir


def _bar(symbol, day, close, volume=100):
    stamp = dt.datetime(2026, 2, 1)
    return (symbol, dt.date(2026, 1, day), close, close, close, close, volume, stamp, stamp)


def test_forecast_matches_direct_least_squares(spark):
    tables = data_dir("sf0.001")
    columns = ["close", "ema_10", "ema_26", "sma_20", "std_20", "rsi_14", "volume_change_perc"]
    rows = indicators.extended_features(q.Tables(spark, tables).bars()).toPandas().sort_values(["symbol", "date"])
    found = {r.symbol: r for r in q.linear_forecast_features(spark, tables).where("horizon = 1").collect()}
    checked = 0
    for symbol, own in rows.groupby("symbol"):
        x = own[columns].astype(float).assign(target=own["close"].shift(-1))
        fit = x.dropna()
        if len(fit) < 3 * len(columns):
            continue
        design = np.column_stack([np.ones(len(fit)), fit[columns]])
        scale = np.abs(design).max(0)
        beta = np.linalg.lstsq(design / scale, fit["target"], rcond=None)[0] / scale
        last = x[columns].dropna().iloc[-1]
        assert found[symbol].forecast == pytest.approx(beta @ [1.0, *last], rel=1e-5), symbol
        checked += 1
    assert checked > 5


def test_forward_select_covers_short_series(spark):
    tables = data_dir("sf0.001")
    steps = q.forward_select(spark, tables).groupBy("symbol").agg(F.min("step").alias("first"), F.max("train_rows").alias("n"))
    found = {r.symbol: r for r in steps.collect()}
    assert min(r.n for r in found.values()) < 30 and all(r.first == 0 for r in found.values())


def test_adjusted_close_by_hand(spark):
    # Made-up bars and vendor lines: one dividend of 2, delivered twice; one too large to count.
    nan = float("nan")
    bars = spark.createDataFrame([_bar("AAA", 5, 100.0), _bar("AAA", 6, nan), _bar("AAA", 7, 99.0), _bar("BBB", 5, 1.0),
                                  _bar("BBB", 6, None)], schemas.BARS)
    line = lambda n, symbol, day, paid: (n, 0, symbol, dt.datetime(2026, 1, day), 1.0, 1.0, 1.0, 1.0, 1, paid, 0.0,
                                         dt.datetime(2026, 1, 10 + n))
    feed = spark.createDataFrame([line(1, "aaa ", 7, 2.0), line(2, "AAA", 7, 5.0), line(3, "AAA", 9, 1.0),
                                  line(4, "BBB", 6, 3.0)], schemas.FEED)
    got = {(r.symbol, r.date.day): r.adj_close for r in quality.adjusted_close(bars, feed).collect()}
    assert math.isnan(got.pop(("AAA", 6)))
    assert got == {("AAA", 5): pytest.approx(98.0), ("AAA", 7): 99.0, ("BBB", 5): 1.0, ("BBB", 6): None}


def test_odd_values(spark):
    one = spark.range(1)
    assert one.select(canonical_symbol(F.lit("\t abcd-b\n"))).first()[0] == "ABCD-B"
    most = 2 ** 63 - 1
    bars = spark.createDataFrame([_bar("AAA", 5, 1.0, -most), _bar("AAA", 6, 1.0, most)], schemas.BARS)
    changes = indicators.all_features(bars).orderBy("date").select("volume_change_perc").collect()
    assert changes[1][0] == pytest.approx(-200.0)


def test_trading_date_is_the_exchange_s_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        stamped = spark.sql("SELECT timestamp'2026-03-04 05:00:00Z' - interval 1 hour AS at")  # 23:00 the day before
        day = stamped.select(trading_date("at", stamped.schema["at"].dataType, "America/New_York")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2026, 3, 3)
