"""Readers: ticker files, landed files in other formats, universe rules."""

import json

from barflow import schemas
from barflow.sources import listed_symbols, read_feed, read_ticker_map, symbol_universe
from tests.conftest import data_dir


def test_ticker_map_file(spark, tmp_path):
    path = tmp_path / "tickers.json"
    # Made-up ticker list in the position -> ticker layout, with case and space noise.
    path.write_text(json.dumps({"ticker": {"0": "QQXA", "1": " zvbn", "2": "KWLT\t",
                                           "3": "qqxa", "4": ""}}))
    rows = read_ticker_map(spark, str(path))
    assert sorted(r.symbol for r in listed_symbols(rows).collect()) == ["KWLT", "QQXA", "ZVBN"]
    universe = {r.symbol: (r.lists, r.entries) for r in symbol_universe(rows).collect()}
    assert universe["QQXA"] == (1, 2)


def test_feed_landed_as_csv_or_json_reads_the_same(spark, tmp_path):
    feed = read_feed(spark, f"{data_dir('sf0.01')}/feed.parquet").where("symbol LIKE 'X%' OR symbol LIKE 'a%'")
    feed.write.option("header", "true").csv(str(tmp_path / "csv"))
    feed.write.json(str(tmp_path / "json"))
    expected = sorted(map(repr, feed.collect()))
    for fmt in ("csv", "json"):
        back = read_feed(spark, str(tmp_path / fmt), fmt=fmt)
        assert back.schema == schemas.FEED
        assert sorted(map(repr, back.collect())) == expected, fmt


def test_jdbc_write_refuses_nan_before_connecting(spark):
    import pytest

    from barflow.sources.jdbc import nan_cells, write_jdbc
    df = spark.createDataFrame([("A", 1.0), ("B", float("nan")), ("C", None)], "symbol string, close double")
    assert nan_cells(df).first().asDict() == {"close": 1}
    # The URL names no reachable database: the refusal must come first.
    with pytest.raises(ValueError, match="NaN"):
        write_jdbc(df, "jdbc:unreachable:test", "bars", {})


def test_zoned_vendor_timestamps_use_the_exchange_clock(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from barflow.operators.ingest import conform_bars
    # Made-up line stamped 2026-03-03 02:00 UTC: still 2 March in New York.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        feed = spark.createDataFrame([(1, 0, "abc", dt.datetime(2026, 3, 3, 2, 0), 1.0, 1.0, 1.0, 1.0, 5,
                                       0.0, 0.0, dt.datetime(2026, 3, 3, 7, 0))], schemas.FEED)
        zoned = feed.withColumn("Date", F.to_timestamp(F.col("Date").cast("string")))
        assert conform_bars(zoned, "America/New_York").first().date == dt.date(2026, 3, 2)
        assert conform_bars(feed).first().date == dt.date(2026, 3, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
