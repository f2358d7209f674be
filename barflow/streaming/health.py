"""Hourly health of the vendor feed, as its lines arrive.

Spark's state store keeps the lines of the hour that is still open, counted by
symbol, response and date.  Once a line of a later hour has come, the finished
hour is reported and forgotten.  Whether a line came too late depends on all
earlier hours; of these, only the fetches that brought a symbol a later date
than any before are kept: at most one row per symbol and trading date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators.ingest import conform_bars
from barflow.operators.quality import broken_rule
from barflow.session import session_settings
from barflow.sources import append_rows, materialize, read_if_exists

PIECE = ["symbol", "delivery_id", "fetched_at", "date"]
#: A run over a long history keeps all its lines as state at first: more than fits an executor's heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _marked(feed: DataFrame) -> DataFrame:
    return conform_bars(feed).select(*PIECE, broken_rule().isNotNull().alias("bad"))


def _counted(marked: DataFrame, *hour: F.Column) -> DataFrame:
    return marked.groupBy(*hour, *PIECE).agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad"))


def finished_pieces(feed: DataFrame, lateness: str = "0 seconds") -> DataFrame:
    """Counted lines of a stream of landed lines, given out once their hour is over.

    The stream is in order of ``fetched_at``, but for ``lateness``.
    """
    hour = F.window("landed_time", "1 hour")
    # Watermarks start at 1970 and drop what is older, so all times are taken 2000 years later.
    later = F.col("fetched_at") + F.expr("INTERVAL 730485 DAYS")
    timed = _marked(feed).withColumn("landed_time", later.cast("timestamp"))
    return _counted(timed.withWatermark("landed_time", lateness), hour).drop("window")


def symbol_fetches(pieces: DataFrame, highs: DataFrame) -> DataFrame:
    """Per symbol and time of fetching: the latest date brought, and the latest brought before."""
    earlier = Window.partitionBy("symbol").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.select("symbol", "fetched_at", "date").unionByName(highs.select("symbol", "fetched_at", "date"))
            .groupBy("symbol", "fetched_at").agg(F.max("date").alias("latest"))
            .withColumn("before", F.max("latest").over(earlier)))


def hourly_health(pieces: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per hour: responses, symbols, lines, bad lines and lines too late for the daily refresh."""
    late = F.when(F.col("date") <= F.col("before"), F.col("lines")).otherwise(0)
    # Both sides grow with the feed, but Spark takes a stream's batch for small and would broadcast it.
    return (pieces.join(fetches.hint("merge"), ["symbol", "fetched_at"])
            .groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour"))
            .agg(F.countDistinct("delivery_id").alias("responses"), F.countDistinct("symbol").alias("symbols"),
                 F.sum("lines").alias("lines"), F.sum("bad").alias("bad_lines"), F.sum(late).alias("late_lines")))


def append_hours(pieces: DataFrame, sink: str) -> None:
    """Add the finished hours of one batch to the monitoring table, ``hours`` under ``sink``.

    A batch that is run again adds only the hours not stored yet, and what it
    repeats among the highest dates changes nothing.
    """
    pieces = materialize(pieces)
    first = pieces.agg(F.min("fetched_at")).first()[0]
    if first is None:
        return
    spark, begin = pieces.sparkSession, F.date_trunc("hour", F.lit(str(first)).cast("timestamp_ntz")).cast("timestamp_ntz")
    highs = read_if_exists(spark, f"{sink}/highs", schemas.FEED_HIGHS).where(F.col("fetched_at") < begin)
    fetches = materialize(symbol_fetches(pieces, highs))
    stored = read_if_exists(spark, f"{sink}/hours", schemas.FEED_HEALTH).where(F.col("hour") >= begin)
    append_rows(fetches.where((F.col("fetched_at") >= begin) & (F.col("before").isNull() | (F.col("latest") > F.col("before"))))
                .select("symbol", "fetched_at", F.col("latest").alias("date")), f"{sink}/highs")
    (hourly_health(pieces, fetches).join(stored.select("hour"), "hour", "left_anti")
     .write.mode("append").parquet(f"{sink}/hours"))


def monitor_feed(feed: DataFrame, landed: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Report every hour that is over, and go on from there when called again.

    ``feed`` streams the lines that ``landed`` reads as a table.  Returns the
    monitoring table with the hour still open, as it stands, which isn't stored.
    """
    with session_settings(feed.sparkSession, STATE_ON_DISK):  # a stream keeps the settings it started with
        query = (finished_pieces(feed).writeStream.foreachBatch(lambda pieces, _: append_hours(pieces, sink))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    hours = read_if_exists(landed.sparkSession, f"{sink}/hours", schemas.FEED_HEALTH)
    highs = read_if_exists(landed.sparkSession, f"{sink}/highs", schemas.FEED_HIGHS)
    last = hours.agg(F.max("hour")).first()[0]
    if last is not None:
        landed = landed.where(F.col("fetched_at") >= F.lit(str(last)).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR"))
    pieces = _counted(_marked(landed))
    return hours.unionByName(hourly_health(pieces, symbol_fetches(pieces, highs)))


# --- DuckDB statement of the hours (used by the tests) ---------------------------

FEED_HEALTH_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour, count(DISTINCT delivery_id) AS responses, count(DISTINCT symbol) AS symbols,
       count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines, count(*) FILTER (WHERE date <= before) AS late_lines
FROM (SELECT *, max(date) OVER (PARTITION BY symbol ORDER BY fetched_at
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS before
      FROM (SELECT upper(trim(symbol)) AS symbol, CAST("Date" AS DATE) AS date, delivery_id, fetched_at,
                   NOT coalesce(CAST("Open" + "High" + "Low" + "Close" AS VARCHAR) NOT IN ('nan', '-nan')
                                AND least("Open", "High", "Low", "Close") > 0 AND "Volume" >= 0 AND "High" >= "Low"
                                AND "Open" BETWEEN "Low" AND "High" AND "Close" BETWEEN "Low" AND "High", false) AS bad
            FROM feed) lines) dated
GROUP BY 1"""
