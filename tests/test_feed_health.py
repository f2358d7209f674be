"""Hourly feed health: equal to its SQL, whatever the batches."""

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.plans import queries as q
from barflow.sources import read_feed, read_if_exists
from barflow.streaming.health import FEED_HEALTH_SQL, hourly_health, monitor_feed
from tests.compare import duck, mismatches
from tests.conftest import data_dir
from tests.test_plans import physical_plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hours_match_sql(spark, scale):
    tables = data_dir(scale)
    problems = mismatches(q.stream_feed_health(spark, tables), duck(tables), FEED_HEALTH_SQL, ["hour"])
    assert not problems, problems


def test_hours_do_not_depend_on_batches(spark, tmp_path):
    """Runs that stop within an hour give the same hours, and an hour is stored only once it is over."""
    tables, landed = data_dir("sf0.001"), str(tmp_path / "feed")
    feed = spark.read.parquet(f"{tables}/feed.parquet")
    times = sorted(r[0] for r in feed.select("fetched_at").distinct().collect())
    cuts = [times[0], times[len(times) // 3], times[len(times) // 2], None]
    for low, high in zip(cuts, cuts[1:]):
        part = feed.where(f"fetched_at >= timestamp_ntz'{low}'" + (f" AND fetched_at < timestamp_ntz'{high}'" if high else ""))
        part.coalesce(1).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(schemas.FEED).parquet(landed)
        hours = monitor_feed(stream, read_feed(spark, landed), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert not (problems := mismatches(hours, duck(tables), FEED_HEALTH_SQL, ["hour"])), problems
    stored = read_if_exists(spark, str(tmp_path / "table" / "hours"), schemas.FEED_HEALTH)
    assert stored.count() == hours.count() - 1


def test_hours_before_1970_are_reported(spark, tmp_path):
    years = [1950, 1969, 1975, 1985]
    lines = spark.createDataFrame([(i, f"{y}-03-03", f"{y}-03-04 06:10:00") for i, y in enumerate(years)], "id long, day string, at string")
    given = {"delivery_id": F.col("id"), "symbol": F.lit("A"), "Date": F.col("day"), "fetched_at": F.col("at")}
    columns = [given.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in schemas.FEED.fields]
    landed = str(tmp_path / "feed")
    lines.select(*columns).coalesce(1).write.parquet(landed)
    hours = monitor_feed(spark.readStream.schema(schemas.FEED).parquet(landed), read_feed(spark, landed),
                         str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert sorted((r["hour"].year, r["lines"], r["late_lines"]) for r in hours.collect()) == [(y, 1, 0) for y in years]


def test_lines_are_never_broadcast(spark):
    """A stream's batch looks small to Spark however many lines it has."""
    pieces = spark.sql("SELECT 'A' AS symbol, 1L AS delivery_id, timestamp_ntz'2026-01-05 06:10:00' AS fetched_at,"
                       " date'2026-01-02' AS date, 1L AS lines, 0L AS bad").localCheckpoint()
    fetches = pieces.select("symbol", "fetched_at", F.col("date").alias("latest"), F.lit(None).cast("date").alias("before")).localCheckpoint()
    plan = physical_plan(spark, hourly_health(pieces, fetches))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
