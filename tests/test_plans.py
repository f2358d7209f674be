"""Plan shape: one shuffle for series jobs, no Python in JVM jobs, pushdown and pruning."""

import contextlib
import io
import re

import pytest

from barflow.plans import queries as q
from tests.conftest import data_dir


def physical_plan(spark, df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", ["all_features", "extended_features", "feature_drift_report",
                                  "data_drift", "latest_snapshot", "walk_forward_backtest",
                                  "linear_forecast", "windowed_dataset"])
def test_series_jobs_shuffle_once_and_stay_in_the_jvm(spark, static_plans, name):
    plan = physical_plan(spark, getattr(q, name)(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol", plan)) == 1, plan
    assert "SinglePartition" not in plan
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas", plan)


def test_range_scan_pushes_the_date_filter(spark):
    plan = physical_plan(spark, q.range_scan(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,2026-06-01\)", plan), plan
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(date,2026-07-01\)", plan), plan


def test_projections_read_only_needed_columns(spark):
    plan = physical_plan(spark, q.sma(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "symbol:string,date:date,close:double", schema


def test_feed_report_shuffles_full_lines_at_most_twice(spark, static_plans):
    plan = physical_plan(spark, q.feed_quality_report(spark, data_dir("sf0.01")))
    full_scans = [m for m in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "line_no" in m]
    assert len(full_scans) == 1, full_scans
