"""Reports, datasets, drift, forecasts and feature jobs agree with DuckDB."""

import datetime as dt

import pytest

from barflow import schemas
from barflow.operators import correlation, revisions
from barflow.operators import datasets as ds
from barflow.operators import drift as dr
from barflow.operators import forecast as fc
from barflow.operators import indicators as ind
from barflow.operators import quality as qa
from barflow.plans import jobs
from barflow.plans import queries as q
from tests.compare import duck, mismatches
from tests.conftest import data_dir

CASES = [
    ("quality_report", q.quality_report, qa.QUALITY_REPORT_SQL, ["symbol"]),
    ("profile_bars", q.profile_bars, qa.PROFILE_BARS_SQL, ["symbol"]),
    ("quarantine_bad_bars", q.quarantine_bad_bars, qa.QUARANTINE_BAD_BARS_SQL, ["delivery_id", "line_no"]),
    ("clean_bars", q.clean_bars, qa.CLEAN_BARS_SQL, ["symbol", "date"]),
    ("conflicting_copies", q.conflicting_copies, qa.CONFLICTING_COPIES_SQL, ["symbol", "date"]),
    ("feed_quality_report", q.feed_quality_report, qa.FEED_QUALITY_REPORT_SQL, ["symbol"]),
    ("corporate_actions", q.corporate_actions, qa.CORPORATE_ACTIONS_SQL, ["symbol", "date"]),
    ("gap_report", q.gap_report, qa.GAP_REPORT_SQL, ["symbol", "date"]),
    ("missed_late_bars", q.missed_late_bars, qa.MISSED_LATE_BARS_SQL, ["symbol", "date"]),
    ("daily_coverage", q.daily_coverage, qa.DAILY_COVERAGE_SQL, ["date"]),
    ("feature_lag_report", q.feature_lag_report, qa.FEATURE_LAG_REPORT_SQL, ["symbol"]),
    ("stale_feature_rows", q.stale_feature_rows, qa.stale_feature_rows_sql(ind.ALL_FEATURES_SQL),
     ["symbol", "date"]),
    ("symbol_coverage", q.symbol_coverage, qa.SYMBOL_COVERAGE_SQL, ["symbol"]),
    ("dedupe_stored_features", q.dedupe_stored_features, qa.DEDUPE_STORED_FEATURES_SQL, None),
    ("join_bars_features", q.join_bars_features, ds.JOIN_BARS_FEATURES_SQL, None),
    ("assemble_dataset", q.assemble_dataset, ds.ASSEMBLE_DATASET_SQL, None),
    ("dataset_missing_symbols", q.dataset_missing_symbols, ds.DATASET_MISSING_SYMBOLS_SQL, ["symbol"]),
    ("windowed_dataset", q.windowed_dataset, ds.WINDOWED_DATASET_SQL, ["symbol", "date"]),
    ("latest_window", q.latest_window, ds.LATEST_WINDOW_SQL, ["symbol", "date"]),
    ("latest_snapshot", q.latest_snapshot, ds.latest_snapshot_sql(ind.ALL_FEATURES_SQL), ["symbol"]),
    ("data_drift", q.data_drift, dr.DATA_DRIFT_SQL, ["symbol"]),
    ("feature_drift_report", q.feature_drift_report,
     dr.feature_drift_report_sql(ind.ALL_FEATURES_SQL, schemas.INDICATOR_COLUMNS), ["symbol", "feature"]),
    ("linear_forecast", q.linear_forecast, fc.LINEAR_FORECAST_SQL, ["symbol", "horizon"]),
    ("walk_forward_backtest", q.walk_forward_backtest, fc.WALK_FORWARD_BACKTEST_SQL, ["symbol", "horizon"]),
    ("next_five_day_forecast", q.next_five_day_forecast, fc.NEXT_FIVE_DAY_FORECAST_SQL, ["symbol", "horizon"]),
    ("forecast_actuals", q.forecast_actuals, fc.FORECAST_ACTUALS_SQL, ["prediction_id"]),
    ("prediction_errors", q.prediction_errors, fc.PREDICTION_ERRORS_SQL, ["model_name", "symbol", "horizon"]),
    ("select_best_model", q.select_best_model, fc.SELECT_BEST_MODEL_SQL, ["symbol", "model_name"]),
    ("model_drift", q.model_drift, fc.MODEL_DRIFT_SQL, ["symbol", "model_name"]),
    ("retrain_flags", q.retrain_flags, fc.retrain_flags_sql(dr.DATA_DRIFT_SQL), ["symbol", "model_name"]),
    ("dashboard_data", q.dashboard_data, fc.DASHBOARD_DATA_SQL, ["symbol", "date", "kind"]),
    ("repair_history", q.repair_history, revisions.REPAIR_HISTORY_SQL, ["symbol", "date"]),
    ("forecast_inputs_as_known", q.forecast_inputs_as_known, revisions.FORECAST_INPUTS_AS_KNOWN_SQL,
     ["symbol", "origin_date"]),
    ("bar_versions", q.bar_versions, revisions.BAR_VERSIONS_SQL, ["symbol", "date", "version"]),
    ("return_forecast_skill", q.return_forecast_skill, fc.RETURN_FORECAST_SKILL_SQL, ["model_name", "origin_date", "horizon"]),
    ("watchlist_correlations", q.watchlist_correlations, correlation.WATCHLIST_CORRELATIONS_SQL,
     ["list_name", "symbol_a", "symbol_b"]),
    ("append_new_features", q.append_new_features, jobs.APPEND_NEW_FEATURES_SQL, ["symbol", "date"]),
    ("update_features", q.update_features, jobs.UPDATE_FEATURES_SQL, ["symbol", "date"]),
    ("incremental_features", q.incremental_features, jobs.INCREMENTAL_FEATURES_SQL, ["symbol", "date"]),
    ("rebuild_symbol_features", q.rebuild_symbol_features, jobs.REBUILD_SYMBOL_FEATURES_SQL,
     ["symbol", "date"]),
    ("morning_refresh", q.morning_refresh, jobs.MORNING_REFRESH_SQL, ["symbol"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql, key):
    tables = data_dir(scale)
    problems = mismatches(job(spark, tables), duck(tables), sql, key)
    assert not problems, problems


def test_skill_is_null_where_all_returns_are_equal(spark):
    origin, before = dt.date(2026, 1, 5), dt.date(2026, 1, 2)
    scored = spark.createDataFrame(
        [("flat", "A", origin, 1, 11.0, 12.0), ("flat", "B", origin, 1, 22.0, 18.0),
         ("right", "A", origin, 1, 11.0, 12.0), ("right", "B", origin, 1, 18.0, 18.0)],
        "model_name string, symbol string, origin_date date, horizon int, predicted_close double, actual_close double")
    bars = spark.createDataFrame([("A", before, 10.0), ("B", before, 20.0)], "symbol string, date date, close double")
    skill = {r["model_name"]: (r["n"], r["hit_rate"], r["rank_correlation"]) for r in fc.return_forecast_skill(scored, bars).collect()}
    assert skill == {"flat": (2, 0.5, None), "right": (2, 1.0, pytest.approx(1.0))}
