"""Refits, window regressions and history repairs against direct computations."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import forecast, retraining, revisions
from barflow.operators.ingest import conform_bars
from barflow.plans import jobs
from barflow.plans import queries as q
from tests.compare import duck, mismatches
from tests.conftest import data_dir


def test_forecasts_as_of_equal_fits_to_earlier_bars(spark):
    bars = q.Tables(spark, data_dir("sf0.001")).bars()
    dates = [dt.date(2026, 10, 6), dt.date(2026, 11, 20), dt.date(2026, 12, 30)]
    origins = bars.select("symbol").distinct().crossJoin(spark.createDataFrame([(d,) for d in dates], "origin_date date"))
    got = {(r.symbol, r.origin_date, r.horizon): r.forecast for r in retraining.forecasts_as_of(bars, origins).collect()}
    checked = 0
    for date in dates:
        for r in forecast.linear_forecast(bars.where(F.col("date") < F.lit(date))).collect():
            found = got[r.symbol, date, r.horizon]
            assert (found is None) == (r.forecast is None)
            if found is not None:
                assert found == pytest.approx(r.forecast, rel=1e-7)
                checked += 1
    assert checked > 100


def test_deployed_model_is_the_better_one(spark):
    rows = q.retrain_and_deploy(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({r.symbol for r in rows}) > 0 and any(r.retrain for r in rows)
    for r in rows:
        assert r.retrain or r.serving_rmse is r.candidate_rmse is None
        better = r.candidate_rmse is not None and r.candidate_rmse < r.serving_rmse
        assert r.deployed_model == ("linear_refit" if better else r.serving_model)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_serving_follows_what_is_deployed(spark, scale, tmp_path):
    tables = data_dir(scale)
    t, deployed, coefficients = q.Tables(spark, tables), str(tmp_path / "deployed"), str(tmp_path / "coefficients")
    serve = lambda models: jobs.serve_deployed_models(t.bars(), t.predictions(), t.listed(), models, coefficients, None)
    chosen = q._retrained(t, deployed, coefficients)
    con = duck(tables)
    con.execute(f"CREATE VIEW deployed AS SELECT * FROM read_parquet('{deployed}/*.parquet')")
    problems = mismatches(serve(deployed), con, retraining.SERVED_FORECASTS_SQL, ["symbol", "horizon"])
    assert not problems, problems

    # Another model for one symbol changes that symbol's rows and no others.
    before = {(r.symbol, r.horizon): tuple(map(str, r)) for r in serve(deployed).collect()}
    one = next(r.symbol for r in chosen.collect() if (r.symbol, 1) in before and r.deployed_model != "linear_refit")
    other = str(tmp_path / "other")
    chosen.withColumn("deployed_model", F.when(F.col("symbol") == one, "linear_refit").otherwise(F.col("deployed_model"))).write.parquet(other)
    after = {(r.symbol, r.horizon): tuple(map(str, r)) for r in serve(other).collect()}
    assert {k for k in before if before[k] != after[k]} == {(one, h) for h in range(1, 6)}


def test_window_errors_equal_a_direct_fit():
    closes = 50 + np.cumsum(np.random.default_rng(1).normal(size=160))
    for horizon in (1, 5):
        for lookback, penalty, n_train, n_holdout, rmse in retraining.window_errors(closes, horizon, (5, 60), (0.1, 10.0)):
            cases = [t for t in range(len(closes)) if t >= 59 and t + horizon < len(closes)]
            held = cases[-math.ceil(len(cases) / 5):]
            train = [t for t in cases if t + horizon <= held[0]]
            assert (n_train, n_holdout) == (len(train), len(held))
            x = lambda ts: np.array([[closes[t - j] - closes[t] for j in range(1, lookback)] for t in ts])
            y = lambda ts: np.array([closes[t + horizon] - closes[t] for t in ts])
            # The penalty as further rows of an ordinary least-squares problem.
            extra = np.sqrt(penalty * (x(train) ** 2).mean() * len(train)) * np.eye(lookback - 1)
            system = np.block([[np.ones((len(train), 1)), x(train)], [np.zeros((lookback - 1, 1)), extra]])
            fit = np.linalg.lstsq(system, np.append(y(train), np.zeros(lookback - 1)), rcond=None)[0]
            missed = y(held) - fit[0] - x(held) @ fit[1:]
            assert rmse == pytest.approx(np.sqrt((missed ** 2).mean()))


def test_constant_and_short_series(spark):
    day = dt.date(2026, 1, 1)
    rows = [(s, day + dt.timedelta(i), 7.0) for s, n in (("FLAT", 90), ("SHORT", 61)) for i in range(n)]
    tried = retraining.tune_window_regression(spark.createDataFrame(rows, "symbol string, date date, close double")).collect()
    assert {r.symbol for r in tried} == {"FLAT"} and all(r.rmse == 0 for r in tried)
    assert {(r.lookback, r.penalty) for r in tried if r.is_best} == {(5, 10.0)}


def test_second_repair_changes_nothing(spark):
    t = q.Tables(spark, data_dir("sf0.001"))
    conformed = conform_bars(t.feed())
    repairs = revisions.history_repairs(conformed, t.bars()).cache()
    repaired = revisions.repaired_bars(t.bars(), repairs).cache()
    added = repairs.where("action = 'added'").count()
    assert added > 0 and repaired.count() == t.bars().count() + added
    assert revisions.history_repairs(conformed, repaired).count() == 0


def test_queued_symbols_are_rebuilt(spark, tmp_path):
    t = q.Tables(spark, data_dir("sf0.001"))
    queue, target = str(tmp_path / "queue"), str(tmp_path / "features")
    bars = jobs.reload_symbols(t.bars(), t.feed(), ["xqzv "], str(tmp_path / "bars"), queue)
    rebuilt = jobs.rebuild_queued_symbols(bars, spark.read.parquet(queue), t.features(), target)
    assert {r.symbol for r in rebuilt.select("symbol").distinct().collect()} == {"XQZV"}
    assert rebuilt.count() == bars.where("symbol = 'XQZV'").count()
    others = t.features().where("upper(symbol) != 'XQZV'").count()
    assert spark.read.parquet(target).count() == others + rebuilt.count()
