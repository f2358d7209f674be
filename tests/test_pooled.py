"""Boosted trees over all symbols: their cases by SQL, their forecasts by what they must find."""

import datetime as dt
import math

import pytest
from pyspark.ml.regression import GBTRegressionModel

from barflow.operators.pooled import POOLED_CASES_SQL, pooled_forecast
from barflow.plans import queries as q
from tests.compare import duck, mismatches
from tests.conftest import data_dir


def made_bars(spark, closes):
    """Made-up bars: one a day, open and extremes at the close."""
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(i), *[c] * 4, 100) for s, cs in closes.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume long")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cases_match_sql_and_errors_stay_low(spark, scale):
    tables = data_dir(scale)
    found = q.pooled_forecast(spark, tables)
    problems = mismatches(found.drop("rmse", "forecast"), duck(tables), POOLED_CASES_SQL, ["symbol", "horizon"])
    assert not problems, problems
    rows = found.collect()
    for h in range(1, 6):
        own = [r for r in rows if r.horizon == h and r.n_holdout]
        squares = lambda name: sum(r.n_holdout * r[name] ** 2 for r in own)
        assert own and squares("rmse") <= 1.1 ** 2 * squares("naive_rmse")
    assert all(r.forecast > 0 for r in rows)


def test_alternating_closes_are_learnt_and_models_kept(spark, tmp_path):
    closes = [100.0]
    while len(closes) < 1000:
        closes.append(closes[-1] * (1.01 if len(closes) % 2 else 0.99))
    store = str(tmp_path / "store")
    rows = {r.horizon: r for r in pooled_forecast(made_bars(spark, {"A": closes}), store).collect()}
    assert rows[1].rmse < rows[1].naive_rmse / 2
    assert math.isclose(rows[1].forecast, closes[-1] * 0.99, rel_tol=2e-3)  # the last one rose
    assert all(GBTRegressionModel.load(f"{store}/model_{h}").getNumTrees == 10 for h in rows)


def test_too_little_to_learn_from(spark, tmp_path):
    rows = pooled_forecast(made_bars(spark, {"A": [5.0], "B": [7.0, 8.0]}), str(tmp_path / "few")).collect()
    assert {(r.symbol, r.forecast, r.n_train) for r in rows} == {("A", 5.0, 0), ("B", 8.0, 0)} and len(rows) == 10
    assert pooled_forecast(made_bars(spark, {"A": [5.0]}).limit(0), str(tmp_path / "none")).count() == 0
