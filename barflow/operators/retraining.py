"""Choosing models anew: refits against serving models, and window regressions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import canonical_symbol, usable
from barflow.operators.forecast import HORIZONS, NEXT_FIVE_DAY_FORECAST_SQL

REFIT = "linear_refit"


def recent_forecasts(scored: DataFrame) -> DataFrame:
    """Scored forecasts from the later half of each model's origin dates."""
    model = Window.partitionBy("symbol", "model_name")
    return (scored.withColumn("pos", F.dense_rank().over(model.orderBy("origin_date")))
            .withColumn("last_pos", F.max("pos").over(model))
            .where(F.col("pos") > F.ceil(F.col("last_pos") / 2)).drop("pos", "last_pos"))


def forecasts_as_of(bars: DataFrame, origins: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Linear forecasts as they would have been made: symbol, origin_date, horizon, forecast.

    ``origins`` has symbol and origin_date.  Each forecast is fitted to the
    usable closes dated before its origin.  The origins stand among the bars as
    rows without values, so one running regression serves all of them.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    closes = bars.where(usable("close")).select(canonical_symbol("symbol").alias("symbol"), "date", "close")
    closes = closes.select("symbol", "date", F.lit(1).alias("is_bar"), "close",
                           *[F.lag("close", h).over(series).alias(f"x{h}") for h in horizons])
    marks = origins.select("symbol", F.col("origin_date").alias("date"), F.lit(0).alias("is_bar")).distinct()
    so_far = (Window.partitionBy("symbol").orderBy("date", "is_bar")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fits = [F.struct(F.lit(h).alias("horizon"), (
        F.regr_intercept("close", f"x{h}").over(so_far)
        + F.regr_slope("close", f"x{h}").over(so_far) * F.last("close", ignorenulls=True).over(so_far)).alias("forecast"))
        for h in horizons]
    return (closes.unionByName(marks, allowMissingColumns=True)
            .select("symbol", F.col("date").alias("origin_date"), "is_bar", F.array(*fits).alias("fits"))
            .where("is_bar = 0").select("symbol", "origin_date", F.inline("fits")))


def compare_refits(scored: DataFrame, best: DataFrame, flags: DataFrame, bars: DataFrame) -> DataFrame:
    """Whether a refit should replace each symbol's serving model.

    ``best`` marks the serving model (is_best), ``flags`` tells for which
    models to retrain.  Only there, the refit forecasts what the serving model
    forecast recently, from the bars known then, and takes over if its error
    is smaller.  Returns symbol, serving_model, retrain, serving_rmse,
    candidate_rmse, deployed_model.
    """
    serving = (best.where("is_best").select("symbol", "model_name")
               .join(flags.select("symbol", "model_name", "retrain"), ["symbol", "model_name"], "left")
               .withColumn("retrain", F.coalesce("retrain", F.lit(False))))
    drifted = serving.where("retrain").select("symbol", "model_name")
    recent = recent_forecasts(scored.join(drifted, ["symbol", "model_name"], "left_semi"))
    trained_on = bars.join(drifted.select("symbol"), canonical_symbol(bars["symbol"]) == drifted["symbol"], "left_semi")
    refits = forecasts_as_of(trained_on, recent.select("symbol", "origin_date"))
    rmse = lambda forecast: F.sqrt(F.avg((F.col(forecast) - F.col("actual_close")) ** 2))
    errors = (recent.join(refits, ["symbol", "origin_date", "horizon"]).where(usable("forecast"))
              .groupBy("symbol").agg(rmse("predicted_close").alias("serving_rmse"), rmse("forecast").alias("candidate_rmse")))
    better = F.col("candidate_rmse") < F.col("serving_rmse")
    return serving.join(errors, "symbol", "left").select(
        "symbol", F.col("model_name").alias("serving_model"), "retrain", "serving_rmse", "candidate_rmse",
        F.when(better, REFIT).otherwise(F.col("model_name")).alias("deployed_model"))


def served_forecasts(fitted: DataFrame, deployed: DataFrame, coefficients: DataFrame, bars: DataFrame,
                     predictions: DataFrame) -> DataFrame:
    """The next closes of every symbol by the model deployed for it.

    ``fitted`` has a row per symbol and horizon with its target_date and a
    linear forecast.  ``deployed`` (symbol, deployed_model) and
    ``coefficients`` (symbol, horizon, slope, intercept) are what retraining
    stored.  A refit's coefficients are applied to the latest usable close;
    symbols without a deployed model keep the forecast they came with.  Any
    other model's forecast is its newest finite one for the target date,
    null if there is none.

    Returns symbol, horizon, target_date, model_name, forecast.
    """
    closes = (bars.where(usable("close")).groupBy(canonical_symbol("symbol").alias("symbol"))
              .agg(F.max_by("close", "date").alias("last_close")))
    refits = coefficients.join(closes, "symbol").select(
        "symbol", F.col("horizon").cast("int"), (F.col("intercept") + F.col("slope") * F.col("last_close")).alias("refitted"))
    newest = F.max(F.struct("origin_date", "created_at", "prediction_id", "predicted_close"))
    stored = (predictions.where(F.abs("predicted_close") < float("inf"))
              .groupBy("model_name", canonical_symbol("symbol").alias("symbol"), "target_date").agg(newest.alias("newest"))
              .select("model_name", "symbol", "target_date", F.col("newest.predicted_close").alias("predicted")))
    is_refit = F.col("model_name") == REFIT
    return (fitted.join(deployed.select("symbol", F.col("deployed_model").alias("model_name")), "symbol", "left")
            .fillna(REFIT, ["model_name"])
            .join(refits, ["symbol", "horizon"], "left").join(stored, ["model_name", "symbol", "target_date"], "left")
            .select("symbol", "horizon", "target_date", "model_name",
                    F.when(is_refit, F.coalesce("refitted", "forecast")).otherwise(F.col("predicted")).alias("forecast")))


#: Over the tables and the view ``deployed`` (symbol, deployed_model).
SERVED_FORECASTS_SQL = f"""
SELECT n.symbol, n.horizon, n.target_date, coalesce(d.deployed_model, '{REFIT}') AS model_name,
       CASE WHEN coalesce(d.deployed_model, '{REFIT}') = '{REFIT}' THEN n.forecast ELSE (
         SELECT p.predicted_close FROM predictions p
         WHERE p.model_name = d.deployed_model AND upper(trim(p.symbol)) = n.symbol AND p.target_date = n.target_date
           AND CAST(abs(p.predicted_close) AS VARCHAR) NOT IN ('nan', 'inf')
         ORDER BY p.origin_date DESC, p.created_at DESC, p.prediction_id DESC LIMIT 1) END AS forecast
FROM ({NEXT_FIVE_DAY_FORECAST_SQL}) n LEFT JOIN deployed d USING (symbol)"""


# --- regression on closing-price windows ------------------------------------------

LOOKBACKS, PENALTIES = (5, 20, 60), (0.001, 0.1, 10.0)
TUNING_COLUMNS = ("symbol string, horizon int, lookback int, penalty double, n_train long, n_holdout long, "
                  "rmse double, is_best boolean")


def window_errors(closes: np.ndarray, horizon: int, lookbacks: Sequence[int],
                  penalties: Sequence[float]) -> Iterator[tuple]:
    """(lookback, penalty, n_train, n_holdout, rmse) of each setting on one series.

    A case is a day with a full window of the longest lookback up to it and a
    close ``horizon`` rows on.  Inputs and target are differences from the
    day's close.  The last fifth of the cases is held out; a training case's
    target is no later than the first of them.
    """
    longest = max(lookbacks)
    days = np.arange(longest - 1, len(closes) - horizon)
    n_holdout = -(-len(days) // 5)
    n_train = len(days) - n_holdout - horizon + 1
    if n_train < 2:
        return
    train, holdout = slice(0, n_train), slice(len(days) - n_holdout, None)
    target = closes[days + horizon] - closes[days]
    for lookback in lookbacks:
        inputs = closes[days[:, None] - np.arange(1, lookback)] - closes[days][:, None]
        x, y = inputs[train], target[train]
        spread = (x ** 2).mean()
        off = x - x.mean(0)
        gram, moments = off.T @ off / n_train, off.T @ (y - y.mean()) / n_train
        for penalty in penalties:
            weights = (np.linalg.solve(gram + penalty * spread * np.eye(lookback - 1), moments) if spread > 0
                       else np.zeros(lookback - 1))
            missed = target[holdout] - y.mean() - (inputs[holdout] - x.mean(0)) @ weights
            yield lookback, penalty, n_train, n_holdout, float(np.sqrt((missed ** 2).mean()))


def tune_window_regression(bars: DataFrame, horizons: Sequence[int] = HORIZONS, lookbacks: Sequence[int] = LOOKBACKS,
                           penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Holdout error of every lookback and penalty, per symbol and horizon.

    One task holds one symbol's closes at a time, at most one a trading day.
    The best setting has the lowest error, then the smaller lookback, then the
    larger penalty.  Series too short for two training cases have no rows.
    """
    def tune(series: pd.DataFrame) -> pd.DataFrame:
        closes, rows = series.sort_values("date")["close"].to_numpy(), []
        for horizon in horizons:
            tried = list(window_errors(closes, horizon, lookbacks, penalties))
            best = min(tried, key=lambda s: (s[4], s[0], -s[1]), default=None)
            rows += [(series["symbol"].iloc[0], horizon, *setting, setting is best) for setting in tried]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in TUNING_COLUMNS.split(", ")])

    finite = F.abs("close") < float("inf")
    return (bars.where(finite).select("symbol", "date", "close")
            .groupBy("symbol").applyInPandas(tune, TUNING_COLUMNS))
