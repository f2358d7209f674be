"""Forecasts by boosted trees that learn from all symbols together.

A symbol has some 250 bars a year, too few to learn more than a line from; all
symbols together have enough for trees.  MLlib grows them from histograms that
every task adds up over its own rows, so the work is spread however many bars
there are.  Everything a model sees is relative (changes, ranges, shares), so
that cheap and dear shares are alike to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.quality import broken_rule
from barflow.sources import materialize, write_new_table

HORIZONS = range(1, 6)
#: Changes of the close over one bar that a model sees, from the latest back.
RECENT = 5
#: Bars over which longer changes, volatility and usual volume are taken.
LONG = 20
#: Larger changes are learnt as this one: one wrong close would outweigh all others.
LARGEST_CHANGE = 0.25
INPUTS = [*[f"change_{k}" for k in range(RECENT)], "change_long", "volatility", "range", "volume_share"]


def forecast_cases(bars: DataFrame) -> DataFrame:
    """One row per good bar: what was known then, and for each horizon the change and its date.

    Returns symbol, date, close, latest (whether it's the symbol's last bar),
    the ``INPUTS`` (0 where history is too short), and per horizon h target_h and
    until_h, both null where no h-th bar follows.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    recent = series.rowsBetween(1 - LONG, 0)
    finite = F.greatest("open", "high", "low", "close") < float("inf")
    change = lambda near, far: F.lag("close", near).over(series) / F.lag("close", far).over(series) - 1
    inputs = {f"change_{k}": change(k, k + 1) for k in range(RECENT)} | {
        "change_long": change(0, LONG), "range": F.col("high") / F.col("low") - 1,
        "volume_share": F.try_divide("volume", F.avg("volume").over(recent))}
    ahead = {}
    for h in HORIZONS:
        ahead |= {f"target_{h}": F.lead("close", h).over(series) / F.col("close") - 1, f"until_{h}": F.lead("date", h).over(series)}
    rows = (bars.where(broken_rule().isNull() & finite)
            .withColumns(inputs | ahead | {"latest": F.lead("date").over(series).isNull()})
            .withColumn("volatility", F.stddev_samp("change_0").over(recent)))
    return rows.select("symbol", "date", "close", "latest", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in INPUTS], *ahead)


def holdout_start(cases: DataFrame, share: int = 5) -> dt.date | None:
    """The first of the latest fifth (or other ``share``) of all dates, rounded up."""
    dates = cases.select("date").distinct()
    held = -(-dates.count() // share)
    return dates.orderBy(F.desc("date")).limit(held).agg(F.min("date")).first()[0] if held else None


def pooled_forecast(bars: DataFrame, store: str, trees: int = 10, depth: int = 3) -> DataFrame:
    """Next five closes of every symbol, by one model per horizon trained on all symbols.

    Models learn from cases that end before the latest fifth of all dates and are
    tested on those that begin in it.  They are kept as ``model_<horizon>`` under
    ``store``, a new folder, and the result as ``forecasts``.  Where there is nothing to
    learn from, no model is stored and the close is taken to stay as it is.

    Returns symbol, horizon, n_train (of all symbols), n_holdout, naive_rmse (of
    relative changes if none is expected), rmse (the model's), forecast.
    """
    cases = materialize(VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(forecast_cases(bars)).drop(*INPUTS))
    start = F.lit(holdout_start(cases)).cast("date")
    scored = None
    for h in HORIZONS:
        learnt = F.greatest(F.least(f"target_{h}", F.lit(LARGEST_CHANGE)), F.lit(-LARGEST_CHANGE))
        train = cases.where(F.col(f"until_{h}") < start).select("inputs", learnt.alias("change"))
        n_train = train.count()
        tested = cases.where((F.col("date") >= start) | F.col("latest"))
        if n_train:
            model = GBTRegressor(featuresCol="inputs", labelCol="change", predictionCol="expected", maxIter=trees,
                                 maxDepth=depth, stepSize=0.3, minInstancesPerNode=20, seed=1).fit(train)
            model.save(f"{store}/model_{h}")
            tested = model.transform(tested)
        else:
            tested = tested.withColumn("expected", F.lit(0.0))
        own = _scores(tested, start, h).withColumn("n_train", F.lit(n_train).cast("long"))
        scored = own if scored is None else scored.unionByName(own)
    write_new_table(scored.select("symbol", "horizon", "n_train", "n_holdout", "naive_rmse", "rmse", "forecast"), f"{store}/forecasts")
    return bars.sparkSession.read.parquet(f"{store}/forecasts")


def _scores(tested: DataFrame, start: Column, h: int) -> DataFrame:
    target = F.when(F.col("date") >= start, F.col(f"target_{h}"))
    return tested.groupBy("symbol").agg(
        F.lit(h).alias("horizon"), F.count(target).alias("n_holdout"), F.sqrt(F.avg(target * target)).alias("naive_rmse"),
        F.sqrt(F.avg((target - F.col("expected")) ** 2)).alias("rmse"),
        F.max(F.when(F.col("latest"), F.col("close") * (1 + F.col("expected")))).alias("forecast"))


# --- DuckDB statement of the cases and the naive error (used by the tests) --------

POOLED_CASES_SQL = """
WITH good AS (
  SELECT symbol, date, close FROM daily_bars
  WHERE CAST(open + high + low + close AS VARCHAR) NOT IN ('nan', '-nan', 'inf') AND least(open, high, low, close) > 0
    AND volume >= 0 AND high >= low AND open BETWEEN low AND high AND close BETWEEN low AND high),
dates AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS back, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM good)),
split AS (SELECT min(date) AS start FROM dates WHERE back <= ceil(n / 5)),
cases AS (
  SELECT symbol, date, horizon, lead(date, horizon) OVER w AS until, lead(close, horizon) OVER w / close - 1 AS change
  FROM good, (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS horizon)
  WINDOW w AS (PARTITION BY symbol, horizon ORDER BY date))
SELECT symbol, horizon, CAST(sum(count(*) FILTER (WHERE until < start)) OVER (PARTITION BY horizon) AS BIGINT) AS n_train,
       count(change) FILTER (WHERE date >= start) AS n_holdout, sqrt(avg(change * change) FILTER (WHERE date >= start)) AS naive_rmse
FROM cases, split GROUP BY symbol, horizon"""
