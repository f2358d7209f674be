"""Linear close forecasts, backtests, stored-forecast scoring and model choice.

Least squares is expressed through sufficient statistics (counts, sums and
cross products), which Spark aggregates partially on every executor; no
symbol's history is ever gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions import canonical_symbol, nth_trading_day_after, usable

HORIZONS = (1, 2, 3, 4, 5)
RERUN_KEY = ["model_name", "symbol", "origin_date", "horizon"]


def _usable_closes(bars: DataFrame) -> DataFrame:
    return bars.where(usable("close")).select("symbol", "date", "close")


def _per_horizon(df: DataFrame, ids: Sequence[str], fields: dict[int, dict[str, Column]],
                 horizon_type: str = "int") -> DataFrame:
    """Turn per-horizon column groups into one row per horizon."""
    rows = [F.struct(F.lit(h).cast(horizon_type).alias("horizon"),
                     *[c.alias(n) for n, c in cols.items()]) for h, cols in fields.items()]
    return df.select(*ids, F.explode(F.array(*rows)).alias("r")).select(*ids, "r.*")


def linear_forecast(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per symbol and horizon h: OLS of close h rows ahead on today's close.

    Rows with a NULL or NaN close are dropped first; the forecast applies the
    line to the latest usable close.  NULL fit when fewer than two pairs or
    all x equal.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    pairs = _usable_closes(bars).withColumns(
        {f"y{h}": F.lead("close", h).over(w) for h in horizons})
    aggs = [F.max_by("close", "date").alias("last_close")]
    for h in horizons:
        y = f"y{h}"
        aggs += [F.count(y).alias(f"n{h}"), F.regr_slope(y, "close").alias(f"b{h}"),
                 F.regr_intercept(y, "close").alias(f"a{h}")]
    fits = pairs.groupBy("symbol").agg(*aggs)
    fields = {}
    for h in horizons:
        n, b, a = F.col(f"n{h}"), F.col(f"b{h}"), F.col(f"a{h}")
        ok = (n >= 2) & b.isNotNull()
        fields[h] = {"n_train": n.cast("long"), "slope": F.when(ok, b), "intercept": F.when(ok, a),
                     "forecast": F.when(ok, a + b * F.col("last_close"))}
    return _per_horizon(fits, ["symbol"], fields)


def walk_forward_backtest(bars: DataFrame, origins: int = 20, horizons: Sequence[int] = HORIZONS,
                          last_gap: int = 6) -> DataFrame:
    """Rolling-origin backtest of :func:`linear_forecast`.

    Origins are the ``origins`` positions ending ``last_gap`` rows before a
    symbol's last usable close.  For horizon h the fit for origin ``o`` uses
    the pairs ``k + h <= o``: exactly the running sums at row ``k = o - h``.
    So each row carries, per horizon, running sums of centred x, y, x*x and
    x*y, the origin's close (``close_(k+h)``) and the actual
    (``close_(k+2h)``); no origin re-reads earlier rows.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("symbol")
    df = _usable_closes(bars).withColumns({
        "k": F.row_number().over(w) - 1,
        "m": F.count(F.lit(1)).over(whole),
        "c0": F.first("close").over(running),
    })
    # Centre on the symbol's first close so the one-pass sums keep precision.
    u = F.col("close") - F.col("c0")
    cols = {}
    for h in horizons:
        y = F.lead("close", h).over(w)
        cols[f"y{h}"] = y
        cols[f"t{h}"] = F.lead("close", 2 * h).over(w)
    df = df.withColumns(cols)
    sums = {}
    for h in horizons:
        y = F.col(f"y{h}")
        v = y - F.col("c0")
        has = y.isNotNull()
        sums.update({
            f"n{h}": F.count(y).over(running),
            f"su{h}": F.sum(F.when(has, u)).over(running),
            f"sv{h}": F.sum(v).over(running),
            f"suu{h}": F.sum(F.when(has, u * u)).over(running),
            f"suv{h}": F.sum(v * u).over(running),
            f"lo{h}": F.min(F.when(has, F.col("close"))).over(running),
            f"hi{h}": F.max(F.when(has, F.col("close"))).over(running),
        })
    df = df.withColumns(sums)
    errors = []
    for h in horizons:
        n = F.col(f"n{h}")
        sxx = F.col(f"suu{h}") - F.try_divide(F.col(f"su{h}") * F.col(f"su{h}"), n)
        sxy = F.col(f"suv{h}") - F.try_divide(F.col(f"su{h}") * F.col(f"sv{h}"), n)
        slope = F.try_divide(sxy, sxx)
        mean_x = F.col("c0") + F.try_divide(F.col(f"su{h}"), n)
        mean_y = F.col("c0") + F.try_divide(F.col(f"sv{h}"), n)
        pred = mean_y - slope * mean_x + slope * F.col(f"y{h}")
        origin = F.col("k") + h
        in_range = ((origin >= F.col("m") - (origins + last_gap - 1)) & (origin <= F.col("m") - last_gap)
                    & (origin >= 1))
        fit_ok = (n >= 2) & (F.col(f"hi{h}") > F.col(f"lo{h}"))
        err = F.when(in_range & fit_ok & F.col(f"t{h}").isNotNull(), pred - F.col(f"t{h}"))
        errors.append(F.struct(F.lit(h).alias("horizon"), err.alias("error")))
    scored = (df.select("symbol", F.explode(F.array(*errors)).alias("e"))
              .select("symbol", "e.horizon", "e.error").where(F.col("error").isNotNull()))
    return scored.groupBy("symbol", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"))


def next_trading_day_forecasts(bars: DataFrame, listed: DataFrame,
                               horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per listed symbol: forecasts for the next trading days after its last bar."""
    last = (bars.groupBy(canonical_symbol("symbol").alias("symbol"))
            .agg(F.max("date").alias("last_date"))
            .join(listed.select("symbol"), "symbol", "left_semi"))
    fc = linear_forecast(bars, horizons).select("symbol", "horizon", "forecast")
    return (last.join(fc, "symbol")
            .select("symbol", F.col("horizon").cast("int"),
                    nth_trading_day_after("last_date", F.col("horizon")).alias("target_date"),
                    "forecast"))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Only the latest rerun of each forecast (latest ``created_at``, then
    larger ``prediction_id``); symbols made canonical."""
    values = ["prediction_id", "model_version", "target_date", "predicted_close"]
    pick = F.max(F.struct("created_at", *values)).alias("r")
    return (predictions.withColumn("symbol", canonical_symbol("symbol"))
            .groupBy(*RERUN_KEY).agg(pick)
            .select(*RERUN_KEY, *[F.col(f"r.{c}") for c in values], F.col("r.created_at")))


def forecast_actuals(predictions: DataFrame, bars: DataFrame,
                     latest_runs: DataFrame | None = None) -> DataFrame:
    """Each latest forecast beside the actual close of its target day.

    ``latest_runs`` may pass an already deduplicated frame
    (:func:`latest_predictions`) so that several reports share one shuffle.
    """
    actual = bars.select(canonical_symbol("symbol").alias("symbol"),
                         F.col("date").alias("target_date"), F.col("close").alias("actual_close"))
    error = F.when(usable("predicted_close") & usable("actual_close"),
                   F.col("predicted_close") - F.col("actual_close"))
    runs = latest_runs if latest_runs is not None else latest_predictions(predictions)
    return (runs.join(actual, ["symbol", "target_date"], "left")
            .select("prediction_id", "model_name", "symbol", "origin_date", "horizon",
                    "target_date", "predicted_close", "actual_close", error.alias("error")))


def scored_predictions(predictions: DataFrame, bars: DataFrame,
                       latest_runs: DataFrame | None = None) -> DataFrame:
    """Latest forecasts whose prediction and actual both exist (not NaN)."""
    return forecast_actuals(predictions, bars, latest_runs).where(F.col("error").isNotNull())


def _error_stats(err: str = "error") -> list[Column]:
    e = F.col(err)
    return [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
            F.avg(F.abs(e)).alias("mae")]


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Accuracy per model, symbol and horizon."""
    return scored.groupBy("model_name", "symbol", "horizon").agg(
        *_error_stats(), F.avg("error").alias("bias"))


def select_best_model(scored: DataFrame) -> DataFrame:
    """Per symbol and model over all horizons; the lowest RMSE is best
    (ties go to the alphabetically first model)."""
    stats = scored.groupBy("symbol", "model_name").agg(*_error_stats())
    rank = Window.partitionBy("symbol").orderBy("rmse", "model_name")
    return stats.withColumn("is_best", F.row_number().over(rank) == 1)


def return_forecast_skill(scored: DataFrame, bars: DataFrame) -> DataFrame:
    """Whether symbols forecast to rise more did so: a row per model, origin date and horizon.

    Forecast and actual close are both taken relative to the symbol's latest
    finite close before the origin date; forecasts without a positive one are
    left out.  hit_rate is the share of forecasts with the right direction,
    rank_correlation that of the two returns' ranks across symbols (equal
    returns share their mean rank), null where either side doesn't vary.
    """
    finite = bars.where(F.abs("close") < float("inf")).select(
        canonical_symbol("symbol").alias("symbol"), F.col("date").alias("origin_date"), F.lit(1).alias("is_bar"), "close")
    # The origins stand among the bars as rows without values, ahead of their own day's bar.
    origins = scored.select("symbol", "origin_date", F.lit(0).alias("is_bar"), F.lit(None).cast("double").alias("close")).distinct()
    so_far = Window.partitionBy("symbol").orderBy("origin_date", "is_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bases = (finite.unionByName(origins).withColumn("base", F.last("close", ignorenulls=True).over(so_far))
             .where("is_bar = 0 AND base > 0").select("symbol", "origin_date", "base"))

    group = ["model_name", "origin_date", "horizon"]
    returns = scored.join(bases, ["symbol", "origin_date"]).select(
        *group, (F.col("predicted_close") / F.col("base") - 1).alias("forecast"), (F.col("actual_close") / F.col("base") - 1).alias("actual"))

    def mean_rank(value: str) -> Column:
        tied = Window.partitionBy(*group, value)
        return F.rank().over(Window.partitionBy(*group).orderBy(value)) + (F.count(F.lit(1)).over(tied) - 1) / 2

    ranked = returns.withColumns({"forecast_rank": mean_rank("forecast"), "actual_rank": mean_rank("actual")})
    # Not F.corr: it raises an error for ranks that are all equal, even where its result isn't used.
    spread = F.stddev_pop("forecast_rank") * F.stddev_pop("actual_rank")
    hit = F.signum("forecast") == F.signum("actual")
    return ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit.cast("double")).alias("hit_rate"),
        F.try_divide(F.covar_pop("forecast_rank", "actual_rank"), spread).alias("rank_correlation"))


def model_drift(scored: DataFrame, ratio_limit: float = 1.2) -> DataFrame:
    """Recent forecast error against earlier error per symbol and model.

    Scored forecasts are first reduced to one row per origin date (sum of
    squared errors, count); the earlier half of the distinct origins (the
    first ``ceil(m/2)``) forms the baseline.
    """
    keys = ["symbol", "model_name"]
    per_origin = scored.groupBy(*keys, "origin_date").agg(
        F.sum(F.col("error") * F.col("error")).alias("sse"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy("origin_date")
    per_origin = per_origin.withColumns({
        "pos": F.row_number().over(w), "m": F.count(F.lit(1)).over(Window.partitionBy(*keys))})
    early = F.col("pos") <= F.ceil(F.col("m") / 2)

    def rmse(flag: Column) -> Column:
        return F.sqrt(F.try_divide(F.sum(F.when(flag, F.col("sse"))), F.sum(F.when(flag, F.col("n")))))

    out = per_origin.groupBy(*keys).agg(rmse(early).alias("rmse_before"),
                                        rmse(~early).alias("rmse_recent"))
    ratio = F.when(F.col("rmse_before") != 0, F.col("rmse_recent") / F.col("rmse_before"))
    return (out.withColumn("ratio", ratio)
            .withColumn("retrain", F.col("ratio") > ratio_limit))


def retrain_flags(drift: DataFrame, volume_psi: DataFrame, ratio_limit: float = 1.2,
                  psi_limit: float = 0.2) -> DataFrame:
    """Retrain when forecast error drifted or the volume distribution shifted."""
    joined = drift.join(volume_psi.select("symbol", "psi"), "symbol", "left")
    flag = (F.coalesce(F.col("ratio") > ratio_limit, F.lit(False))
            | F.coalesce(F.col("psi") > psi_limit, F.lit(False)))
    return joined.select("symbol", "model_name", F.col("ratio").alias("rmse_ratio"), "psi",
                         flag.alias("retrain"))


def best_model_forecasts(predictions: DataFrame, best: DataFrame,
                         latest_runs: DataFrame | None = None) -> DataFrame:
    """The best model's forecasts from its latest origin, per symbol and horizon."""
    if latest_runs is None:
        latest_runs = latest_predictions(predictions)
    chosen = best.where("is_best").select("symbol", "model_name")
    runs = latest_runs.join(chosen, ["symbol", "model_name"])
    newest = runs.groupBy("symbol", "model_name").agg(F.max("origin_date").alias("origin_date"))
    return runs.join(newest, ["symbol", "model_name", "origin_date"])


# --- forward selection -------------------------------------------------------

SELECTION_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("holdout_rmse", T.DoubleType()),
    T.StructField("train_rows", T.LongType()), T.StructField("holdout_rows", T.LongType()),
])


def _gram_columns(names: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(names)) for j in range(i, len(names))]


def _unpack(row: pd.Series, prefix: str, size: int) -> np.ndarray:
    g = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            g[i, j] = g[j, i] = row[f"{prefix}_{i}_{j}"]
    return g


def _least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations with every column scaled to the same size.

    Unscaled, the solver takes small columns (a ratio beside a volume) for zero.
    """
    size = np.sqrt(np.diag(gram))
    scale = np.where(size > 0, 1 / np.where(size > 0, size, 1), 0.0)
    return scale * np.linalg.lstsq(gram * np.outer(scale, scale), moments * scale, rcond=None)[0]


def _greedy(gram_train: np.ndarray, gram_hold: np.ndarray, n_train: int, n_hold: int,
            candidates: Sequence[str]) -> list[tuple[str, float]]:
    """Greedy forward selection on Gram matrices of [1, x..., y]."""
    p = len(candidates)
    y = p + 1
    chosen: list[int] = []
    best_rmse = math.inf
    steps = []

    def holdout_rmse(cols: list[int]) -> float:
        idx = [0] + [c + 1 for c in cols]
        xtx, xty = gram_train[np.ix_(idx, idx)], gram_train[idx, y]
        beta = _least_squares(xtx, xty)
        hx, hy = gram_hold[np.ix_(idx, idx)], gram_hold[idx, y]
        sse = gram_hold[y, y] - 2 * beta @ hy + beta @ hx @ beta
        return math.sqrt(max(sse, 0.0) / n_hold)

    base = holdout_rmse([])
    steps.append(("(intercept)", base))
    best_rmse = base
    while len(chosen) < p and n_train > len(chosen) + 2:  # more rows than unknowns
        trials = [(holdout_rmse(chosen + [c]), c) for c in range(p) if c not in chosen]
        rmse_, c = min(trials)
        if not rmse_ < best_rmse:
            break
        chosen.append(c)
        best_rmse = rmse_
        steps.append((candidates[c], rmse_))
    return steps


def forward_select(features: DataFrame, candidates: Sequence[str], holdout_share: float = 0.2) -> DataFrame:
    """Per symbol, greedily add the indicator that most lowers holdout RMSE
    of a linear model of the next row's close.

    Complete rows (target and every candidate usable) are split by date:
    the last ``holdout_share`` of each symbol's rows are held out.  A symbol
    with a row on either side has at least the intercept's step.  Spark
    aggregates the Gram matrix of ``[1, x..., y]`` per symbol and part
    (training or holdout); the selection itself then works on two small
    rows per symbol.
    """
    names = ["one", *candidates, "target"]
    w = Window.partitionBy("symbol").orderBy("date")
    df = features.withColumn("target", F.lead("close").over(w))
    complete = F.lit(True)
    for c in [*candidates, "target"]:
        complete = complete & usable(F.col(c).cast("double"))
    df = df.where(complete).select("symbol", "date", F.lit(1.0).alias("one"),
                                   *[F.col(c).cast("double").alias(c) for c in [*candidates, "target"]])
    df = df.withColumns({"__pos": F.row_number().over(w),
                         "__n": F.count(F.lit(1)).over(Window.partitionBy("symbol"))})
    part = F.when(F.col("__pos") > F.floor(F.col("__n") * (1 - holdout_share)), "h").otherwise("t")
    sums = [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"g_{i}_{j}") for i, j in _gram_columns(names)]
    grams = df.groupBy("symbol", part.alias("part")).agg(F.count(F.lit(1)).alias("rows"), *sums)
    size = len(names)
    cands = list(candidates)

    def select(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = {row["part"]: row for _, row in pdf.iterrows()}
        if "t" not in parts or "h" not in parts:
            return pd.DataFrame([], columns=SELECTION_SCHEMA.fieldNames())
        train, hold = parts["t"], parts["h"]
        steps = _greedy(_unpack(train, "g", size), _unpack(hold, "g", size),
                        int(train["rows"]), int(hold["rows"]), cands)
        return pd.DataFrame(
            [(train["symbol"], step, feat, float(rmse_), int(train["rows"]), int(hold["rows"]))
             for step, (feat, rmse_) in enumerate(steps)],
            columns=SELECTION_SCHEMA.fieldNames())

    return grams.groupBy("symbol").applyInPandas(select, SELECTION_SCHEMA)


# --- several features ---------------------------------------------------------

FIT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("horizon", T.IntegerType()),
    T.StructField("n_train", T.LongType()), T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("forecast", T.DoubleType()),
])


def linear_forecast_on(features: DataFrame, columns: Sequence[str], horizons: Sequence[int] = HORIZONS,
                       cutoff=None) -> DataFrame:
    """Per symbol and horizon: least squares of the close h rows ahead on
    ``columns`` (plus an intercept), and its forecast from the latest row.

    Only rows whose target date is before ``cutoff`` (when given) train the
    fit, so no target leaks in from the evaluation period.  Spark aggregates
    the Gram matrix of ``[1, x..., y]`` per symbol and horizon; each small
    system is then solved with NumPy (minimum-norm when columns are
    collinear).  ``coefficients`` lists the intercept first, then
    ``columns`` in order; NULL when fewer rows than unknowns.
    """
    cols = list(columns)
    names = ["one", *cols, "y"]
    w = Window.partitionBy("symbol").orderBy("date")
    usable_x = F.lit(True)
    for c in cols:
        usable_x = usable_x & usable(F.col(c).cast("double"))
    rows = features.select("symbol", "date", *[F.col(c).cast("double").alias(c) for c in cols],
                           *[F.lead("close", h).over(w).alias(f"y{h}") for h in horizons],
                           *[F.lead("date", h).over(w).alias(f"d{h}") for h in horizons])
    rows = rows.where(usable_x)
    per_h = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"y{h}").alias("y"),
                                         F.col(f"d{h}").alias("target_date")) for h in horizons]))
    pairs = rows.select("symbol", "date", F.lit(1.0).alias("one"), *cols, per_h.alias("p")).select(
        "symbol", "date", "one", *cols, "p.horizon", "p.y", "p.target_date")
    train = usable("y")
    if cutoff is not None:
        train = train & (F.col("target_date") < F.lit(cutoff))
    # One pass per (symbol, horizon): the Gram matrix over training rows, and
    # the latest row's features (which has no target yet) for the forecast.
    sums = [F.sum(F.when(train, F.col(names[i]) * F.col(names[j]))).alias(f"g_{i}_{j}")
            for i, j in _gram_columns(names)]
    grams = pairs.groupBy("symbol", "horizon").agg(
        F.count_if(train).alias("n_train"), F.max_by(F.struct(*cols), "date").alias("last"), *sums)
    size = len(names)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["n_train"])
            coef, fc = None, None
            if n >= size - 1:
                g = np.nan_to_num(_unpack(row, "g", size))
                beta = _least_squares(g[:-1, :-1], g[:-1, -1])
                x = np.array([1.0, *[row["last"][c] for c in cols]])
                coef, fc = [float(b) for b in beta], float(beta @ x)
            out.append((row["symbol"], int(row["horizon"]), n, coef, fc))
        return pd.DataFrame(out, columns=FIT_SCHEMA.fieldNames())

    return grams.mapInPandas(lambda batches: map(solve, batches), FIT_SCHEMA)


# --- DuckDB statements of the forecast jobs (used by the tests) -----------------

_USABLE_SQL = """
SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS k,
       count(*) OVER (PARTITION BY symbol) AS m
FROM daily_bars WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))"""

_PAIRS_SQL = f"""
u AS ({_USABLE_SQL}),
grid AS (SELECT symbol, CAST(unnest(range(1, 6)) AS INTEGER) AS horizon
         FROM (SELECT DISTINCT symbol FROM u) s),
pairs AS (SELECT g.symbol, g.horizon, a.k, a.close AS x, b.close AS y
          FROM grid g JOIN u a ON a.symbol = g.symbol
          JOIN u b ON b.symbol = g.symbol AND b.k = a.k + g.horizon)"""

LINEAR_FORECAST_SQL = f"""
WITH {_PAIRS_SQL},
fits AS (SELECT symbol, horizon, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
                min(x) AS lo, max(x) AS hi FROM pairs GROUP BY ALL),
last AS (SELECT symbol, close AS last_close FROM u WHERE k = m - 1)
SELECT g.symbol, g.horizon, coalesce(f.n, 0) AS n_train,
       CASE WHEN f.n >= 2 AND f.hi > f.lo THEN f.b END AS slope,
       CASE WHEN f.n >= 2 AND f.hi > f.lo THEN f.a END AS intercept,
       CASE WHEN f.n >= 2 AND f.hi > f.lo THEN f.a + f.b * l.last_close END AS forecast
FROM grid g LEFT JOIN fits f USING (symbol, horizon) JOIN last l USING (symbol)"""

WALK_FORWARD_BACKTEST_SQL = f"""
WITH {_PAIRS_SQL},
origins AS (SELECT symbol, k AS o, close AS xo FROM u WHERE k BETWEEN m - 25 AND m - 6 AND k >= 1),
fits AS (SELECT o.symbol, p.horizon, o.o, o.xo, count(*) AS n, regr_slope(p.y, p.x) AS b,
                regr_intercept(p.y, p.x) AS a, min(p.x) AS lo, max(p.x) AS hi
         FROM origins o JOIN pairs p ON p.symbol = o.symbol AND p.k + p.horizon <= o.o
         GROUP BY o.symbol, p.horizon, o.o, o.xo),
err AS (SELECT f.symbol, f.horizon, f.a + f.b * f.xo - t.close AS e
        FROM fits f JOIN u t ON t.symbol = f.symbol AND t.k = f.o + f.horizon
        WHERE f.n >= 2 AND f.hi > f.lo)
SELECT symbol, horizon, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM err GROUP BY ALL"""

NEXT_FIVE_DAY_FORECAST_SQL = f"""
WITH listed AS (SELECT DISTINCT upper(trim(ticker)) AS symbol FROM watchlists
                WHERE ticker IS NOT NULL AND trim(ticker) <> ''),
last AS (SELECT upper(trim(symbol)) AS symbol, max(date) AS last_date FROM daily_bars GROUP BY 1),
fc AS ({LINEAR_FORECAST_SQL})
SELECT fc.symbol, fc.horizon,
       CAST(list_filter(generate_series(l.last_date + 1, l.last_date + 30, INTERVAL 1 DAY),
                        lambda d: isodow(d) <= 5 AND NOT ((month(d) = 1 AND day(d) = 1)
                                  OR (month(d) = 7 AND day(d) = 4)
                                  OR (month(d) = 12 AND day(d) = 25)))[fc.horizon] AS DATE)
         AS target_date,
       fc.forecast
FROM fc JOIN last l USING (symbol) WHERE fc.symbol IN (SELECT symbol FROM listed)"""

FORECAST_ACTUALS_SQL = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, upper(trim(symbol)) AS s,
           row_number() OVER (PARTITION BY model_name, upper(trim(symbol)), origin_date, horizon
                              ORDER BY created_at DESC, prediction_id DESC) AS rn
    FROM predictions) r WHERE rn = 1)
SELECT p.prediction_id, p.model_name, p.s AS symbol, p.origin_date, p.horizon, p.target_date,
       p.predicted_close, b.close AS actual_close,
       CASE WHEN NOT (CAST(p.predicted_close AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(b.close AS VARCHAR) IN ('nan', '-nan'))
            THEN p.predicted_close - b.close END AS error
FROM p LEFT JOIN daily_bars b ON upper(trim(b.symbol)) = p.s AND b.date = p.target_date"""

PREDICTION_ERRORS_SQL = f"""
SELECT model_name, symbol, horizon, count(*) AS n, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, avg(error) AS bias
FROM ({FORECAST_ACTUALS_SQL}) a WHERE error IS NOT NULL GROUP BY ALL"""

RETURN_FORECAST_SKILL_SQL = f"""
WITH r AS (
  SELECT s.model_name, s.origin_date, s.horizon, s.predicted_close / b.close - 1 AS forecast, s.actual_close / b.close - 1 AS actual
  FROM ({FORECAST_ACTUALS_SQL}) s
  ASOF JOIN (SELECT upper(trim(symbol)) AS symbol, date, close FROM daily_bars
             WHERE CAST(abs(close) AS VARCHAR) NOT IN ('nan', 'inf')) b
    ON s.symbol = b.symbol AND s.origin_date > b.date
  WHERE s.error IS NOT NULL AND b.close > 0),
k AS (
  SELECT *, rank() OVER (PARTITION BY model_name, origin_date, horizon ORDER BY forecast)
            + (count(*) OVER (PARTITION BY model_name, origin_date, horizon, forecast) - 1) / 2 AS fr,
         rank() OVER (PARTITION BY model_name, origin_date, horizon ORDER BY actual)
            + (count(*) OVER (PARTITION BY model_name, origin_date, horizon, actual) - 1) / 2 AS ar
  FROM r)
SELECT model_name, origin_date, horizon, count(*) AS n, avg(CAST(sign(forecast) = sign(actual) AS DOUBLE)) AS hit_rate,
       CASE WHEN min(forecast) < max(forecast) AND min(actual) < max(actual) THEN corr(fr, ar) END AS rank_correlation
FROM k GROUP BY ALL"""

SELECT_BEST_MODEL_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY rmse, model_name) = 1 AS is_best
FROM (SELECT symbol, model_name, count(*) AS n, sqrt(avg(error * error)) AS rmse,
             avg(abs(error)) AS mae
      FROM ({FORECAST_ACTUALS_SQL}) a WHERE error IS NOT NULL GROUP BY ALL) s"""

MODEL_DRIFT_SQL = f"""
WITH s AS (SELECT * FROM ({FORECAST_ACTUALS_SQL}) a WHERE error IS NOT NULL),
r0 AS (SELECT *, dense_rank() OVER (PARTITION BY symbol, model_name ORDER BY origin_date) AS pos
       FROM s),
r AS (SELECT *, max(pos) OVER (PARTITION BY symbol, model_name) AS m FROM r0),
g AS (SELECT symbol, model_name,
             sqrt(avg(error * error) FILTER (WHERE pos <= ceil(m / 2))) AS rmse_before,
             sqrt(avg(error * error) FILTER (WHERE pos > ceil(m / 2))) AS rmse_recent
      FROM r GROUP BY ALL)
SELECT symbol, model_name, rmse_before, rmse_recent,
       CASE WHEN rmse_before <> 0 THEN rmse_recent / rmse_before END AS ratio,
       CASE WHEN rmse_before <> 0 THEN rmse_recent / rmse_before END > 1.2 AS retrain
FROM g"""


def retrain_flags_sql(data_drift_sql: str) -> str:
    """Retrain decisions from the error-drift statement and ``data_drift_sql``."""
    return f"""
SELECT d.symbol, d.model_name, d.ratio AS rmse_ratio, v.psi,
       coalesce(d.ratio > 1.2, false) OR coalesce(v.psi > 0.2, false) AS retrain
FROM ({MODEL_DRIFT_SQL}) d LEFT JOIN ({data_drift_sql}) v USING (symbol)"""


DASHBOARD_DATA_SQL = f"""
WITH listed AS (SELECT DISTINCT upper(trim(ticker)) AS symbol FROM watchlists
                WHERE ticker IS NOT NULL AND trim(ticker) <> ''),
best AS (SELECT symbol, model_name FROM ({SELECT_BEST_MODEL_SQL}) b WHERE is_best),
lp AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, upper(trim(symbol)) AS s,
                row_number() OVER (PARTITION BY model_name, upper(trim(symbol)), origin_date, horizon
                                   ORDER BY created_at DESC, prediction_id DESC) AS rn
         FROM predictions) r WHERE rn = 1),
orig AS (SELECT lp.s AS symbol, lp.model_name, max(lp.origin_date) AS o
         FROM lp JOIN best ON lp.s = best.symbol AND lp.model_name = best.model_name GROUP BY ALL),
actual AS (SELECT symbol, date, close FROM (
             SELECT upper(trim(symbol)) AS symbol, date, close,
                    row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY date DESC) AS rn
             FROM daily_bars) a WHERE rn <= 60)
SELECT symbol, date, 'actual' AS kind, close AS value, CAST(NULL AS VARCHAR) AS model_name
FROM actual WHERE symbol IN (SELECT symbol FROM listed)
UNION ALL
SELECT lp.s, lp.target_date, 'forecast', lp.predicted_close, lp.model_name
FROM lp JOIN orig ON lp.s = orig.symbol AND lp.model_name = orig.model_name AND lp.origin_date = orig.o
WHERE lp.s IN (SELECT symbol FROM listed)"""
