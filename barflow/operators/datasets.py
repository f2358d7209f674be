"""Model-ready datasets: bars joined to features, sliding windows, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import canonical_symbol
from barflow.operators.ingest import KEY
from barflow.schemas import FEATURE_COLUMNS

DATASET_COLUMNS = ["symbol", "date", "open", "high", "low", *FEATURE_COLUMNS[2:]]


def join_bars_features(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join of bars and feature rows on (canonical symbol, date).

    ``open``, ``high``, ``low`` come from the bars, every other column from
    the feature rows, widened to double exactly.  A feature row stored twice
    pairs twice.
    """
    left = bars.select(canonical_symbol("symbol").alias("symbol"), "date", "open", "high", "low")
    right = features.select(
        canonical_symbol("symbol").alias("symbol"), "date", "close", "volume",
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS[4:12]],
        "prev_volume", F.col("volume_change_perc").cast("double"))
    return left.join(right, KEY).select(*DATASET_COLUMNS)


def missing_from_dataset(listed: DataFrame, bars: DataFrame, features: DataFrame,
                         dataset: DataFrame) -> DataFrame:
    """Listed symbols with no dataset row, and why."""
    def present(df: DataFrame, flag: str) -> DataFrame:
        return (df.select(canonical_symbol("symbol").alias("symbol")).distinct()
                .withColumn(flag, F.lit(True)))
    reason = (F.when(F.col("has_bars").isNull(), "no_bars")
              .when(F.col("has_features").isNull(), "no_features")
              .otherwise("no_common_dates"))
    return (listed.select("symbol").join(dataset.select("symbol"), "symbol", "left_anti")
            .join(present(bars, "has_bars"), "symbol", "left")
            .join(present(features, "has_features"), "symbol", "left")
            .select("symbol", reason.alias("reason")))


def windowed_dataset(bars: DataFrame, lookback: int = 60, horizon: int = 5) -> DataFrame:
    """Per row with enough neighbours: the last ``lookback`` closes and the next
    ``horizon`` closes.  NULL and NaN closes stay as elements."""
    w = Window.partitionBy("symbol").orderBy("date")
    cell = F.struct(F.col("close").alias("v"))
    past = F.collect_list(cell).over(w.rowsBetween(-(lookback - 1), 0))
    future = F.collect_list(cell).over(w.rowsBetween(1, horizon))
    out = bars.select("symbol", "date", past.alias("__p"), future.alias("__f"))
    return (out.where((F.size("__p") == lookback) & (F.size("__f") == horizon))
            .select("symbol", "date", F.transform("__p", lambda c: c["v"]).alias("inputs"),
                    F.transform("__f", lambda c: c["v"]).alias("targets")))


def latest_rows(bars: DataFrame, n: int = 60) -> DataFrame:
    """Each symbol's ``n`` latest rows with ``recency`` 1 for the newest.

    The row-number filter is planned as a per-partition top-k
    (``WindowGroupLimit``), so only ``n`` rows per symbol reach the window.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (bars.withColumn("recency", F.row_number().over(w))
            .where(F.col("recency") <= n))


def latest_window(bars: DataFrame, n: int = 60) -> DataFrame:
    """Each symbol's ``n`` newest bars (date, close) with their recency rank."""
    return latest_rows(bars.select("symbol", "date", "close"), n).select(
        "symbol", "date", "close", F.col("recency").cast("int"))


def latest_snapshot(features: DataFrame) -> DataFrame:
    """Each symbol's newest feature row (a pre-aggregated max over a struct)."""
    cols = ["close", "ema_10", "ema_12", "ema_26", "macd", "sma_20", "upper_band",
            "lower_band", "volume_change_perc"]
    return (features.groupBy("symbol").agg(F.max(F.struct("date", *cols)).alias("r"))
            .select("symbol", "r.date", *[F.col(f"r.{c}") for c in cols]))


# --- DuckDB statements of the dataset jobs (used by the tests) ------------------

_LISTED_SQL = """
SELECT DISTINCT upper(trim(ticker)) AS symbol FROM watchlists
WHERE ticker IS NOT NULL AND trim(ticker) <> ''"""

JOIN_BARS_FEATURES_SQL = """
SELECT upper(trim(b.symbol)) AS symbol, b.date, b.open, b.high, b.low, f.close, f.volume,
       CAST(f.ema_10 AS DOUBLE) AS ema_10, CAST(f.ema_12 AS DOUBLE) AS ema_12,
       CAST(f.ema_26 AS DOUBLE) AS ema_26, CAST(f.macd AS DOUBLE) AS macd, f.sma_20, f.std_20,
       f.upper_band, f.lower_band, f.prev_volume, f.volume_change_perc
FROM daily_bars b JOIN stored_features f
  ON upper(trim(b.symbol)) = upper(trim(f.symbol)) AND b.date = f.date"""

ASSEMBLE_DATASET_SQL = f"""
SELECT * FROM ({JOIN_BARS_FEATURES_SQL}) j WHERE symbol IN ({_LISTED_SQL})"""

DATASET_MISSING_SYMBOLS_SQL = f"""
SELECT l.symbol,
       CASE WHEN l.symbol NOT IN (SELECT upper(trim(symbol)) FROM daily_bars) THEN 'no_bars'
            WHEN l.symbol NOT IN (SELECT upper(trim(symbol)) FROM stored_features) THEN 'no_features'
            ELSE 'no_common_dates' END AS reason
FROM ({_LISTED_SQL}) l
WHERE l.symbol NOT IN (SELECT symbol FROM ({ASSEMBLE_DATASET_SQL}) d)"""

WINDOWED_DATASET_SQL = """
SELECT symbol, date, inputs, targets FROM (
  SELECT symbol, date,
         list(close) OVER (PARTITION BY symbol ORDER BY date
                           ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS inputs,
         list(close) OVER (PARTITION BY symbol ORDER BY date
                           ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS targets
  FROM daily_bars) w
WHERE len(inputs) = 60 AND len(targets) = 5"""

LATEST_WINDOW_SQL = """
SELECT symbol, date, close, recency FROM (
  SELECT symbol, date, close,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS recency
  FROM daily_bars) r
WHERE recency <= 60"""


def latest_snapshot_sql(all_features_sql: str) -> str:
    """The newest feature row per symbol of ``all_features_sql``."""
    return f"""
SELECT symbol, date, close, ema_10, ema_12, ema_26, macd, sma_20, upper_band, lower_band,
       volume_change_perc
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
      FROM ({all_features_sql}) a) r
WHERE rn = 1"""
