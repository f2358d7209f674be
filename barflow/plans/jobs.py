"""Jobs that read tables, apply the operators and write tables.

Each job takes DataFrames for what it reads and paths for what it writes.
Rows that are both checked and written are materialised once with a
reliable checkpoint, so the check and the write see the same rows even if
executors are lost in between.  Appends only add keys that were checked
against what is stored, so a rerun (or a restart after a failure) adds
nothing twice; rewrites always go to a new location.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import canonical_symbol, ntz_literal
from barflow.operators import datasets, forecast, ingest, quality, retraining, revisions
from barflow.operators.indicators import all_features
from barflow.operators.ingest import BAR_COLUMNS, KEY
from barflow.schemas import BARS, DEPLOYED_MODELS, FEATURE_COLUMNS, FEATURES, MODEL_COEFFICIENTS, REFRESH_PROGRESS
from barflow.sources import (
    append_rows, listed_symbols, materialize, read_feature_table, read_if_exists, replace_table,
    write_new_table,
)
from barflow.sources.sinks import SERIES_CLUSTERING
from barflow.sources.universe import bounded_broadcast


def _append_if_any(rows: DataFrame, path: str | None) -> bool:
    """Append materialised ``rows`` to ``path``; skip the write when empty."""
    if rows.isEmpty():
        return False
    if path is not None:
        append_rows(rows, path, SERIES_CLUSTERING)
    return True


def _refuse_stored_keys(rows: DataFrame, bars: DataFrame) -> None:
    """Raise if any key of the (materialised) ``rows`` is already stored.

    Only stored rows dated on or after the earliest new date can clash, so
    the check reads the stored keys through that date filter, which Parquet
    applies to its row-group statistics instead of scanning all history.
    """
    earliest_new = rows.agg(F.min("date")).first()[0]
    if earliest_new is None:
        return
    recent = ingest.stored_keys(bars.where(F.col("date") >= F.lit(earliest_new)))
    clash = rows.select(*KEY).join(recent, KEY, "left_semi")
    if not clash.isEmpty():
        raise ingest.AppendConflictError(clash.count())


# --- bars --------------------------------------------------------------------

def initial_load(feed: DataFrame, listed: DataFrame, target: str | None,
                 batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS) -> DataFrame:
    """Build the bar table from every landed response of the listed symbols.

    Each key takes its earliest-arriving copy, so loading the feed in
    several parts in arrival order gives the same table.  ``target`` must
    not exist yet, so a failed run never costs an older table.
    """
    conformed = ingest.conform_bars(feed).join(bounded_broadcast(listed.select("symbol")),
                                               "symbol", "left_semi")
    bars = ingest.stamp_audit(ingest.first_arrival(conformed, keep=()), batch_ts).select(*BAR_COLUMNS)
    if target is None:
        return bars
    write_new_table(bars, target, (), SERIES_CLUSTERING)
    return bars.sparkSession.read.schema(bars.schema).parquet(target)


@dataclass
class RefreshResult:
    """Status per listed symbol, and the bars the refresh appended."""

    status: DataFrame
    added: DataFrame


def refresh_bars(bars: DataFrame, feed: DataFrame, listed: DataFrame, target: str | None,
                 as_of: dt.date, batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS,
                 progress: str | None = None) -> RefreshResult:
    """Append each listed symbol's new bars and report a status per symbol.

    New bars are those in ``[latest stored date + 1, as_of)``; a symbol
    with nothing stored gets its whole landed history ('Backfilled').  The
    fetch windows are one small row per listed symbol and are broadcast
    after a size check; the feed is never shuffled to find them.

    ``progress`` is where the job keeps how far it has read.  The next run
    then reads what landed since, and of older lines only those dated on or
    after the last run's day, which that run left alone: all others are stored
    or were too late already.  Only symbols that the last run did not cover,
    or whose bars were taken back since, have their whole history read.
    Without ``progress``, or if it is lost, everything is read.
    """
    spark = bars.sparkSession
    saved = read_if_exists(spark, progress, REFRESH_PROGRESS) if progress else spark.createDataFrame([], REFRESH_PROGRESS)
    windows = bounded_broadcast(materialize(
        ingest.next_fetch_window(bars, listed, as_of).join(_last_run(saved), "symbol", "left")
        .withColumn("up_to_date", F.col("last_delivery").isNotNull()
                    & (F.col("stored_to").isNull() | F.coalesce(F.col("latest_date") >= F.col("stored_to"), F.lit(False))))))
    lines = _unread_lines(feed, windows)
    added = materialize(ingest.stamp_audit(ingest.first_arrival(lines, keep=()), batch_ts).select(*BAR_COLUMNS))
    _refuse_stored_keys(added, bars)
    _append_if_any(added, target)
    counts = added.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("newest"))
    rows_added = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    status = (F.when(F.col("latest_date").isNull(), "Backfilled")
              .when(rows_added == 0, "Empty").otherwise("Success"))
    done = windows.join(counts, "symbol", "left")
    if progress:
        read_to = _newest_delivery(feed, windows)
        replace_table(done.select("symbol", F.greatest("latest_date", "newest").alias("stored_to"),
                                  F.lit(read_to).cast("long").alias("last_delivery"), F.lit(as_of).alias("as_of")), progress)
    return RefreshResult(done.select("symbol", status.alias("status"), rows_added.alias("rows_added")), added)


def _last_run(saved: DataFrame) -> DataFrame:
    """What the last run left, one row per symbol it covered."""
    last = saved.agg(F.max(F.struct("last_delivery", "as_of")).alias("last"))
    return (saved.join(F.broadcast(last), F.struct("last_delivery", "as_of") == F.col("last"))
            .select("symbol", "stored_to", "last_delivery", F.col("as_of").alias("last_as_of")))


def _unread_lines(feed: DataFrame, windows: DataFrame) -> DataFrame:
    """Landed lines inside the fetch windows that no earlier run has dealt with."""
    known, unknown = windows.where("up_to_date"), windows.where("NOT up_to_date")
    reach = known.agg(F.min("last_delivery").alias("delivery"), F.min("last_as_of").alias("day")).first()
    parts = []
    if reach["delivery"] is not None:
        parts.append(ingest.rows_in_window(ingest.conform_bars(feed.where(landed_since(feed, **reach.asDict()))), known))
    if reach["delivery"] is None or not unknown.isEmpty():
        parts.append(ingest.rows_in_window(ingest.conform_bars(feed), unknown))
    return functools.reduce(DataFrame.unionByName, parts)


def landed_since(feed: DataFrame, delivery: int, day: dt.date) -> Column:
    """Lines delivered after ``delivery``, or dated on or after ``day``.

    Both sides are plain comparisons with feed columns, which the Parquet scan
    holds against its statistics.
    """
    midnight = F.lit(day.isoformat()).cast(feed.schema["Date"].dataType)
    return (F.col("delivery_id") > delivery) | (F.col("Date") >= midnight)


def _newest_delivery(feed: DataFrame, windows: DataFrame) -> int:
    """The largest delivery number in the feed, looked for after the last run's."""
    before = windows.agg(F.max("last_delivery")).first()[0]
    since = feed if before is None else feed.where(F.col("delivery_id") > before)
    return since.agg(F.max("delivery_id")).first()[0] or before or 0


def backfill_missing_symbols(bars: DataFrame, feed: DataFrame, listed: DataFrame,
                             target: str | None,
                             batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS) -> DataFrame:
    """Whole landed history of listed symbols that have no stored bars yet."""
    stored = bars.select(canonical_symbol("symbol").alias("symbol")).distinct()
    missing = bounded_broadcast(listed.select("symbol").join(stored, "symbol", "left_anti"))
    conformed = ingest.conform_bars(feed).join(missing, "symbol", "left_semi")
    rows = materialize(ingest.stamp_audit(ingest.first_arrival(conformed, keep=()), batch_ts)
                       .select(*BAR_COLUMNS))
    _append_if_any(rows, target)
    return rows


def insert_ignore(bars: DataFrame, feed: DataFrame, target: str | None,
                  batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS) -> DataFrame:
    """Insert landed bars whose key is not stored; first arrival wins."""
    rows = materialize(ingest.insert_ignore(ingest.conform_bars(feed), bars)
                       .select(*KEY, *ingest.OHLCV, "delivery_id", "line_no"))
    _append_if_any(ingest.stamp_audit(rows, batch_ts).select(*BAR_COLUMNS), target)
    return rows


@dataclass
class StrictAppend:
    """Rows appended, and refused symbols with their number of conflicting keys."""

    appended: DataFrame
    refused: DataFrame


def append_strict(bars: DataFrame, batch: DataFrame, target: str | None,
                  batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS, refusals: str | None = None) -> StrictAppend:
    """Append each symbol's rows of ``batch``, all of them or none.

    A symbol is refused whole if any of its keys repeats in the batch or is
    already stored; other symbols are appended all the same.  The table at
    ``refusals`` gets a row per refused symbol: its number of conflicting keys
    and the batch's time.
    """
    refused = materialize(ingest.strict_conflicts(batch, bars))
    if refusals is not None:
        append_rows(refused.withColumn("refused_at", ntz_literal(batch_ts)), refusals)
    rows = materialize(batch.select(*KEY, *ingest.OHLCV).join(refused, "symbol", "left_anti"))
    _append_if_any(ingest.stamp_audit(rows, batch_ts).select(*BAR_COLUMNS), target)
    return StrictAppend(rows, refused)


def reset_symbols(bars: DataFrame, symbols: Sequence[str], target: str | None,
                  sources: Sequence[str] = ()) -> DataFrame:
    """The bar table without ``symbols``, written to a new location."""
    out = ingest.reset_symbols(bars, symbols)
    if target is None:
        return out
    write_new_table(out, target, tuple(sources), SERIES_CLUSTERING)
    return out.sparkSession.read.schema(out.schema).parquet(target)


def reload_symbols(bars: DataFrame, feed: DataFrame, symbols: Sequence[str], target: str | None,
                   rebuild_queue: str | None = None, sources: Sequence[str] = (),
                   batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS) -> DataFrame:
    """Reset ``symbols`` and reload their whole landed history (latest copies).

    The reloaded symbols are appended to ``rebuild_queue`` so the feature
    job rebuilds their whole history.
    """
    out = ingest.reload_symbols(bars, ingest.conform_bars(feed), symbols, batch_ts)
    if target is None:
        return out
    write_new_table(out, target, tuple(sources), SERIES_CLUSTERING)
    if rebuild_queue is not None:
        spark = out.sparkSession
        queue = spark.createDataFrame([(s.strip().upper(), "reload") for s in symbols],
                                      "symbol string, reason string")
        append_rows(queue.withColumn("queued_at", ntz_literal(batch_ts)),
                    rebuild_queue)
    return out.sparkSession.read.schema(out.schema).parquet(target)


# --- corrections ---------------------------------------------------------------

@dataclass
class CorrectionResult:
    """Fate of each correction, the corrected bars and the rebuilt features."""

    outcomes: DataFrame
    corrected: DataFrame
    rebuilt: DataFrame


def apply_corrections(bars: DataFrame, corrections: DataFrame, features: DataFrame,
                      bars_target: str | None, features_target: str | None,
                      update_ts: dt.datetime = ingest.DEFAULT_BATCH_TS,
                      sources: Sequence[str] = ()) -> CorrectionResult:
    """Merge restatements into the bars and rebuild affected symbols' features.

    The corrected bar table and the new feature table are written to new
    locations; unaffected symbols' feature rows are carried over as stored.
    """
    wins = materialize(ingest.winning_corrections(corrections, bars))
    outcomes = ingest.correction_outcomes(corrections, bars, wins)
    corrected = ingest.touch_on_update(bars, corrections, update_ts, wins)
    if bars_target is not None:
        write_new_table(corrected, bars_target, tuple(sources), SERIES_CLUSTERING)
        corrected = corrected.sparkSession.read.schema(corrected.schema).parquet(bars_target)
    rebuilt = rebuild_features(corrected, wins, features, features_target, sources)
    return CorrectionResult(outcomes, corrected, rebuilt)


def rebuild_features(bars: DataFrame, affected: DataFrame, features: DataFrame | None, target: str | None,
                     sources: Sequence[str] = ()) -> DataFrame:
    """Full feature history, over ``bars``, of every symbol that ``affected`` names.

    With ``target``, writes a new feature table: the other symbols' stored
    rows unchanged plus the rebuilt rows, which are returned as written.
    """
    affected = bounded_broadcast(materialize(affected.select(canonical_symbol("symbol").alias("symbol")).distinct()))
    scoped = bars.withColumn("symbol", canonical_symbol("symbol")).join(affected, "symbol", "left_semi")
    rebuilt = all_features(scoped)
    if target is None or features is None:
        return rebuilt
    kept = (features.withColumn("__sym", canonical_symbol("symbol"))
            .join(affected.withColumnRenamed("symbol", "__sym"), "__sym", "left_anti").drop("__sym"))
    table = kept.select(*[F.col(c).cast(FEATURES[c].dataType) for c in FEATURE_COLUMNS]).unionByName(rebuilt)
    write_new_table(table, target, tuple(sources), SERIES_CLUSTERING)
    return (table.sparkSession.read.schema(table.schema).parquet(target)
            .join(affected, "symbol", "left_semi").select(*rebuilt.columns))


def rebuild_queued_symbols(bars: DataFrame, queue: DataFrame, features: DataFrame, target: str | None,
                           since: dt.datetime | None = None, sources: Sequence[str] = ()) -> DataFrame:
    """Rebuild the features of the symbols that reloads queued (after ``since``, if given)."""
    if since is not None:
        queue = queue.where(F.col("queued_at") > ntz_literal(since))
    return rebuild_features(bars, queue, features, target, sources)


def repair_history(bars: DataFrame, feed: DataFrame, features: DataFrame, bars_target: str, features_target: str,
                   batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS, sources: Sequence[str] = ()) -> DataFrame:
    """Heal the stored history from everything landed; returns the bars added or restated.

    Writes the whole repaired bar table and a feature table with the touched
    symbols' features rebuilt, both to new locations.  A second run on the
    repaired table finds nothing to repair.
    """
    repairs = materialize(revisions.history_repairs(ingest.conform_bars(feed), bars))
    repaired = revisions.repaired_bars(bars, repairs, batch_ts)
    write_new_table(repaired, bars_target, tuple(sources), SERIES_CLUSTERING)
    written = repaired.sparkSession.read.schema(repaired.schema).parquet(bars_target)
    rebuild_features(written, repairs, features, features_target, sources)
    return repairs


# --- features ------------------------------------------------------------------

def append_new_features(computed: DataFrame, stored: DataFrame | None, target: str | None) -> DataFrame:
    """Append computed rows whose (symbol, date) the feature table lacks.

    ``stored`` is None when the feature table does not exist: then every
    row is new and the append creates it.  The new rows are computed once
    (checkpointed) for both the emptiness check and the write; nothing is
    written when there are none.
    """
    rows = computed.withColumn("symbol", canonical_symbol("symbol"))
    if stored is not None:
        rows = rows.join(quality.feature_keys(stored), KEY, "left_anti")
    rows = materialize(rows.select(*FEATURE_COLUMNS))
    _append_if_any(rows, target)
    return rows


def update_features(bars: DataFrame, stored: DataFrame | None, listed: DataFrame,
                    target: str | None) -> DataFrame:
    """Recompute listed symbols' features over full history; append new dates."""
    scoped = bars.withColumn("symbol", canonical_symbol("symbol")).join(
        bounded_broadcast(listed.select("symbol")), "symbol", "left_semi")
    return append_new_features(all_features(scoped), stored, target)


def incremental_features(bars: DataFrame, stored: DataFrame, target: str | None) -> DataFrame:
    """Features of bars newer than each symbol's latest stored feature date.

    Values come from a full recomputation (stored values are never used
    as seeds), so they equal what a rebuild gives.
    """
    cut = (stored.groupBy(canonical_symbol("symbol").alias("symbol"))
           .agg(F.max("date").alias("cut")))
    computed = all_features(bars.withColumn("symbol", canonical_symbol("symbol")))
    rows = (computed.join(cut, "symbol", "left")
            .where(F.col("cut").isNull() | (F.col("date") > F.col("cut")))
            .select(*FEATURE_COLUMNS))
    rows = materialize(rows)
    _append_if_any(rows, target)
    return rows


# --- dataset and morning run ------------------------------------------------------

def assemble_dataset(bars: DataFrame, features: DataFrame, listed: DataFrame,
                     target: str | None, missing_target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Join listed symbols' bars and features; report listed symbols left out.

    Returns ``(dataset, missing)``.  The dataset is written as one table for
    all symbols at ``target``; the report of absent symbols (with the
    reason) at ``missing_target``.
    """
    scope = bounded_broadcast(listed.select("symbol"))
    b = bars.withColumn("symbol", canonical_symbol("symbol")).join(scope, "symbol", "left_semi")
    f = features.withColumn("symbol", canonical_symbol("symbol")).join(scope, "symbol", "left_semi")
    dataset = datasets.join_bars_features(b, f)
    if target is not None:
        replace_table(dataset, target)
        dataset = dataset.sparkSession.read.schema(dataset.schema).parquet(target)
    missing = datasets.missing_from_dataset(listed, b, f, dataset)
    if missing_target is not None:
        missing = publish(missing, missing_target)
    return dataset, missing


@dataclass
class MorningTables:
    """Where the morning run reads and writes.

    ``bars`` and ``features`` list every location of each table (a base
    snapshot plus the folders appends go to); ``bars_append`` and
    ``features_append`` must be among them.  ``progress`` is where the bar
    refresh keeps how far it has read, if given.
    """

    bars: Sequence[str]
    bars_append: str
    features: Sequence[str]
    features_append: str
    dataset: str
    progress: str | None = None


def morning_refresh(spark: SparkSession, tables: MorningTables, feed: DataFrame, watchlists: DataFrame,
                    as_of: dt.date, batch_ts: dt.datetime = ingest.DEFAULT_BATCH_TS) -> DataFrame:
    """Refresh bars, then append new features, then rebuild the dataset.

    Each step reads the tables as the previous step left them and starts
    only after it succeeded.  The first feature location holds legacy
    32-bit rows, the others rows this library appended.  Reports per listed
    symbol what each step did.
    """
    def read_bars(paths: Sequence[str]) -> DataFrame:
        return read_if_exists(spark, list(paths), BARS)

    def read_features(paths: Sequence[str]) -> DataFrame:
        return read_feature_table(spark, [paths[0]], list(paths[1:]))

    listed = materialize(listed_symbols(watchlists))
    refresh = refresh_bars(read_bars(tables.bars), feed, listed, tables.bars_append, as_of, batch_ts,
                           tables.progress)
    status = materialize(refresh.status)
    added_features = update_features(read_bars(tables.bars), read_features(tables.features),
                                     listed, tables.features_append)
    dataset, _ = assemble_dataset(read_bars(tables.bars), read_features(tables.features),
                                  listed, tables.dataset)
    features_added = added_features.groupBy("symbol").agg(F.count(F.lit(1)).alias("features_added"))
    dataset_rows = dataset.groupBy("symbol").agg(F.count(F.lit(1)).alias("dataset_rows"))
    return (status.join(features_added, "symbol", "left").join(dataset_rows, "symbol", "left")
            .select("symbol", "status", F.col("rows_added").alias("bars_added"),
                    F.coalesce("features_added", F.lit(0)).cast("long").alias("features_added"),
                    F.coalesce("dataset_rows", F.lit(0)).cast("long").alias("dataset_rows")))


# --- serving tables ------------------------------------------------------------

def publish(df: DataFrame, target: str | None) -> DataFrame:
    """Replace the derived table at ``target`` with ``df``; return it read back."""
    if target is None:
        return df
    replace_table(df, target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def next_five_day_forecast(bars: DataFrame, listed: DataFrame, target: str | None) -> DataFrame:
    """Write the next five trading days' linear forecasts for the dashboard."""
    return publish(forecast.next_trading_day_forecasts(bars, bounded_broadcast(listed)), target)


def store_best_models(scored: DataFrame, target: str | None) -> DataFrame:
    """Score models per symbol; write the best model of each symbol as a row."""
    ranked = materialize(forecast.select_best_model(scored))
    if target is not None:
        replace_table(ranked.where("is_best").select("symbol", "model_name", "rmse", "mae", "n"), target)
    return ranked


def retrain_and_deploy(scored: DataFrame, flags: DataFrame, bars: DataFrame, deployed_target: str,
                       coefficients_target: str) -> DataFrame:
    """Refit drifted serving models and deploy what forecasts better.

    Writes the deployed model per symbol, and the coefficients of each refit
    that takes over.
    """
    scored = materialize(scored)
    compared = publish(retraining.compare_refits(scored, forecast.select_best_model(scored), flags, bars), deployed_target)
    refitted = compared.where(F.col("deployed_model") == retraining.REFIT).select("symbol")
    fits = forecast.linear_forecast(bars.withColumn("symbol", canonical_symbol("symbol")).join(refitted, "symbol", "left_semi"))
    replace_table(fits.select("symbol", "horizon", "slope", "intercept", "n_train"), coefficients_target)
    return compared


def serve_deployed_models(bars: DataFrame, predictions: DataFrame, listed: DataFrame, deployed: str, coefficients: str,
                          target: str | None) -> DataFrame:
    """Write the next five closes of each listed symbol, by the model that ``retrain_and_deploy`` left for it.

    ``deployed`` and ``coefficients`` are the tables that job wrote; symbols
    missing there are served by a linear forecast fitted now.
    """
    spark = bars.sparkSession
    fitted = forecast.next_trading_day_forecasts(bars, bounded_broadcast(listed))
    return publish(retraining.served_forecasts(fitted, read_if_exists(spark, deployed, DEPLOYED_MODELS),
                                               read_if_exists(spark, coefficients, MODEL_COEFFICIENTS), bars, predictions), target)


def tune_window_regression(bars: DataFrame, target: str) -> DataFrame:
    """Try all settings per symbol and horizon; write the best ones."""
    tried = materialize(retraining.tune_window_regression(bars))
    replace_table(tried.where("is_best").drop("is_best"), target)
    return tried


def quarantine_and_clean(feed: DataFrame, quarantine_target: str | None,
                         clean_target: str | None) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into quarantined lines and the clean bar set."""
    conformed = ingest.conform_bars(feed)
    bad = quality.quarantine_bad_bars(conformed)
    clean = quality.clean_bars(conformed)
    return publish(bad, quarantine_target), publish(clean, clean_target)


def dedupe_stored_features(features: DataFrame, target: str | None,
                           sources: Sequence[str] = ()) -> DataFrame:
    """Write the distinct legacy feature rows, with copy counts, to a new location."""
    out = quality.dedupe_stored_features(features)
    if target is None:
        return out
    write_new_table(out, target, tuple(sources), SERIES_CLUSTERING)
    return out.sparkSession.read.schema(out.schema).parquet(target)


# --- DuckDB statements of what the feature jobs return (used by the tests) ------

def _feature_jobs_sql():
    from barflow.operators.indicators import all_features_sql
    from barflow.operators.ingest import (
        FIRST_ARRIVAL_SQL, LISTED_SYMBOLS_SQL, NEXT_FETCH_WINDOW_SQL, TOUCH_ON_UPDATE_SQL,
        WINNING_CORRECTIONS_SQL,
    )
    stored_key = ("NOT EXISTS (SELECT 1 FROM stored_features s WHERE upper(trim(s.symbol)) = a.symbol "
                  "AND s.date = a.date)")
    append_new = f"SELECT * FROM ({all_features_sql()}) a WHERE {stored_key}"
    update = f"{append_new} AND a.symbol IN ({LISTED_SYMBOLS_SQL})"
    incremental = f"""
SELECT a.* FROM ({all_features_sql()}) a
LEFT JOIN (SELECT upper(trim(symbol)) AS symbol, max(date) AS cut FROM stored_features GROUP BY 1) c
  USING (symbol)
WHERE c.cut IS NULL OR a.date > c.cut"""
    rebuild = f"""
SELECT * FROM ({all_features_sql(f"({TOUCH_ON_UPDATE_SQL})")}) a
WHERE symbol IN (SELECT s FROM ({WINNING_CORRECTIONS_SQL}) w)"""
    bars_after = f"""(
  SELECT * FROM daily_bars
  UNION ALL
  SELECT f.symbol, f.date, f.open, f.high, f.low, f.close, f.volume,
         TIMESTAMP '2027-01-04 07:00:00', TIMESTAMP '2027-01-04 07:00:00'
  FROM ({FIRST_ARRIVAL_SQL}) f JOIN ({NEXT_FETCH_WINDOW_SQL}) w USING (symbol)
  WHERE w.start_date IS NULL OR (f.date >= w.start_date AND f.date < w.end_date))"""
    morning = f"""
WITH w AS ({NEXT_FETCH_WINDOW_SQL}),
bars2 AS (SELECT * FROM {bars_after} b),
added AS (SELECT upper(trim(symbol)) AS symbol, count(*) AS n FROM bars2
          WHERE created_at = TIMESTAMP '2027-01-04 07:00:00'
            AND NOT EXISTS (SELECT 1 FROM daily_bars d WHERE d.symbol = bars2.symbol AND d.date = bars2.date)
          GROUP BY 1),
newf AS (SELECT * FROM ({all_features_sql("bars2")}) a
         WHERE {stored_key} AND a.symbol IN ({LISTED_SYMBOLS_SQL})),
feats2 AS (SELECT upper(trim(symbol)) AS symbol, date FROM stored_features
           UNION ALL SELECT symbol, date FROM newf),
ds AS (SELECT upper(trim(b.symbol)) AS symbol, count(*) AS n FROM bars2 b
       JOIN feats2 f ON upper(trim(b.symbol)) = f.symbol AND b.date = f.date GROUP BY 1)
SELECT w.symbol,
       CASE WHEN w.latest_date IS NULL THEN 'Backfilled'
            WHEN coalesce(added.n, 0) = 0 THEN 'Empty' ELSE 'Success' END AS status,
       coalesce(added.n, 0) AS bars_added,
       (SELECT count(*) FROM newf WHERE newf.symbol = w.symbol) AS features_added,
       coalesce(ds.n, 0) AS dataset_rows
FROM w LEFT JOIN added USING (symbol) LEFT JOIN ds USING (symbol)"""
    return append_new, update, incremental, rebuild, morning


(APPEND_NEW_FEATURES_SQL, UPDATE_FEATURES_SQL, INCREMENTAL_FEATURES_SQL,
 REBUILD_SYMBOL_FEATURES_SQL, MORNING_REFRESH_SQL) = _feature_jobs_sql()
