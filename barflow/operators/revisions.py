"""What the vendor sent later: healing stored history, and what was known when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import canonical_symbol, latest, ntz_literal, same_values
from barflow.operators.ingest import (
    ARRIVAL, BAR_COLUMNS, DEFAULT_BATCH_TS, KEY, OHLCV, latest_stored_dates, stamp_audit,
)
from barflow.operators.quality import _CONFORMED_SQL, _RULE_SQL, broken_rule


def history_repairs(conformed: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars to add or restate: symbol, date, the five values, action.

    The latest good landed copy of each bar counts.  It is 'added' if its date
    is missing before the symbol's latest stored bar, and 'restated' if it
    arrived after the stored bar's last change and differs from it.  Symbols
    without stored bars are left to the backfill.
    """
    newest = (conformed.where(broken_rule().isNull()).groupBy(*KEY).agg(latest(ARRIVAL, OHLCV).alias("r"))
              .select(*KEY, "r.fetched_at", *[f"r.{c}" for c in OHLCV]))
    stored = bars.select(canonical_symbol("symbol").alias("symbol"), "date", "last_modified_at",
                         *[F.col(c).alias(f"old_{c}") for c in OHLCV], F.lit(True).alias("stored"))
    differs = ~same_values(OHLCV, [f"old_{c}" for c in OHLCV])
    action = (F.when(F.col("stored").isNull(), "added")
              .when((F.col("fetched_at") > F.col("last_modified_at")) & differs, "restated"))
    return (newest.join(stored, KEY, "left").join(latest_stored_dates(bars), "symbol")
            .where("date <= latest_date").withColumn("action", action)
            .where("action IS NOT NULL").select(*KEY, *OHLCV, "action"))


def repaired_bars(bars: DataFrame, repairs: DataFrame, batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """The bar table with ``repairs`` in it; a restated bar keeps its creation time."""
    new = repairs.where("action = 'restated'").select(
        F.col("symbol").alias("key"), "date", *[F.col(c).alias(f"new_{c}") for c in OHLCV], F.lit(True).alias("hit"))
    value = lambda c: F.when(F.col("hit"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
    modified = F.when(F.col("hit"), ntz_literal(batch_ts)).otherwise(F.col("last_modified_at"))
    kept = (bars.withColumn("key", canonical_symbol("symbol")).join(new, ["key", "date"], "left")
            .select(*KEY, *map(value, OHLCV), "created_at", modified.alias("last_modified_at")))
    return kept.unionByName(stamp_audit(repairs.where("action = 'added'"), batch_ts).select(*BAR_COLUMNS))


def forecast_inputs_as_known(predictions: DataFrame, feed: DataFrame, bars: DataFrame, rows: int = 60) -> DataFrame:
    """The closes each forecast could see: symbol, origin_date, inputs, changed_since.

    ``inputs`` are the latest ``rows`` closes dated before the forecast's day,
    as they had arrived by the end of it; ``changed_since`` counts those whose
    stored close is another one today, or missing.

    Copies are first reduced to one per bar and day of arrival.  A symbol's
    history is then one row, bounded by its trading days, which every forecast
    of the symbol filters for itself.
    """
    day = F.to_date("fetched_at").alias("day")
    copies = (feed.groupBy(canonical_symbol("symbol").alias("symbol"), F.to_date("Date").alias("date"), day)
              .agg(F.max_by("Close", F.struct(*ARRIVAL)).alias("close"))
              .groupBy(*KEY).agg(F.collect_list(F.struct("day", "close")).alias("copies")))
    stored = bars.select(canonical_symbol("symbol").alias("symbol"), "date", F.struct("close").alias("now"))
    history = (copies.join(stored, KEY, "left").groupBy("symbol")
               .agg(F.sort_array(F.collect_list(F.struct("date", "now", "copies"))).alias("history")))
    origins = predictions.select(canonical_symbol("symbol").alias("symbol"), "origin_date").distinct()

    origin = F.col("origin_date")
    by_then = F.transform(F.filter("history", lambda b: b["date"] < origin), lambda b: F.struct(
        b["now"].alias("now"), F.array_max(F.filter(b["copies"], lambda c: c["day"] <= origin)).alias("seen")))
    known = F.filter(by_then, lambda b: b["seen"].isNotNull())
    changed = lambda b: b["now"].isNull() | ~b["now"]["close"].eqNullSafe(b["seen"]["close"])
    return (origins.join(history, "symbol", "left")
            .select("symbol", "origin_date", F.coalesce(known, F.array()).alias("known"))
            .select("symbol", "origin_date",
                    F.slice("known", F.greatest(F.size("known") - rows + 1, F.lit(1)), rows).alias("known"))
            .select("symbol", "origin_date", F.transform("known", lambda b: b["seen"]["close"]).alias("inputs"),
                    F.size(F.filter("known", changed)).cast("long").alias("changed_since")))


def bar_versions(conformed: DataFrame) -> DataFrame:
    """Every set of values a landed bar had, and from when to when it was the current one.

    Of a bar's copies fetched at the same moment the last one counts.  Copies
    that repeat the values before them (null equal to null, NaN to NaN) add
    nothing; values that return after a change are a new version.  Returns
    symbol, date, version (from 1), the five values, valid_from, valid_to
    (null for the current version).
    """
    at_once = latest(["delivery_id", "line_no"], OHLCV).alias("r")
    copies = (conformed.groupBy(*KEY, "fetched_at").agg(at_once)
              .select(*KEY, "fetched_at", F.struct(*[F.col(f"r.{c}") for c in OHLCV]).alias("bar")))
    in_order = Window.partitionBy(*KEY).orderBy("fetched_at")
    before = F.lag("bar").over(in_order)
    changed = copies.withColumn("is_new", before.isNull() | ~F.col("bar").eqNullSafe(before)).where("is_new")
    return changed.select(*KEY, F.row_number().over(in_order).alias("version"), "bar.*", F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(in_order).alias("valid_to"))


# --- DuckDB statements of the same results (used by the tests) -------------------

REPAIR_HISTORY_SQL = f"""
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                              ORDER BY fetched_at DESC, delivery_id DESC, line_no DESC) AS rn
                 FROM ({_CONFORMED_SQL}) c WHERE {_RULE_SQL} IS NULL) r WHERE rn = 1),
l AS (SELECT upper(trim(symbol)) AS symbol, max(date) AS latest_date FROM daily_bars GROUP BY 1)
SELECT w.symbol, w.date, w.open, w.high, w.low, w.close, w.volume,
       CASE WHEN b.symbol IS NULL THEN 'added' ELSE 'restated' END AS action
FROM w JOIN l ON w.symbol = l.symbol AND w.date <= l.latest_date
LEFT JOIN daily_bars b ON upper(trim(b.symbol)) = w.symbol AND b.date = w.date
WHERE b.symbol IS NULL OR (w.fetched_at > b.last_modified_at AND (
      w.open IS DISTINCT FROM b.open OR w.high IS DISTINCT FROM b.high OR w.low IS DISTINCT FROM b.low
      OR w.close IS DISTINCT FROM b.close OR w.volume IS DISTINCT FROM b.volume))"""

FORECAST_INPUTS_AS_KNOWN_SQL = f"""
WITH o AS (SELECT DISTINCT upper(trim(symbol)) AS symbol, origin_date FROM predictions),
seen AS (
  SELECT o.symbol, o.origin_date, c.date, c.close,
         row_number() OVER (PARTITION BY o.symbol, o.origin_date, c.date
                            ORDER BY fetched_at DESC, delivery_id DESC, line_no DESC) AS copy_no
  FROM o JOIN ({_CONFORMED_SQL}) c
    ON c.symbol = o.symbol AND CAST(fetched_at AS DATE) <= o.origin_date AND c.date < o.origin_date),
last AS (SELECT *, row_number() OVER (PARTITION BY symbol, origin_date ORDER BY date DESC) AS back
         FROM seen WHERE copy_no = 1),
k AS (SELECT l.symbol, l.origin_date, list(l.close ORDER BY l.date) AS inputs,
             count(*) FILTER (WHERE b.symbol IS NULL OR b.close IS DISTINCT FROM l.close) AS changed_since
      FROM last l LEFT JOIN daily_bars b ON upper(trim(b.symbol)) = l.symbol AND b.date = l.date
      WHERE back <= 60 GROUP BY ALL)
SELECT o.symbol, o.origin_date, coalesce(inputs, []) AS inputs, coalesce(changed_since, 0) AS changed_since
FROM o LEFT JOIN k USING (symbol, origin_date)"""


_BAR_TEXT = "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in OHLCV) + ")"

BAR_VERSIONS_SQL = f"""
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, CAST("Date" AS DATE) AS date, "Open" AS open, "High" AS high, "Low" AS low,
         "Close" AS close, "Volume" AS volume, fetched_at
  FROM feed
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), CAST("Date" AS DATE), fetched_at
                             ORDER BY delivery_id DESC, line_no DESC) = 1),
n AS (
  SELECT * FROM c
  QUALIFY {_BAR_TEXT} IS DISTINCT FROM lag({_BAR_TEXT}) OVER (PARTITION BY symbol, date ORDER BY fetched_at))
SELECT symbol, date, row_number() OVER w AS version, open, high, low, close, volume, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM n WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at)"""
