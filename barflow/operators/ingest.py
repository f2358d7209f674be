"""Turning landed vendor lines into stored bars, and keeping bars current.

Arrival order is ``(fetched_at, delivery_id, line_no)``.  "First write
wins" and "latest copy wins" are aggregates over a struct led by those
fields, so copies of a hot key are combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from barflow.functions import canonical_symbol, earliest, latest, ntz_literal, same_values

KEY = ["symbol", "date"]
ARRIVAL = ["fetched_at", "delivery_id", "line_no"]
OHLCV = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "date", *OHLCV, "created_at", "last_modified_at"]
DEFAULT_BATCH_TS = dt.datetime(2027, 1, 4, 7, 0, 0)


class AppendConflictError(ValueError):
    """Rows about to be appended have keys that are already stored."""

    def __init__(self, conflicts: int):
        super().__init__(f"append refused: {conflicts} conflicting keys")
        self.conflicts = conflicts


def trading_date(col: str, dtype, exchange_tz: str | None = None) -> F.Column:
    """The trading day of a vendor timestamp.

    A zone-free timestamp's own calendar date is the day.  A zoned one is
    an instant: its day is taken on the exchange's clock (``exchange_tz``),
    never on the session's.
    """
    if isinstance(dtype, TimestampType) and exchange_tz:
        session_time = F.col(col).cast("timestamp_ntz")
        return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(exchange_tz), session_time))
    return F.to_date(F.col(col))


def conform_bars(feed: DataFrame, exchange_tz: str | None = None) -> DataFrame:
    """Vendor lines as bar rows: canonical symbol, trading date, lower-case OHLCV.

    One row per feed line; the arrival columns are kept to order copies.
    """
    return feed.select(
        "delivery_id", "line_no", canonical_symbol("symbol").alias("symbol"),
        trading_date("Date", feed.schema["Date"].dataType, exchange_tz).alias("date"),
        F.col("Open").alias("open"), F.col("High").alias("high"),
        F.col("Low").alias("low"), F.col("Close").alias("close"),
        F.col("Volume").alias("volume"), "fetched_at",
    )


def stamp_audit(rows: DataFrame, batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Set ``created_at`` and ``last_modified_at`` to one batch timestamp."""
    ts = ntz_literal(batch_ts)
    return rows.withColumns({"created_at": ts, "last_modified_at": ts})


def first_arrival(conformed: DataFrame, keep: Sequence[str] = ("delivery_id", "line_no")) -> DataFrame:
    """One row per (symbol, date): the values of the earliest-arriving copy."""
    values = [*OHLCV, *[c for c in keep if c not in ARRIVAL]]
    pick = earliest(ARRIVAL, values).alias("r")
    cols = [F.col(f"r.{c}") for c in values] + [F.col(f"r.{c}") for c in keep if c in ARRIVAL]
    return conformed.groupBy(*KEY).agg(pick).select(*KEY, *cols)


def latest_arrival(conformed: DataFrame) -> DataFrame:
    """One row per (symbol, date): the values of the latest-arriving copy."""
    pick = latest(ARRIVAL, OHLCV).alias("r")
    return conformed.groupBy(*KEY).agg(pick).select(*KEY, *[F.col(f"r.{c}") for c in OHLCV])


def stored_keys(bars: DataFrame) -> DataFrame:
    """The (canonical symbol, date) keys of a bar table."""
    return bars.select(canonical_symbol("symbol").alias("symbol"), "date")


def new_rows(conformed: DataFrame, bars: DataFrame) -> DataFrame:
    """Conformed lines whose (symbol, date) is not stored; copies all kept."""
    return conformed.join(stored_keys(bars), KEY, "left_anti")


def insert_ignore(conformed: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows an insert-or-skip adds: unstored keys, earliest copy of each.

    The dedupe runs first (pre-aggregated, hash-partitioned on the key), so
    the anti-join reuses that partitioning and only the stored keys move.
    """
    return first_arrival(conformed).join(stored_keys(bars), KEY, "left_anti")


def strict_conflicts(batch: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol, how many keys of ``batch`` repeat in it or are already stored."""
    counts = batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    stored = stored_keys(bars).distinct().withColumn("stored", F.lit(True))
    return (counts.join(stored, KEY, "left")
            .where((F.col("n") > 1) | F.col("stored").isNotNull())
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("conflicts")))


def latest_stored_dates(bars: DataFrame) -> DataFrame:
    """Per symbol, its latest stored date (a small, per-symbol frame)."""
    return (bars.groupBy(canonical_symbol("symbol").alias("symbol"))
            .agg(F.max("date").alias("latest_date")))


def next_fetch_window(bars: DataFrame, listed: DataFrame, as_of: dt.date) -> DataFrame:
    """Per listed symbol, the half-open date window the next refresh fetches.

    ``start`` is the day after the latest stored bar (NULL when nothing is
    stored); ``end`` is the later of ``start`` and ``as_of``.
    """
    latest_dates = latest_stored_dates(bars)
    start = F.date_add("latest_date", 1)
    return (listed.select("symbol").join(latest_dates, "symbol", "left")
            .select("symbol", "latest_date", start.alias("start_date"),
                    F.greatest(start, F.lit(as_of)).alias("end_date")))


def rows_in_window(conformed: DataFrame, windows: DataFrame) -> DataFrame:
    """Lines inside their symbol's fetch window (all lines when none stored)."""
    inside = (F.col("start_date").isNull()
              | ((F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("end_date"))))
    return (conformed.join(windows.select("symbol", "start_date", "end_date"), "symbol")
            .where(inside).drop("start_date", "end_date"))


def winning_corrections(corrections: DataFrame, bars: DataFrame) -> DataFrame:
    """Per stored bar, the correction that wins it (latest ``corrected_at``,
    then larger ``correction_id``), with its new values."""
    matched = (corrections.withColumn("symbol", canonical_symbol("symbol"))
               .withColumnRenamed("trade_date", "date")
               .join(stored_keys(bars), KEY, "left_semi"))
    pick = latest(["corrected_at", "correction_id"], OHLCV).alias("r")
    return (matched.groupBy(*KEY).agg(pick)
            .select(*KEY, F.col("r.correction_id"), *[F.col(f"r.{c}").alias(f"new_{c}") for c in OHLCV]))


def touch_on_update(bars: DataFrame, corrections: DataFrame,
                    update_ts: dt.datetime = DEFAULT_BATCH_TS, wins: DataFrame | None = None) -> DataFrame:
    """The bar table after applying corrections.

    A matched bar takes all five values of its winning correction (NULLs
    included) and a new ``last_modified_at`` even when nothing changed;
    ``created_at`` never changes; unmatched corrections insert nothing.
    ``wins`` may pass the winning corrections if they are known already.
    """
    wins = winning_corrections(corrections, bars) if wins is None else wins
    joined = bars.withColumn("__sym", canonical_symbol("symbol")).join(
        wins.withColumnRenamed("symbol", "__sym"), ["__sym", "date"], "left")
    hit = F.col("correction_id").isNotNull()
    cols = [F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in OHLCV]
    modified = F.when(hit, ntz_literal(update_ts)).otherwise(F.col("last_modified_at"))
    return joined.select("symbol", "date", *cols, "created_at", modified.alias("last_modified_at"))


def correction_outcomes(corrections: DataFrame, bars: DataFrame, wins: DataFrame | None = None) -> DataFrame:
    """The fate of every correction: applied, superseded or missing.

    ``changed`` says whether an applied correction differs from the stored
    bar in any value (NULL equals NULL, NaN equals NaN); NULL otherwise.
    """
    wins = (winning_corrections(corrections, bars) if wins is None else wins).select(
        F.col("correction_id").alias("winner"), F.col("symbol").alias("w_symbol"),
        F.col("date").alias("w_date"))
    current = bars.select(canonical_symbol("symbol").alias("c_symbol"), F.col("date").alias("c_date"),
                          *[F.col(c).alias(f"old_{c}") for c in OHLCV])
    corr = corrections.withColumn("symbol", canonical_symbol("symbol"))
    joined = (corr.join(current, (F.col("symbol") == F.col("c_symbol"))
                        & (F.col("trade_date") == F.col("c_date")), "left")
              .join(wins, (F.col("symbol") == F.col("w_symbol"))
                    & (F.col("trade_date") == F.col("w_date")), "left"))
    outcome = (F.when(F.col("winner").isNull(), "missing")
               .when(F.col("winner") != F.col("correction_id"), "superseded")
               .otherwise("applied"))
    differs = ~same_values(OHLCV, [f"old_{c}" for c in OHLCV])
    return joined.select("correction_id", "symbol", "trade_date", outcome.alias("outcome"),
                         F.when(outcome == "applied", differs).alias("changed"))


def reset_symbols(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """The bar table without the given symbols (compared canonically)."""
    wanted = [s.strip().upper() for s in symbols]
    return bars.where(~canonical_symbol("symbol").isin(wanted))


def reload_symbols(bars: DataFrame, conformed: DataFrame, symbols: Sequence[str],
                   batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Replace the given symbols' bars with their whole landed history.

    Each key takes its latest-arriving copy, so vendor restatements take
    effect; every other symbol's rows pass through untouched.
    """
    wanted = [s.strip().upper() for s in symbols]
    reloaded = stamp_audit(latest_arrival(conformed.where(F.col("symbol").isin(wanted))), batch_ts)
    return reset_symbols(bars, wanted).unionByName(reloaded.select(*BAR_COLUMNS))


# --- DuckDB statements of what the ingest jobs return (used by the tests) ------

LISTED_SYMBOLS_SQL = """
SELECT DISTINCT upper(trim(ticker)) AS symbol FROM watchlists
WHERE ticker IS NOT NULL AND trim(ticker) <> ''"""

CONFORM_BARS_SQL = """
SELECT delivery_id, line_no, upper(trim(symbol)) AS symbol, CAST("Date" AS DATE) AS date,
       "Open" AS open, "High" AS high, "Low" AS low, "Close" AS close, "Volume" AS volume,
       fetched_at
FROM feed"""

FIRST_ARRIVAL_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at, delivery_id, line_no) AS rn
  FROM ({CONFORM_BARS_SQL}) c) WHERE rn = 1"""

LATEST_ARRIVAL_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at DESC, delivery_id DESC, line_no DESC) AS rn
  FROM ({CONFORM_BARS_SQL}) c) WHERE rn = 1"""

STAMP_AUDIT_SQL = f"""
SELECT delivery_id, line_no, symbol, date, open, high, low, close, volume,
       TIMESTAMP '2027-01-04 07:00:00' AS created_at,
       TIMESTAMP '2027-01-04 07:00:00' AS last_modified_at
FROM ({CONFORM_BARS_SQL}) c"""

NEW_ROWS_SQL = f"""
SELECT delivery_id, line_no, symbol, date, open, high, low, close, volume
FROM ({CONFORM_BARS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b
                  WHERE upper(trim(b.symbol)) = c.symbol AND b.date = c.date)"""

INSERT_IGNORE_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, delivery_id, line_no
FROM ({FIRST_ARRIVAL_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b
                  WHERE upper(trim(b.symbol)) = f.symbol AND b.date = f.date)"""

NEXT_FETCH_WINDOW_SQL = f"""
WITH latest AS (SELECT upper(trim(symbol)) AS symbol, max(date) AS latest_date
                FROM daily_bars GROUP BY 1)
SELECT l.symbol, latest_date, latest_date + 1 AS start_date,
       greatest(latest_date + 1, DATE '2027-01-04') AS end_date
FROM ({LISTED_SYMBOLS_SQL}) l LEFT JOIN latest USING (symbol)"""

REFRESH_BARS_SQL = f"""
WITH w AS ({NEXT_FETCH_WINDOW_SQL}),
new AS (
  SELECT symbol, date FROM ({FIRST_ARRIVAL_SQL}) f JOIN w USING (symbol)
  WHERE w.start_date IS NULL OR (f.date >= w.start_date AND f.date < w.end_date)),
counts AS (SELECT symbol, count(*) AS n FROM new GROUP BY 1)
SELECT w.symbol,
       CASE WHEN w.latest_date IS NULL THEN 'Backfilled'
            WHEN coalesce(n, 0) = 0 THEN 'Empty' ELSE 'Success' END AS status,
       coalesce(n, 0) AS rows_added
FROM w LEFT JOIN counts USING (symbol)"""

INITIAL_LOAD_SQL = f"""
SELECT symbol, date, open, high, low, close, volume,
       TIMESTAMP '2027-01-04 07:00:00' AS created_at,
       TIMESTAMP '2027-01-04 07:00:00' AS last_modified_at
FROM ({FIRST_ARRIVAL_SQL}) f
WHERE symbol IN ({LISTED_SYMBOLS_SQL})"""

BACKFILL_MISSING_SYMBOLS_SQL = f"""
SELECT * FROM ({INITIAL_LOAD_SQL}) i
WHERE symbol NOT IN (SELECT upper(trim(symbol)) FROM daily_bars)"""

RESET_SYMBOLS_SQL = """
SELECT * FROM daily_bars WHERE upper(trim(symbol)) <> 'XQZV'"""

RELOAD_SYMBOLS_SQL = f"""
SELECT * FROM daily_bars WHERE upper(trim(symbol)) <> 'XQZV'
UNION ALL
SELECT symbol, date, open, high, low, close, volume,
       TIMESTAMP '2027-01-04 07:00:00', TIMESTAMP '2027-01-04 07:00:00'
FROM ({LATEST_ARRIVAL_SQL}) l WHERE symbol = 'XQZV'"""

WINNING_CORRECTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, upper(trim(c.symbol)) AS s,
         row_number() OVER (PARTITION BY upper(trim(c.symbol)), c.trade_date
                            ORDER BY c.corrected_at DESC, c.correction_id DESC) AS rn
  FROM bar_corrections c
  WHERE EXISTS (SELECT 1 FROM daily_bars b
                WHERE upper(trim(b.symbol)) = upper(trim(c.symbol)) AND b.date = c.trade_date))
WHERE rn = 1"""

TOUCH_ON_UPDATE_SQL = f"""
WITH w AS ({WINNING_CORRECTIONS_SQL})
SELECT b.symbol, b.date,
       CASE WHEN w.correction_id IS NULL THEN b.open ELSE w.open END AS open,
       CASE WHEN w.correction_id IS NULL THEN b.high ELSE w.high END AS high,
       CASE WHEN w.correction_id IS NULL THEN b.low ELSE w.low END AS low,
       CASE WHEN w.correction_id IS NULL THEN b.close ELSE w.close END AS close,
       CASE WHEN w.correction_id IS NULL THEN b.volume ELSE w.volume END AS volume,
       b.created_at,
       CASE WHEN w.correction_id IS NULL THEN b.last_modified_at
            ELSE TIMESTAMP '2027-01-04 07:00:00' END AS last_modified_at
FROM daily_bars b LEFT JOIN w ON upper(trim(b.symbol)) = w.s AND b.date = w.trade_date"""

APPLY_CORRECTIONS_SQL = f"""
WITH w AS ({WINNING_CORRECTIONS_SQL})
SELECT c.correction_id, upper(trim(c.symbol)) AS symbol, c.trade_date,
       CASE WHEN w.correction_id IS NULL THEN 'missing'
            WHEN w.correction_id <> c.correction_id THEN 'superseded'
            ELSE 'applied' END AS outcome,
       CASE WHEN w.correction_id = c.correction_id THEN NOT (
            c.open IS NOT DISTINCT FROM b.open AND c.high IS NOT DISTINCT FROM b.high
            AND c.low IS NOT DISTINCT FROM b.low AND c.close IS NOT DISTINCT FROM b.close
            AND c.volume IS NOT DISTINCT FROM b.volume) END AS changed
FROM bar_corrections c
LEFT JOIN w ON upper(trim(c.symbol)) = w.s AND c.trade_date = w.trade_date
LEFT JOIN daily_bars b ON upper(trim(b.symbol)) = upper(trim(c.symbol)) AND b.date = c.trade_date"""
