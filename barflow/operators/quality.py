"""Data-quality reports over the landed feed, stored bars and stored features.

Counting jobs are written as two-level aggregations (first per key, then
per symbol or date) rather than DISTINCT aggregates, so each level is an
ordinary hash aggregate that Spark pre-aggregates before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import (
    canonical_symbol, earliest, latest, nan_to_null, trading_days_between, usable,
)
from barflow.operators.ingest import ARRIVAL, KEY, OHLCV, first_arrival, latest_stored_dates
from barflow.schemas import INDICATOR_COLUMNS

PRICES = ["open", "high", "low", "close"]

# Value rules for landed lines, in the order a line is checked.
RULES = ["missing_value", "nonpositive_price", "negative_volume", "high_below_low", "outside_range"]


def _missing(c: str) -> Column:
    """NULL, or NaN for the floating-point price columns."""
    col = F.col(c)
    if c == "volume":
        return col.isNull()
    return col.isNull() | F.isnan(col)


def broken_rule(open_: str = "open", high: str = "high", low: str = "low",
                close: str = "close", volume: str = "volume") -> Column:
    """The first value rule a bar breaks, or NULL for a good bar."""
    prices = [open_, high, low, close]
    missing = F.col(volume).isNull()
    for c in prices:
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
    nonpositive = F.lit(False)
    for c in prices:
        nonpositive = nonpositive | (F.col(c) <= 0)
    lo, hi = F.col(low), F.col(high)
    outside = ((F.col(open_) < lo) | (F.col(open_) > hi)
               | (F.col(close) < lo) | (F.col(close) > hi))
    return (F.when(missing, RULES[0]).when(nonpositive, RULES[1])
            .when(F.col(volume) < 0, RULES[2]).when(hi < lo, RULES[3])
            .when(outside, RULES[4]))


def quality_report(bars: DataFrame) -> DataFrame:
    """Per-symbol counts of defective stored bars (a row may count twice)."""
    missing = sum((_missing(c).cast("int") for c in OHLCV), F.lit(0))
    nonpos = F.lit(False)
    for c in PRICES:
        nonpos = nonpos | (F.col(c) <= 0)
    present = F.lit(True)
    for c in PRICES:
        present = present & usable(c)
    outside = present & ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
                         | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")))
    per_key = bars.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(missing).alias("missing"),
        F.count_if(nonpos).alias("nonpos"),
        F.count_if(F.col("volume") < 0).alias("negvol"),
        F.count_if(outside).alias("outside"),
    )
    return per_key.groupBy("symbol").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_keys"),
        F.sum("missing").cast("long").alias("missing_values"),
        F.sum("nonpos").alias("nonpositive_price_rows"),
        F.sum("negvol").alias("negative_volume_rows"),
        F.sum("outside").alias("out_of_range_rows"),
    )


def profile_bars(bars: DataFrame) -> DataFrame:
    """Per-symbol row count, date span, and mean, deviation and quartiles of close.

    The quartiles are exact (linear interpolation at ``p * (n - 1)``); the
    per-symbol value set is bounded by its trading days.
    """
    close = nan_to_null("close")
    q = F.percentile(close, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.avg(close).alias("close_mean"),
        F.stddev_samp(close).alias("close_std"), q.alias("q"))
        .select("symbol", "rows", "first_date", "last_date", "close_mean", "close_std",
                F.col("q")[0].alias("close_q1"), F.col("q")[1].alias("close_median"),
                F.col("q")[2].alias("close_q3")))


def approx_close_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th/50th/90th percentiles of close per symbol.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``), so memory does not grow with a symbol's history.
    """
    close = nan_to_null("close")
    q = F.percentile_approx(close, [0.1, 0.5, 0.9], accuracy)
    return (bars.groupBy("symbol").agg(F.count(close).alias("n"), q.alias("q"))
            .where(F.col("n") > 0)
            .select("symbol", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_symbol_counts(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month of bar dates: exact feed rows and a HyperLogLog symbol count."""
    month = F.trunc("date", "month").alias("month")
    return conformed.groupBy(month).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", rsd).alias("approx_symbols"))


def clean_bars(conformed: DataFrame) -> DataFrame:
    """Good lines only, then the earliest-arriving copy per (symbol, date)."""
    good = conformed.where(broken_rule().isNull())
    return first_arrival(good, keep=()).select(*KEY, *OHLCV)


def quarantine_bad_bars(conformed: DataFrame) -> DataFrame:
    """Lines breaking a value rule, with the first rule each breaks."""
    return (conformed.withColumn("reason", broken_rule()).where(F.col("reason").isNotNull())
            .select("delivery_id", "line_no", "symbol", "date", "reason"))


def conflicting_copies(conformed: DataFrame) -> DataFrame:
    """Keys whose copies disagree, with the first and latest values seen."""
    values = F.struct(*OHLCV)
    return (conformed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(values).alias("variants"),
        earliest(ARRIVAL, ["close", "volume"]).alias("first"),
        latest(ARRIVAL, ["close", "volume"]).alias("last"))
        .where(F.col("variants") >= 2)
        .select(*KEY, "copies", "variants", F.col("first.close").alias("first_close"),
                F.col("first.volume").alias("first_volume"), F.col("last.close").alias("last_close"),
                F.col("last.volume").alias("last_volume")))


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per-symbol feed health: responses, repeated, conflicting and late keys.

    Lines are only ever aggregated, per key and per spelling, so a symbol with
    very many of them needs no single task.  A key's copies conflict when the
    smallest and largest value tuples differ.  A key is late when the first
    copy of some later date arrived before its own; that takes one row per
    trading date of a symbol.
    """
    lines = feed.select("delivery_id", "line_no", "fetched_at", F.col("symbol").alias("raw"),
                        canonical_symbol("symbol").alias("symbol"), F.to_date("Date").alias("date"),
                        *[F.col(c.capitalize()).alias(c) for c in PRICES], F.col("Volume").alias("volume"))
    values = F.struct(*OHLCV)
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    keyed = (lines.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("conflicting"),
        F.min(F.struct(*ARRIVAL)).alias("arrived"))
        .withColumn("late", F.coalesce(F.min("arrived").over(later) < F.col("arrived"), F.lit(False))))
    keys = keyed.groupBy("symbol").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("keys"),
        F.count_if("conflicting").alias("conflicting_keys"), F.count_if("late").alias("late_keys"))
    spellings = (lines.groupBy("symbol", "delivery_id", "raw").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("symbol").agg(F.countDistinct("delivery_id").alias("responses"),
                                        F.countDistinct("raw").alias("raw_spellings")))
    return (keys.join(spellings, "symbol")
            .select("symbol", "rows", "responses", "keys",
                    (F.col("rows") - F.col("keys")).alias("extra_copies"),
                    "conflicting_keys", "late_keys", "raw_spellings"))


def adjusted_close(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored closes adjusted for cash dividends: symbol, date, close, adj_close.

    Closes before an ex-date are lowered by the dividend's share of the last
    usable close before it that exceeds the dividend.  A dividend counts once
    per symbol and ex-date, as it first arrived with a positive amount, and not
    at all after the symbol's latest stored bar or without such a close.
    Stored closes already reflect splits.
    """
    paid = (feed.select(canonical_symbol("symbol").alias("symbol"), F.to_date("Date").alias("date"),
                        *ARRIVAL, F.col("Dividends").alias("dividend"))
            .where((F.col("dividend") > 0) & (F.col("dividend") < float("inf")))
            .groupBy(*KEY).agg(earliest(ARRIVAL, ["dividend"]).alias("first"))
            .select(*KEY, F.col("first.dividend").alias("dividend")))
    stored = bars.select(canonical_symbol("symbol").alias("symbol"), "date", "close")
    latest_bar = stored.groupBy("symbol").agg(F.max("date").alias("latest_date"))
    paid = paid.join(latest_bar, "symbol").where("date <= latest_date")
    before = stored.where("close < double('inf')").select("symbol", F.col("date").alias("bar_date"), "close")
    shares = (paid.join(before, "symbol").where("bar_date < date AND close > dividend")
              .groupBy(*KEY).agg((F.first("dividend") / F.max_by("close", "bar_date")).alias("share")))
    rows = bars.select("symbol", "date", "close", canonical_symbol("symbol").alias("key"), F.lit(0.0).alias("share"),
                       F.lit(True).alias("stored"))
    marks = shares.select("symbol", "date", F.lit(None).cast("double").alias("close"), F.col("symbol").alias("key"),
                          "share", F.lit(False).alias("stored"))
    later = (Window.partitionBy("key").orderBy(F.desc(F.unix_date("date")))
             .rangeBetween(Window.unboundedPreceding, -1))
    factor = F.exp(F.coalesce(F.sum(F.log1p(-F.col("share"))).over(later), F.lit(0.0)))
    return (rows.unionByName(marks).withColumn("adj_close", F.col("close") * factor)
            .where("stored").select("symbol", "date", "close", "adj_close"))


def corporate_actions(feed: DataFrame) -> DataFrame:
    """Dividends and stock splits the vendor reported, one row per (symbol, date).

    Splits and dividends break the continuity of unadjusted closes, and so
    of every indicator built on them; this lists where they happen.  Values
    come from the earliest-arriving copy that carries an action; ``agree``
    says whether every such copy reports the same pair.  Pre-aggregated per
    key, like the other feed reports.
    """
    lines = feed.select(canonical_symbol("symbol").alias("symbol"), F.to_date("Date").alias("date"),
                        *ARRIVAL, F.col("Dividends").alias("dividend"),
                        F.col("Stock_Splits").alias("split"))
    has_action = (F.col("dividend") != 0) | (F.col("split") != 0)
    action = F.when(has_action, F.struct(*ARRIVAL, "dividend", "split"))
    pair = F.when(has_action, F.struct("dividend", "split"))
    return (lines.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(has_action).alias("action_copies"),
        F.min(action).alias("first"), F.min(pair).alias("lo"), F.max(pair).alias("hi"))
        .where(F.col("action_copies") > 0)
        .select(*KEY, F.col("first.dividend").alias("dividend"), F.col("first.split").alias("split"),
                "copies", "action_copies", F.col("lo").eqNullSafe(F.col("hi")).alias("agree")))


def gap_report(bars: DataFrame) -> DataFrame:
    """Bars that follow their previous stored bar with trading days missing."""
    w = Window.partitionBy("symbol").orderBy("date")
    return (bars.select("symbol", "date", F.lag("date").over(w).alias("prev_date"))
            .where(F.col("prev_date").isNotNull())
            .withColumn("missing_days", trading_days_between("prev_date", "date"))
            .where(F.col("missing_days") > 0)
            .select("symbol", "prev_date", "date", "missing_days"))


def missed_late_bars(conformed: DataFrame, bars: DataFrame) -> DataFrame:
    """Landed keys the incremental refresh can never pick up.

    They are dated on or before their symbol's latest stored date yet are
    not stored.  Copies are pre-aggregated per key before any join.
    """
    landed = conformed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"),
                                         F.min("fetched_at").alias("first_fetched_at"))
    latest_dates = latest_stored_dates(bars)
    keys = bars.select(canonical_symbol("symbol").alias("symbol"), "date")
    return (landed.join(latest_dates, "symbol")
            .where(F.col("date") <= F.col("latest_date"))
            .join(keys, KEY, "left_anti")
            .select(*KEY, "copies", "first_fetched_at"))


def daily_coverage(bars: DataFrame) -> DataFrame:
    """Per stored date: symbols with a bar, and those with a usable close."""
    per_key = bars.groupBy("date", "symbol").agg(F.max(usable("close")).alias("ok"))
    return per_key.groupBy("date").agg(F.count(F.lit(1)).alias("symbols"),
                                       F.count_if("ok").alias("with_close"))


def feature_keys(features: DataFrame) -> DataFrame:
    """The (canonical symbol, date) keys of a feature table, repeats kept."""
    return features.select(canonical_symbol("symbol").alias("symbol"), "date")


def feature_lag_report(bars: DataFrame, features: DataFrame, listed: DataFrame) -> DataFrame:
    """Per listed symbol with bars: how far stored features trail stored bars.

    One left join of the bar keys with the feature keys flags the dates
    without a feature row, so a single aggregation gives each symbol's
    latest bar date and its count of unfeatured dates.
    """
    scope = listed.select("symbol")
    bar_dates = (bars.select(canonical_symbol("symbol").alias("symbol"), "date")
                 .join(scope, "symbol", "left_semi").distinct())
    fkeys = feature_keys(features).distinct()
    flagged = bar_dates.join(fkeys.withColumn("featured", F.lit(True)), KEY, "left")
    per_symbol = flagged.groupBy("symbol").agg(
        F.max("date").alias("last_bar_date"),
        F.count_if(F.col("featured").isNull()).alias("bars_without_features"))
    last_feature = fkeys.groupBy("symbol").agg(F.max("date").alias("last_feature_date"))
    return (per_symbol.join(last_feature, "symbol", "left")
            .select("symbol", "last_bar_date", "last_feature_date",
                    F.col("bars_without_features").cast("long")))


def _differs(stored: Column, fresh: Column, tolerance: float) -> Column:
    both_null = stored.isNull() & fresh.isNull()
    both_nan = F.isnan(stored) & F.isnan(fresh)
    close_enough = (stored.isNotNull() & fresh.isNotNull() & ~F.isnan(stored) & ~F.isnan(fresh)
                    & (F.abs(stored - fresh) <= tolerance * F.greatest(F.lit(1.0), F.abs(fresh))))
    return ~F.coalesce(both_null | both_nan | close_enough, F.lit(False))


def stale_feature_rows(features: DataFrame, recomputed: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Stored feature keys whose values no longer match a recomputation."""
    stored = features.select(canonical_symbol("symbol").alias("symbol"), "date",
                             *[F.col(c).cast("double").alias(f"s_{c}") for c in INDICATOR_COLUMNS])
    fresh = recomputed.select("symbol", "date",
                              *[F.col(c).cast("double").alias(f"r_{c}") for c in INDICATOR_COLUMNS])
    diffs = sum((_differs(F.col(f"s_{c}"), F.col(f"r_{c}"), tolerance).cast("int")
                 for c in INDICATOR_COLUMNS), F.lit(0))
    return (stored.join(fresh, KEY).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.max(diffs).alias("mismatched_columns"))
            .withColumn("stale", F.col("mismatched_columns") > 0))


def symbol_coverage(watchlists: DataFrame, feed: DataFrame, bars: DataFrame,
                    features: DataFrame) -> DataFrame:
    """Which symbols are listed, delivered, stored and featured."""
    sources = [("listed", watchlists, "ticker"), ("delivered", feed, "symbol"),
               ("stored", bars, "symbol"), ("featured", features, "symbol")]
    flags = [name for name, _, _ in sources]
    parts = []
    for name, df, col in sources:
        parts.append(df.select(canonical_symbol(col).alias("symbol"),
                               *[F.lit(n == name).alias(n) for n in flags]))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (union.where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .groupBy("symbol").agg(*[F.max(n).alias(n) for n in flags]))


def dedupe_stored_features(features: DataFrame) -> DataFrame:
    """Distinct legacy feature rows with how often each was stored.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, and the
    32-bit columns keep their type.
    """
    cols = [c for c in features.columns if c != "symbol"]
    return (features.withColumn("symbol", canonical_symbol("symbol"))
            .groupBy("symbol", *cols).agg(F.count(F.lit(1)).alias("copies")))


# --- DuckDB statements of the reports (used by the tests) -----------------------

_CONFORMED_SQL = """
SELECT delivery_id, line_no, symbol AS raw_symbol, upper(trim(symbol)) AS symbol,
       CAST("Date" AS DATE) AS date, "Open" AS open, "High" AS high, "Low" AS low,
       "Close" AS close, "Volume" AS volume, fetched_at
FROM feed"""

QUALITY_REPORT_SQL = """
SELECT symbol, count(*) AS rows, count(*) - count(DISTINCT date) AS duplicate_keys,
       sum((open IS NULL OR (CAST(open AS VARCHAR) IN ('nan', '-nan')))::INT + (high IS NULL OR (CAST(high AS VARCHAR) IN ('nan', '-nan')))::INT
           + (low IS NULL OR (CAST(low AS VARCHAR) IN ('nan', '-nan')))::INT + (close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')))::INT
           + (volume IS NULL)::INT) AS missing_values,
       count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive_price_rows,
       count(*) FILTER (WHERE volume < 0) AS negative_volume_rows,
       count(*) FILTER (WHERE NOT ((CAST(open AS VARCHAR) IN ('nan', '-nan')) OR (CAST(high AS VARCHAR) IN ('nan', '-nan')) OR (CAST(low AS VARCHAR) IN ('nan', '-nan')) OR (CAST(close AS VARCHAR) IN ('nan', '-nan')))
                        AND (open < low OR open > high OR close < low OR close > high))
         AS out_of_range_rows
FROM daily_bars GROUP BY symbol"""

PROFILE_BARS_SQL = """
WITH b AS (SELECT *, CASE WHEN (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE close END AS x FROM daily_bars)
SELECT symbol, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       avg(x) AS close_mean, stddev_samp(x) AS close_std,
       quantile_cont(x, 0.25) AS close_q1, quantile_cont(x, 0.5) AS close_median,
       quantile_cont(x, 0.75) AS close_q3
FROM b GROUP BY symbol"""

_RULE_SQL = """
CASE WHEN open IS NULL OR (CAST(open AS VARCHAR) IN ('nan', '-nan')) OR high IS NULL OR (CAST(high AS VARCHAR) IN ('nan', '-nan')) OR low IS NULL OR (CAST(low AS VARCHAR) IN ('nan', '-nan'))
          OR close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) OR volume IS NULL THEN 'missing_value'
     WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
     WHEN volume < 0 THEN 'negative_volume'
     WHEN high < low THEN 'high_below_low'
     WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
END"""

QUARANTINE_BAD_BARS_SQL = f"""
SELECT delivery_id, line_no, symbol, date, reason
FROM (SELECT *, {_RULE_SQL} AS reason FROM ({_CONFORMED_SQL}) c) r WHERE reason IS NOT NULL"""

CLEAN_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at, delivery_id, line_no) AS rn
  FROM ({_CONFORMED_SQL}) c WHERE {_RULE_SQL} IS NULL) g
WHERE rn = 1"""

CONFLICTING_COPIES_SQL = f"""
SELECT symbol, date, count(*) AS copies, count(DISTINCT (open, high, low, close, volume)) AS variants,
       first(close ORDER BY fetched_at, delivery_id, line_no) AS first_close,
       first(volume ORDER BY fetched_at, delivery_id, line_no) AS first_volume,
       last(close ORDER BY fetched_at, delivery_id, line_no) AS last_close,
       last(volume ORDER BY fetched_at, delivery_id, line_no) AS last_volume
FROM ({_CONFORMED_SQL}) c GROUP BY symbol, date
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2"""

FEED_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT *, max(date) OVER (PARTITION BY symbol ORDER BY fetched_at, delivery_id, line_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         row_number() OVER (PARTITION BY symbol, date
                            ORDER BY fetched_at, delivery_id, line_no) AS copy_no
  FROM ({_CONFORMED_SQL}) c0),
keys AS (
  SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS variants,
         bool_or(copy_no = 1 AND prior_max > date) AS late
  FROM c GROUP BY symbol, date)
SELECT s.symbol, s.rows, s.responses, k.keys, s.rows - k.keys AS extra_copies,
       k.conflicting_keys, k.late_keys, s.raw_spellings
FROM (SELECT symbol, count(*) AS rows, count(DISTINCT delivery_id) AS responses,
             count(DISTINCT raw_symbol) AS raw_spellings FROM c GROUP BY symbol) s
JOIN (SELECT symbol, count(*) AS keys, count(*) FILTER (WHERE variants > 1) AS conflicting_keys,
             count(*) FILTER (WHERE late) AS late_keys FROM keys GROUP BY symbol) k USING (symbol)"""

_TRADING_DAY_SQL = ("(isodow(d) <= 5 AND NOT ((month(d) = 1 AND day(d) = 1) "
                    "OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 12 AND day(d) = 25)))")

CORPORATE_ACTIONS_SQL = """
WITH c AS (SELECT upper(trim(symbol)) AS symbol, CAST("Date" AS DATE) AS date, fetched_at, delivery_id,
                  line_no, "Dividends" AS dividend, "Stock_Splits" AS split,
                  "Dividends" <> 0 OR "Stock_Splits" <> 0 AS has_action
           FROM feed)
SELECT symbol, date,
       first(dividend ORDER BY fetched_at, delivery_id, line_no) FILTER (WHERE has_action) AS dividend,
       first(split ORDER BY fetched_at, delivery_id, line_no) FILTER (WHERE has_action) AS split,
       count(*) AS copies, count(*) FILTER (WHERE has_action) AS action_copies,
       count(DISTINCT (dividend, split)) FILTER (WHERE has_action) = 1 AS agree
FROM c GROUP BY symbol, date HAVING count(*) FILTER (WHERE has_action) > 0"""

GAP_REPORT_SQL = f"""
WITH b AS (SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date
           FROM daily_bars),
g AS (SELECT symbol, prev_date, date,
             CAST(len(list_filter(generate_series(prev_date + 1, date - 1, INTERVAL 1 DAY),
                                  lambda d: {_TRADING_DAY_SQL})) AS INTEGER) AS missing_days
      FROM b WHERE prev_date IS NOT NULL AND date - prev_date > 1)
SELECT * FROM g WHERE missing_days > 0"""

MISSED_LATE_BARS_SQL = f"""
WITH latest AS (SELECT upper(trim(symbol)) AS symbol, max(date) AS latest_date
                FROM daily_bars GROUP BY 1)
SELECT c.symbol, c.date, count(*) AS copies, min(fetched_at) AS first_fetched_at
FROM ({_CONFORMED_SQL}) c JOIN latest l ON c.symbol = l.symbol AND c.date <= l.latest_date
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE upper(trim(b.symbol)) = c.symbol
                  AND b.date = c.date)
GROUP BY c.symbol, c.date"""

DAILY_COVERAGE_SQL = """
SELECT date, count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))) AS with_close
FROM daily_bars GROUP BY date"""

FEATURE_LAG_REPORT_SQL = """
WITH listed AS (SELECT DISTINCT upper(trim(ticker)) AS symbol FROM watchlists
                WHERE ticker IS NOT NULL AND trim(ticker) <> ''),
b AS (SELECT DISTINCT upper(trim(symbol)) AS symbol, date FROM daily_bars),
f AS (SELECT DISTINCT upper(trim(symbol)) AS symbol, date FROM stored_features)
SELECT b.symbol, max(b.date) AS last_bar_date,
       (SELECT max(date) FROM f WHERE f.symbol = b.symbol) AS last_feature_date,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.symbol = b.symbol
                                          AND f.date = b.date)) AS bars_without_features
FROM b WHERE b.symbol IN (SELECT symbol FROM listed) GROUP BY b.symbol"""

SYMBOL_COVERAGE_SQL = """
WITH s AS (
  SELECT upper(trim(ticker)) AS symbol, 'l' AS src FROM watchlists
  UNION ALL SELECT upper(trim(symbol)), 'd' FROM feed
  UNION ALL SELECT upper(trim(symbol)), 's' FROM daily_bars
  UNION ALL SELECT upper(trim(symbol)), 'f' FROM stored_features)
SELECT symbol, bool_or(src = 'l') AS listed, bool_or(src = 'd') AS delivered,
       bool_or(src = 's') AS stored, bool_or(src = 'f') AS featured
FROM s WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol"""

DEDUPE_STORED_FEATURES_SQL = """
SELECT upper(trim(symbol)) AS symbol, date, close, volume, ema_10, ema_12, ema_26, macd,
       sma_20, std_20, upper_band, lower_band, prev_volume, volume_change_perc, count(*) AS copies
FROM stored_features GROUP BY ALL"""


def stale_feature_rows_sql(all_features_sql: str) -> str:
    """Stored feature keys compared with ``all_features_sql``."""
    cols = INDICATOR_COLUMNS
    diffs = " + ".join(
        f"(NOT coalesce((s.{c} IS NULL AND r.{c} IS NULL) OR ((CAST(s.{c} AS VARCHAR) IN ('nan', '-nan')) AND (CAST(r.{c} AS VARCHAR) IN ('nan', '-nan'))) "
        f"OR (NOT (CAST(s.{c} AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(r.{c} AS VARCHAR) IN ('nan', '-nan')) "
        f"AND abs(s.{c} - r.{c}) <= 1e-4 * greatest(1, abs(r.{c}))), false))::INT"
        for c in cols)
    return f"""
SELECT s.symbol, s.date, count(*) AS copies, CAST(max({diffs}) AS INTEGER) AS mismatched_columns,
       max({diffs}) > 0 AS stale
FROM (SELECT * REPLACE (upper(trim(symbol)) AS symbol) FROM stored_features) s
JOIN ({all_features_sql}) r ON s.symbol = r.symbol AND s.date = r.date
GROUP BY s.symbol, s.date"""
