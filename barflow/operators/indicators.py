"""Technical indicators per symbol, computed over rows in date order.

All indicators count rows, not calendar days: a weekend or a missing day is
simply the next row.  A NaN close counts as NULL everywhere.

Plan shape: every window is partitioned by ``symbol``, so the whole table
is hash-partitioned once and each symbol's rows are sorted once.  The
moving average, deviation, lags and running counts share one window spec
(Spark fuses them into one Window operator).  Stored bars are unique per
(symbol, date), so one symbol's partition holds at most its trading days:
about 252 rows a year, 25,000 for a century, whatever the table's size;
many symbols spread over the tasks, and Spark's window operator spills if
a partition outgrows memory.

Exponential smoothing (EMA and Wilder's RSI averages) is a recurrence,
``e_k = w * e_(k-1) + alpha * y_k`` with ``w = 1 - alpha``, which Spark SQL
has no function for.  It is evaluated here as a block scan that stays in
the JVM and never gathers a symbol's series in one place:

* the k-th input row of a symbol falls in block ``b = k // B`` at offset
  ``i = k % B``;
* inside a block, ``S_k = sum(y_j * w**-i_j)`` is a plain running sum
  (exponents stay below ``B``, so nothing overflows);
* the value entering block ``b`` is the geometric sum of earlier blocks'
  end values ``P_c = w**(B-1) * S_end(c)``, weighted ``W**(b-1-c)`` with
  ``W = w**B``.  A RANGE frame over block numbers collects the end value of
  every earlier block (one small struct per block, about six per 25 years
  of daily bars), and each weight is computed directly, so the sum is
  exact: weights only shrink, and underflow to zero at worst;
* ``e_k = w**(k-s) * seed + alpha * (w**i * S_k + w**(i+1) * Q_b)``.

Each step is a window function or column arithmetic.  The result agrees
with the sequential recurrence to about 1e-15 relative.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import nan_to_null

KEY = "symbol"
ORDER = "date"
BLOCK_ROWS = 1024
# Largest in-block scale factor w**-(B-1) allowed, as a natural log (e**300).
MAX_LOG_SCALE = 300.0

FEATURE_OUTPUT = [
    "symbol", "date", "close", "volume", "ema_10", "ema_12", "ema_26", "macd",
    "sma_20", "std_20", "upper_band", "lower_band", "prev_volume", "volume_change_perc",
]


@dataclass(frozen=True)
class Recurrence:
    """``out_k = (1 - alpha) * out_(k-1) + alpha * input_k`` for ``k > seed_index``.

    ``out`` is ``seed`` at ``k = seed_index`` and NULL before it.  ``input``
    must be NULL on rows that add nothing (before the seed, or without a
    value); ``seed`` must be defined on every row with ``k >= seed_index``.
    """

    name: str
    alpha: float
    input: Column
    seed: Column
    seed_index: int = 0


def smooth(df: DataFrame, recurrences: Sequence[Recurrence], index: str, marker: Column,
           key: str = KEY, order: str = ORDER, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add one column per recurrence, evaluated by the block scan.

    ``index`` is each row's input number k (0, 1, ... over rows that carry
    input; rows without input repeat the previous number, -1 before the
    first).  ``marker`` is true on rows that carry input.
    """
    for r in recurrences:
        if not 0.0 < r.alpha < 1.0:
            raise ValueError(f"smoothing factor of {r.name} must be in (0, 1), got {r.alpha}")
    # Keep w**-(B-1) far from overflow for the fastest-decaying recurrence.
    steepest = max(-math.log1p(-r.alpha) for r in recurrences)
    B = max(2, min(block_rows, int(MAX_LOG_SCALE / steepest) + 1))
    blk, off = "__blk", "__off"
    out = (df.withColumn(blk, F.floor(F.col(index) / B).cast("long"))
             .withColumn(off, (F.col(index) - F.col(blk) * B).cast("int")))
    in_block = (Window.partitionBy(key, blk).orderBy(order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = {}
    for r in recurrences:
        w = 1.0 - r.alpha
        term = r.input * F.pow(F.lit(w), -F.col(off))
        sums[r.name] = F.coalesce(F.sum(term).over(in_block), F.lit(0.0))
    out = out.withColumns({f"__s_{name}": col for name, col in sums.items()})

    is_end = marker & (F.col(off) == B - 1)
    ends = F.struct(F.col(blk).alias("b"), *[
        (F.col(f"__s_{r.name}") * (1.0 - r.alpha) ** (B - 1)).alias(r.name)
        for r in recurrences])
    earlier_blocks = Window.partitionBy(key).orderBy(blk).rangeBetween(Window.unboundedPreceding, -1)
    out = out.withColumn("__ends", F.collect_list(F.when(is_end, ends)).over(earlier_blocks))

    results = {}
    for r in recurrences:
        w = 1.0 - r.alpha
        big_w = w ** B

        carry = F.aggregate("__ends", F.lit(0.0), _carry_adder(r.name, big_w, blk))
        value = (F.pow(F.lit(w), F.col(index) - r.seed_index) * r.seed
                 + r.alpha * (F.pow(F.lit(w), F.col(off)) * F.col(f"__s_{r.name}")
                              + F.pow(F.lit(w), F.col(off) + 1) * carry))
        results[r.name] = F.when(F.col(index) >= r.seed_index, value)
    out = out.withColumns(results)
    return out.drop(blk, off, "__ends", *[f"__s_{r.name}" for r in recurrences])


def _carry_adder(name: str, big_w: float, blk: str):
    def add(acc: Column, end: Column) -> Column:
        return acc + F.pow(F.lit(big_w), F.col(blk) - 1 - end["b"]) * end[name]
    return add


def _series(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(order)


def compute_indicators(bars: DataFrame, *, column: str = "close", spans: Sequence[int] = (10, 12, 26),
                       macd_spans: tuple[int, int] | None = (12, 26), sma_rows: int | None = 20,
                       band_width: float = 2.0, volume_lag: int | None = 1,
                       rsi_period: int | None = None, return_periods: int | None = None,
                       key: str = KEY, order: str = ORDER,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the requested indicator columns to ``bars`` in one pass.

    Columns added: ``ema_<span>`` per span, ``macd``, ``sma_<n>``,
    ``std_<n>``, ``upper_band``, ``lower_band``, ``prev_volume``,
    ``volume_change_perc``, ``rsi_<p>`` and ``ret_<p>`` as requested.
    Input columns are kept as they are.
    """
    w = _series(key, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    value = "__x"
    uses_value = bool(spans or sma_rows or rsi_period or return_periods)
    out = bars.withColumn(value, nan_to_null(F.col(column).cast("double")) if uses_value
                          else F.lit(None).cast("double"))
    first_cols = {}
    if spans or rsi_period:
        first_cols["__k"] = (F.count(value).over(running) - 1).cast("long")
        first_cols["__x0"] = F.first(value, ignorenulls=True).over(running)
    if sma_rows:
        frame = w.rowsBetween(-(sma_rows - 1), 0)
        first_cols[f"sma_{sma_rows}"] = F.avg(value).over(frame)
        first_cols[f"std_{sma_rows}"] = F.stddev_samp(value).over(frame)
    if volume_lag:
        first_cols["prev_volume"] = F.lag("volume", volume_lag).over(w)
    if rsi_period:
        first_cols["__prev_nn"] = F.last(value, ignorenulls=True).over(before)
    if return_periods:
        first_cols["__lagged"] = F.lag(value, return_periods).over(w)
    out = out.withColumns(first_cols)

    has_value = F.col(value).isNotNull()
    recurrences = [
        Recurrence(f"ema_{span}", 2.0 / (span + 1),
                   F.when(F.col("__k") >= 1, F.col(value)), F.col("__x0"))
        for span in spans
    ]
    if rsi_period:
        p = rsi_period
        change = F.col(value) - F.col("__prev_nn")
        first_changes = F.col("__k").between(1, p)
        out = out.withColumns({
            "__gain": F.when(change.isNotNull(), F.greatest(change, F.lit(0.0))),
            "__loss": F.when(change.isNotNull(), F.greatest(-change, F.lit(0.0))),
        }).withColumns({
            "__g0": F.sum(F.when(first_changes, F.col("__gain"))).over(running) / p,
            "__l0": F.sum(F.when(first_changes, F.col("__loss"))).over(running) / p,
        })
        later = has_value & (F.col("__k") > p)
        recurrences += [
            Recurrence("__avg_gain", 1.0 / p, F.when(later, F.col("__gain")), F.col("__g0"), p),
            Recurrence("__avg_loss", 1.0 / p, F.when(later, F.col("__loss")), F.col("__l0"), p),
        ]
    if recurrences:
        out = smooth(out, recurrences, "__k", has_value, key, order, block_rows)

    derived = {}
    if macd_spans:
        fast, slow = macd_spans
        derived["macd"] = F.col(f"ema_{fast}") - F.col(f"ema_{slow}")
    if sma_rows:
        mid, dev = F.col(f"sma_{sma_rows}"), F.col(f"std_{sma_rows}")
        derived["upper_band"] = mid + band_width * dev
        derived["lower_band"] = mid - band_width * dev
    if volume_lag:
        derived["volume_change_perc"] = (
            F.try_divide(F.col("volume").cast("double") - F.col("prev_volume").cast("double"),
                         F.col("prev_volume").cast("double")) * 100.0)
    if rsi_period:
        g, lo = F.col("__avg_gain"), F.col("__avg_loss")
        derived[f"rsi_{rsi_period}"] = F.when(
            has_value & ((g + lo) != 0), 100.0 * g / (g + lo))
    if return_periods:
        derived[f"ret_{return_periods}"] = F.try_divide(F.col(value), F.col("__lagged")) - 1.0
    out = out.withColumns(derived)
    internal = [c for c in out.columns if c.startswith("__")] + [value]
    return out.drop(*internal)


def ema(bars: DataFrame, column: str = "close", span: int = 10, output: str | None = None,
        key: str = KEY, order: str = ORDER) -> DataFrame:
    """Add the EMA of ``column`` over ``span`` rows, seeded by the first value.

    ``alpha = 2 / (span + 1)``; NULL until the first non-null value, which
    is its own EMA; a NULL or NaN value carries the previous EMA.
    """
    out = compute_indicators(bars, column=column, spans=(span,), macd_spans=None, sma_rows=None,
                             volume_lag=None, key=key, order=order)
    name = output or f"ema_{span}"
    return out.withColumnRenamed(f"ema_{span}", name) if name != f"ema_{span}" else out


def macd(bars: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """Add ``ema_<fast>``, ``ema_<slow>`` and the MACD line (their difference)."""
    return compute_indicators(bars, spans=(fast, slow), macd_spans=(fast, slow),
                              sma_rows=None, volume_lag=None)


def sma(bars: DataFrame, rows: int = 20, column: str = "close") -> DataFrame:
    """Add ``sma_<rows>``: mean of the non-null values in the last ``rows`` rows."""
    w = _series(KEY, ORDER).rowsBetween(-(rows - 1), 0)
    return bars.withColumn(f"sma_{rows}", F.avg(nan_to_null(F.col(column))).over(w))


def rolling_std(bars: DataFrame, rows: int = 20, column: str = "close") -> DataFrame:
    """Add ``std_<rows>``: sample deviation over the last ``rows`` rows."""
    w = _series(KEY, ORDER).rowsBetween(-(rows - 1), 0)
    return bars.withColumn(f"std_{rows}", F.stddev_samp(nan_to_null(F.col(column))).over(w))


def bollinger_bands(bars: DataFrame, rows: int = 20, width: float = 2.0) -> DataFrame:
    """Add the moving average, its deviation and the bands ``sma +/- width*std``."""
    return compute_indicators(bars, spans=(), macd_spans=None, sma_rows=rows,
                              band_width=width, volume_lag=None)


def volume_change(bars: DataFrame, lag: int = 1) -> DataFrame:
    """Add the previous row's volume and the percent change from it."""
    return compute_indicators(bars, spans=(), macd_spans=None, sma_rows=None, volume_lag=lag)


def rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Add Wilder's RSI over ``period`` changes of the non-null closes."""
    return compute_indicators(bars, spans=(), macd_spans=None, sma_rows=None,
                              volume_lag=None, rsi_period=period)


def returns(bars: DataFrame, periods: int = 1) -> DataFrame:
    """Add ``ret_<periods>``: close over the close ``periods`` rows back, minus 1."""
    return compute_indicators(bars, spans=(), macd_spans=None, sma_rows=None,
                              volume_lag=None, return_periods=periods)


def all_features(bars: DataFrame) -> DataFrame:
    """EMA 10/12/26, MACD, Bollinger Bands and volume change per bar."""
    return compute_indicators(bars.select(KEY, ORDER, "close", "volume")).select(*FEATURE_OUTPUT)


def extended_features(bars: DataFrame) -> DataFrame:
    """``all_features`` plus RSI 14 and the one-row return, in one pass."""
    out = compute_indicators(bars.select(KEY, ORDER, "close", "volume"),
                             rsi_period=14, return_periods=1)
    return out.select(*FEATURE_OUTPUT, "rsi_14", "ret_1")


# --- DuckDB statements of the indicators (used by the tests) --------------------
# The EMA is folded over the list of non-null closes up to each row, which is
# quadratic and only meant for checking on small tables.

_FRAMED_SQL = """
WITH b AS (SELECT symbol, date, close, volume,
                  CASE WHEN (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE close END AS x FROM {source})
SELECT symbol, date, close, volume, x,
       list(x) FILTER (WHERE x IS NOT NULL) OVER w_run AS xs,
       avg(x) OVER (w ROWS 19 PRECEDING) AS sma_20,
       stddev_samp(x) OVER (w ROWS 19 PRECEDING) AS std_20,
       lag(volume) OVER w AS prev_volume,
       lag(x) OVER w AS lagged
FROM b
WINDOW w AS (PARTITION BY symbol ORDER BY date),
       w_run AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)"""


def _ema_sql(span: int) -> str:
    return (f"CASE WHEN len(xs) > 0 THEN list_reduce(xs, lambda e, v: "
            f"e + (2::DOUBLE / {span + 1}) * (v - e)) END")


def all_features_sql(source: str = "daily_bars") -> str:
    """The feature table over ``source`` (a table, view or parenthesised query)."""
    return f"""
SELECT symbol, date, close, volume, ema_10, ema_12, ema_26, ema_12 - ema_26 AS macd,
       sma_20, std_20, sma_20 + 2 * std_20 AS upper_band, sma_20 - 2 * std_20 AS lower_band,
       prev_volume, (volume - prev_volume) / nullif(prev_volume, 0) * 100 AS volume_change_perc
FROM (SELECT *, {_ema_sql(10)} AS ema_10, {_ema_sql(12)} AS ema_12, {_ema_sql(26)} AS ema_26
      FROM ({_FRAMED_SQL.format(source=source)}) f) e"""


ALL_FEATURES_SQL = all_features_sql()

EMA_SQL = f"SELECT symbol, date, close, ema_10 FROM ({ALL_FEATURES_SQL}) a"
MACD_SQL = f"SELECT symbol, date, ema_12, ema_26, macd FROM ({ALL_FEATURES_SQL}) a"
SMA_SQL = f"SELECT symbol, date, sma_20 FROM ({ALL_FEATURES_SQL}) a"
ROLLING_STD_SQL = f"SELECT symbol, date, std_20 FROM ({ALL_FEATURES_SQL}) a"
BOLLINGER_BANDS_SQL = (f"SELECT symbol, date, sma_20, std_20, upper_band, lower_band "
                       f"FROM ({ALL_FEATURES_SQL}) a")
VOLUME_CHANGE_SQL = (f"SELECT symbol, date, volume, prev_volume, volume_change_perc "
                     f"FROM ({ALL_FEATURES_SQL}) a")

RETURNS_SQL = f"""
SELECT symbol, date, close, x / nullif(lagged, 0) - 1 AS ret_1
FROM ({_FRAMED_SQL.format(source="daily_bars")}) f"""

RSI_SQL = f"""
WITH g AS (
  SELECT symbol, date, close, x,
         list_transform(range(2, len(xs) + 1), lambda i: greatest(xs[i] - xs[i - 1], 0)) AS gains,
         list_transform(range(2, len(xs) + 1), lambda i: greatest(xs[i - 1] - xs[i], 0)) AS losses
  FROM ({_FRAMED_SQL.format(source="daily_bars")}) f),
s AS (
  SELECT *, CASE WHEN x IS NOT NULL AND len(gains) >= 14 THEN
              list_reduce(gains[15:], lambda a, v: a + (v - a) / 14, list_avg(gains[1:14])) END AS ag,
            CASE WHEN x IS NOT NULL AND len(losses) >= 14 THEN
              list_reduce(losses[15:], lambda a, v: a + (v - a) / 14, list_avg(losses[1:14])) END AS al
  FROM g)
SELECT symbol, date, close, CASE WHEN ag + al <> 0 THEN 100 * ag / (ag + al) END AS rsi_14 FROM s"""

EXTENDED_FEATURES_SQL = f"""
SELECT a.*, r.rsi_14, t.ret_1
FROM ({ALL_FEATURES_SQL}) a
JOIN ({RSI_SQL}) r USING (symbol, date)
JOIN ({RETURNS_SQL}) t USING (symbol, date)"""
