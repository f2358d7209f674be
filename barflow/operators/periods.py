"""Reports on any period from one stored summary per trading day.

A day's summary holds exact counts and two sketches that can be merged: one of
the symbols traded and one of how the returns were distributed.  Its size has a
bound however many symbols trade, so a report on ten years reads some 2,500
small rows and no bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators import indicators
from barflow.sources import read_if_exists

#: log2 of the slots of a symbol sketch: a standard error of 0.8 %.
SYMBOL_SLOTS = 14
#: Size of a return sketch: ranks are off by some 0.3 % of the values.
RETURN_SIZE = 1000
UNITS = ["month", "quarter", "year"]
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_summaries(bars: DataFrame) -> DataFrame:
    """One row per date with its bars, symbols and one-row returns in brief.

    Sketches leave out NaN, the return between two infinite closes; it enters as
    infinity, and ``numbers`` and ``largest`` tell later which of the two was meant.
    """
    number = F.when(~F.isnan("ret_1"), F.col("ret_1"))
    return indicators.returns(bars.select("symbol", "date", "close")).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("symbol", SYMBOL_SLOTS).alias("symbols"),
        F.count("ret_1").alias("n"), F.count(number).alias("numbers"), F.max(number).alias("largest"),
        F.kll_sketch_agg_double(F.nanvl("ret_1", F.lit(float("inf"))), RETURN_SIZE).alias("returns"))


def store_new_days(bars: DataFrame, path: str) -> DataFrame:
    """Add the dates that the table at ``path`` lacks, and return the whole table.

    Stored days stay as they are.  A day is one row, so a run that was cut short is
    completed by the next.
    """
    stored = read_if_exists(bars.sparkSession, path, schemas.DAY_SUMMARIES)
    (daily_summaries(bars).join(stored.select("date"), "date", "left_anti")
     .sortWithinPartitions("date").write.mode("append").parquet(path))
    return read_if_exists(bars.sparkSession, path, schemas.DAY_SUMMARIES)


def profile_periods(summaries: DataFrame, units: list[str] = UNITS) -> DataFrame:
    """Rows, symbols and quantiles of returns for every calendar period, from daily summaries alone.

    Returns unit, start, rows, approx_symbols, n, p05, p50, p95.  For a period of
    another kind, filter the summaries by date and group them in the same way.
    """
    periods = F.explode(F.array(*[F.struct(F.lit(u).alias("unit"), F.trunc("date", u).alias("start")) for u in units]))
    merged = (summaries.withColumn("period", periods).groupBy("period.unit", "period.start").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
        F.sum("n").alias("n"), F.sum("numbers").alias("numbers"), F.max("largest").alias("largest"),
        F.kll_merge_agg_double("returns", RETURN_SIZE).alias("returns")))

    def quantile(q: float) -> F.Column:
        value = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("returns", F.lit(q)))
        beyond = F.when(q * F.col("n") <= F.col("numbers"), F.col("largest")).otherwise(float("nan"))
        return F.when(value == float("inf"), beyond).otherwise(value)

    return merged.select("unit", "start", "rows", "approx_symbols", "n", *[quantile(q).alias(c) for c, q in QUANTILES.items()])
