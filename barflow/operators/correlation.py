"""How closely the symbols of a watchlist move together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import canonical_symbol
from barflow.operators.indicators import RETURNS_SQL, returns


def watchlist_correlations(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Pearson correlation of daily returns for every two symbols of a list.

    Returns list_name, symbol_a, symbol_b, n (common dates), correlation: NULL
    for fewer than two dates or a constant side.  Pairs without a common date
    are left out.  A pair that is on several lists is worked out once.
    """
    members = (watchlists.select("list_name", canonical_symbol("ticker").alias("symbol"))
               .where("symbol != ''").distinct())
    other = members.select(F.col("list_name").alias("other_list"), F.col("symbol").alias("symbol_b"))
    listed = (members.withColumnRenamed("symbol", "symbol_a")
              .join(other, F.col("list_name").eqNullSafe(F.col("other_list")) & (F.col("symbol_a") < F.col("symbol_b")))
              .drop("other_list"))
    daily = (returns(bars.select("symbol", "date", "close"), 1).where("ret_1 IS NOT NULL")
             .select(canonical_symbol("symbol").alias("symbol"), "date", "ret_1"))
    side = lambda s: daily.select(F.col("symbol").alias(f"symbol_{s}"), "date", F.col("ret_1").alias(s))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pairs = (listed.select("symbol_a", "symbol_b").distinct()
             .join(side("a"), "symbol_a").join(side("b"), ["symbol_b", "date"])
             .groupBy("symbol_a", "symbol_b").agg(
                 F.count(F.lit(1)).alias("n"),
                 F.when(varies, F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")))
                 .alias("correlation")))
    return listed.join(pairs, ["symbol_a", "symbol_b"]).select("list_name", "symbol_a", "symbol_b", "n", "correlation")


WATCHLIST_CORRELATIONS_SQL = f"""
WITH m AS (SELECT DISTINCT list_name, upper(trim(ticker)) AS symbol FROM watchlists WHERE trim(ticker) <> ''),
r AS (SELECT upper(trim(symbol)) AS symbol, date, ret_1 FROM ({RETURNS_SQL}) x WHERE ret_1 IS NOT NULL)
SELECT a.list_name, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN min(ra.ret_1) < max(ra.ret_1) AND min(rb.ret_1) < max(rb.ret_1)
            THEN covar_pop(ra.ret_1, rb.ret_1) / (stddev_pop(ra.ret_1) * stddev_pop(rb.ret_1)) END AS correlation
FROM m a JOIN m b ON a.list_name = b.list_name AND a.symbol < b.symbol
JOIN r ra ON ra.symbol = a.symbol JOIN r rb ON rb.symbol = b.symbol AND rb.date = ra.date
GROUP BY ALL"""
