"""The symbol universe that scopes every job.

Watchlists are typed by people: tickers differ in case and padding, some
are null or empty, and one ticker may sit in several lists or twice in one.
The universe is the set of canonical, non-empty tickers of all lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from barflow.functions import canonical_symbol

# Largest universe broadcast to every task; beyond it joins shuffle both sides.
BROADCAST_MAX_ROWS = 2_000_000


def _canonical_tickers(watchlists: DataFrame) -> DataFrame:
    sym = canonical_symbol("ticker")
    return (watchlists.select(sym.alias("symbol"), "list_name")
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")))


# A ticker file: {"ticker": {"0": "ABCD", "1": "ABCD-B", ...}} (position -> ticker).
TICKER_MAP = StructType([StructField("ticker", MapType(StringType(), StringType()))])


def read_ticker_map(spark: SparkSession, path: str, list_name: str = "tickers") -> DataFrame:
    """A JSON ticker file as watchlist rows (``list_name``, ``slot``, ``ticker``).

    The file holds one object whose ``ticker`` field maps list positions to
    tickers; it is read with a declared map schema and exploded, so the
    result scopes jobs exactly like a watchlist table.
    """
    return (spark.read.schema(TICKER_MAP).option("multiLine", "true").json(path)
            .select(F.explode("ticker").alias("slot", "ticker"))
            .select(F.lit(list_name).alias("list_name"), "slot", "ticker"))


def symbol_universe(watchlists: DataFrame) -> DataFrame:
    """One row per listed symbol with its number of lists and entries."""
    return (_canonical_tickers(watchlists).groupBy("symbol")
            .agg(F.countDistinct("list_name").alias("lists"),
                 F.count(F.lit(1)).alias("entries")))


def listed_symbols(watchlists: DataFrame) -> DataFrame:
    """The distinct listed symbols, as a one-column frame."""
    return _canonical_tickers(watchlists).select("symbol").distinct()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts the rows (a cheap job over a small table).  Above the
    bound the frame is returned unmarked and the join shuffles normally;
    AQE may still pick a broadcast from runtime sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def scope_to_symbols(df: DataFrame, symbols: DataFrame, column: str = "symbol",
                     canonical: bool = True, broadcast_checked: bool = True) -> DataFrame:
    """Rows of ``df`` whose (canonical) symbol is in ``symbols``."""
    key = canonical_symbol(column) if canonical else F.col(column)
    right = symbols.select(F.col("symbol").alias("__scope_symbol"))
    if broadcast_checked:
        right = bounded_broadcast(right)
    return df.join(right, key == F.col("__scope_symbol"), "left_semi")
