"""Relational tables over JDBC: parallel range reads and batched writes.

The bar table can be mirrored to a relational database.  Reads split one
numeric or date column into ranges so that several tasks read at once;
writes insert in batches.  Doubles holding NaN are refused before the write
because many databases cannot store them and would fail mid-way or turn
them into something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_cells(df: DataFrame) -> DataFrame:
    """Count of NaN values per floating-point column (one row)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.agg(*[F.count_if(F.isnan(c)).alias(c) for c in cols])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 10_000, mode: str = "overwrite",
               column_types: str | None = None) -> None:
    """Replace (or append to) ``table`` with ``df``, inserting in batches."""
    counts = nan_cells(df).first().asDict() if df.schema.fields else {}
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise ValueError(f"NaN values cannot be written to {table}: {bad}")
    writer = (df.write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str, lower_bound: str, upper_bound: str,
              num_partitions: int) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries.

    Rows outside the bounds are still read (by the first and last ranges),
    so the bounds only steer how evenly the work is split.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", lower_bound).option("upperBound", upper_bound)
              .option("numPartitions", str(num_partitions)))
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
