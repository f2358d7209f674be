"""Table readers.  Every read declares its schema; nothing is inferred.

A table is one or more Parquet locations.  Passing several paths reads
them as one table, which is how a base snapshot plus the folders that later
jobs appended to are read together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow import schemas

Paths = str | Sequence[str]


def table_path(tables_dir: str, name: str) -> str:
    """Location of the named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_table(spark: SparkSession, paths: Paths, schema: StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read ``paths`` as one table of ``schema``.

    ``fmt`` is any file source (``parquet``, ``csv``, ``json``, ``orc``);
    the schema is always the declared one, never inferred.
    """
    if fmt == "parquet" and not options:
        return spark.read.schema(schema).parquet(*_as_list(paths))
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.options(**options).load(_as_list(paths))


def read_feed(spark: SparkSession, paths: Paths, fmt: str = "parquet", **options: str) -> DataFrame:
    """Landed vendor responses, in whatever file format they landed."""
    return read_table(spark, paths, schemas.FEED, fmt, **options)


def read_bars(spark: SparkSession, paths: Paths) -> DataFrame:
    """The stored bar table."""
    return read_table(spark, paths, schemas.BARS)


def read_stored_features(spark: SparkSession, paths: Paths) -> DataFrame:
    """The legacy feature table (32-bit EMAs and MACD)."""
    return read_table(spark, paths, schemas.STORED_FEATURES)


def read_corrections(spark: SparkSession, paths: Paths) -> DataFrame:
    """Pending restatements of stored bars."""
    return read_table(spark, paths, schemas.BAR_CORRECTIONS)


def read_predictions(spark: SparkSession, paths: Paths) -> DataFrame:
    """Stored model forecasts."""
    return read_table(spark, paths, schemas.PREDICTIONS)


def read_watchlists(spark: SparkSession, paths: Paths) -> DataFrame:
    """The watchlists that scope every job."""
    return read_table(spark, paths, schemas.WATCHLISTS)


def read_if_exists(spark: SparkSession, paths: Paths, schema: StructType) -> DataFrame:
    """The table at ``paths``, or an empty table of ``schema`` if none exists.

    Only a missing location counts as "no table".  Locations that do not
    exist are skipped; any other failure (corrupt file, denied permission)
    propagates as the error it is.
    """
    present = []
    for path in _as_list(paths):
        try:
            spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        present.append(path)
    if not present:
        return spark.createDataFrame([], schema)
    return read_table(spark, present, schema)


def read_feature_table(spark: SparkSession, legacy: Paths, appended: Paths = ()) -> DataFrame:
    """The feature table as one double-typed frame.

    ``legacy`` locations hold rows of the old 32-bit layout (widened
    exactly); ``appended`` locations hold rows this library wrote.  Missing
    locations read as empty.
    """
    from pyspark.sql import functions as F

    old = read_if_exists(spark, legacy, schemas.STORED_FEATURES)
    old = old.select(*[F.col(c).cast(schemas.FEATURES[c].dataType) for c in schemas.FEATURE_COLUMNS])
    new = read_if_exists(spark, appended, schemas.FEATURES)
    return old.unionByName(new)
