"""Structured Streaming forms of the ingest and feature jobs.

Both keep a small per-symbol state in Spark's state store
(``applyInPandasWithState``), write to a file sink whose commit log gives
exactly-once output, and checkpoint progress and state, so a stopped query
resumes without losing or repeating rows.  Of a symbol's lines in a batch, a
task holds the first arrival per date only.

Values cross into Python through Arrow, where NULL and NaN become the same
pandas value; NaN flags are computed in the JVM before and the NaN values
restored after, so delivered values come back exactly as they were.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barflow import schemas
from barflow.functions import canonical_symbol
from barflow.streaming.state import accept_newer, continue_features

PRICES = ["open", "high", "low", "close"]


def read_landed(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Stream a Parquet table, one file or a folder where files land, with a declared schema.

    All that is there when a run starts is one batch, whatever files it lies
    in, so that it is taken in order of arrival.
    """
    # As a pattern, a path may name a file as well as a folder.
    return spark.readStream.schema(schema).parquet(f"{table[:-1]}[{table[-1]}]")


def _nan_flags(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_nan": F.coalesce(F.isnan(c), F.lit(False)) for c in cols})


def _restore_nan(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.col(f"{c}_nan"), F.lit(float("nan"))).otherwise(F.col(c))
                           for c in cols}).drop(*[f"{c}_nan" for c in cols])


# --- ingest -------------------------------------------------------------------

INGEST_OUT = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in PRICES],
    T.StructField("volume", T.LongType()), T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    *[T.StructField(f"{c}_nan", T.BooleanType()) for c in PRICES],
])
INGEST_STATE = T.StructType([T.StructField("last_date", T.DateType())])


def _ingest_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = None
    for lines in batches:  # later copies of a date are never accepted: drop them as they come
        rows = lines if rows is None else pd.concat([rows, lines], ignore_index=True)
        rows = rows.sort_values(["fetched_at", "delivery_id", "line_no"], kind="stable").drop_duplicates("date")
    last = state.get[0] if state.exists else None
    keep = accept_newer(rows["date"].to_numpy(), last)
    accepted = rows[keep]
    if len(accepted):
        state.update((max(accepted["date"]),))
        yield accepted[[f.name for f in INGEST_OUT.fields]]


INGEST_COLUMNS = ["symbol", "date", *PRICES, "volume", "delivery_id", "line_no"]


def stream_bars_ingest(feed_stream: DataFrame) -> DataFrame:
    """Accepted bars of a stream of landed vendor lines, ready to store.

    A line is accepted only when its date is later than every date already
    accepted for its (canonical) symbol, so repeats, overlapping polls and
    late bars are dropped.  State per symbol: the latest accepted date.
    Rows carry ``created_at`` and ``last_modified_at`` set to their
    micro-batch's time (kept in the offset log, so a replayed batch gets
    the same stamp) and the ``delivery_id``/``line_no`` they came from.
    """
    lines = feed_stream.select(
        canonical_symbol("symbol").alias("symbol"), F.to_date("Date").alias("date"),
        *[F.col(c.capitalize()).alias(c) for c in PRICES], F.col("Volume").alias("volume"),
        "delivery_id", "line_no", "fetched_at")
    accepted = (_nan_flags(lines, PRICES).groupBy("symbol")
                .applyInPandasWithState(_ingest_group, INGEST_OUT, INGEST_STATE, "append",
                                        GroupStateTimeout.NoTimeout))
    stamp = F.current_timestamp().cast("timestamp_ntz")
    return (_restore_nan(accepted, PRICES).select(*INGEST_COLUMNS)
            .withColumns({"created_at": stamp, "last_modified_at": stamp}))


# --- features -----------------------------------------------------------------

FEATURES_OUT = T.StructType([*schemas.FEATURES.fields, T.StructField("close_nan", T.BooleanType())])
FEATURES_STATE = T.StructType([
    T.StructField("last_date", T.DateType()),
    T.StructField("ema_10", T.DoubleType()), T.StructField("ema_12", T.DoubleType()),
    T.StructField("ema_26", T.DoubleType()),
    T.StructField("recent", T.ArrayType(T.DoubleType())),
    T.StructField("last_volume", T.LongType()), T.StructField("has_prev", T.BooleanType()),
])


def _clean(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _features_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["created_at", "date"], kind="stable")
    saved = state.get if state.exists else None
    last = saved[0] if saved else None
    rows = rows[accept_newer(rows["date"].to_numpy(), last)]
    if len(rows) == 0:
        return
    carry = {}
    if saved:
        carry = {"emas": {"ema_10": _clean(saved[1]), "ema_12": _clean(saved[2]), "ema_26": _clean(saved[3])},
                 "recent": [_clean(v) for v in (saved[4] or [])],
                 "last_volume": _clean(saved[5]), "has_prev": bool(saved[6])}
    out, new = continue_features(rows, carry)
    emas = new["emas"]
    state.update((max(rows["date"]), emas.get("ema_10"), emas.get("ema_12"), emas.get("ema_26"),
                  new["recent"], new["last_volume"], new["has_prev"]))
    out["close_nan"] = rows["close_nan"].to_numpy()
    yield out[[f.name for f in FEATURES_OUT.fields]]


def stream_features(bar_stream: DataFrame) -> DataFrame:
    """Indicators of a stream of stored bars, continued from per-symbol state.

    Bars arrive in ``created_at`` order (ties by date); a bar dated on or
    before the symbol's latest accepted date is dropped.  The state is what
    the row windows need: three EMAs, the last 19 closes and the last
    volume, so results equal the batch job over the accepted bars.
    """
    bars = _nan_flags(bar_stream.select("symbol", "date", "close", "volume", "created_at"), ["close"])
    out = (bars.groupBy("symbol")
           .applyInPandasWithState(_features_group, FEATURES_OUT, FEATURES_STATE, "append",
                                   GroupStateTimeout.NoTimeout))
    return _restore_nan(out, ["close"]).select(*schemas.FEATURE_COLUMNS)


def run_to_table(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Process everything available into the Parquet table at ``sink``.

    The file sink's commit log and the checkpoint make the run exactly-once
    across stops and restarts; the table is returned as written.
    """
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(sink)


# --- DuckDB statement of what the ingest stream accepts (used by the tests) ------

STREAM_BARS_INGEST_SQL = """
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, CAST("Date" AS DATE) AS date, "Open" AS open,
         "High" AS high, "Low" AS low, "Close" AS close, "Volume" AS volume,
         delivery_id, line_no, fetched_at
  FROM feed),
r AS (SELECT *, max(date) OVER (PARTITION BY symbol ORDER BY fetched_at, delivery_id, line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM c)
SELECT symbol, date, open, high, low, close, volume, delivery_id, line_no
FROM r WHERE prior IS NULL OR date > prior"""
