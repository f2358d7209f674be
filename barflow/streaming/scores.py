"""Scoring forecasts as the bars of their target days arrive.

Forecasts and landed lines are joined as two streams; the time limits in the
join's condition tell Spark when to forget either side.  Of the lines that
match a forecast only the first counts, so what a batch finds is reduced to one
line per forecast, and forecasts that have a score already are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions import canonical_symbol
from barflow.sources import append_rows, materialize, read_if_exists

#: How long after a forecast was made its bar may arrive.
VALID_DAYS = 14
#: How far within a stream later files may hold earlier times.
LATENESS = "1 day"


def _finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def forecast_matches(predictions: DataFrame, feed: DataFrame) -> DataFrame:
    """Every finite forecast with each landed line that could be its actual close.

    Both are streams, in order of ``created_at`` and of ``fetched_at``.
    """
    made = (predictions.where(_finite(F.col("predicted_close")))
            .select("prediction_id", "model_name", canonical_symbol("symbol").alias("symbol"), "horizon", "target_date",
                    "predicted_close", "created_at", F.col("created_at").cast("timestamp").alias("made_time"))
            .withWatermark("made_time", LATENESS))
    landed = (feed.where(_finite(F.col("Close")))
              .select(canonical_symbol("symbol").alias("bar_symbol"), F.to_date("Date").alias("bar_date"),
                      F.col("Close").alias("actual_close"), "fetched_at", "delivery_id", "line_no",
                      F.col("fetched_at").cast("timestamp").alias("landed_time"))
              .withWatermark("landed_time", LATENESS))
    in_time = F.expr(f"fetched_at > created_at AND fetched_at <= created_at + INTERVAL {VALID_DAYS} DAYS")
    # The same limits with a day to spare, on the columns by which Spark forgets rows.
    until = F.expr(f"landed_time >= made_time - INTERVAL 1 DAY AND landed_time <= made_time + INTERVAL {VALID_DAYS + 1} DAYS")
    return made.join(landed, (F.col("symbol") == F.col("bar_symbol")) & (F.col("target_date") == F.col("bar_date")) & in_time & until)


def append_scores(matches: DataFrame, sink: str) -> None:
    """Add the forecasts of one batch that have no score yet to the table at ``sink``."""
    order, values = ["fetched_at", "delivery_id", "line_no"], ["actual_close"]
    own = ["model_name", "symbol", "horizon", "target_date", "predicted_close"]
    first = materialize(matches.groupBy("prediction_id", *own).agg(F.min(F.struct(*order, *values)).alias("bar"))
                        .select("prediction_id", *own, "bar.actual_close",
                                (F.col("predicted_close") - F.col("bar.actual_close")).alias("error"),
                                F.col("bar.fetched_at").alias("scored_at")))
    earliest = first.agg(F.min("scored_at")).first()[0]
    if earliest is None:
        return
    # Scores of the same forecast are at most the valid days apart.
    stored = read_if_exists(matches.sparkSession, sink, schemas.FORECAST_SCORES).where(
        F.col("scored_at") >= F.lit(str(earliest)).cast("timestamp_ntz") - F.expr(f"INTERVAL {VALID_DAYS} DAYS"))
    append_rows(first.join(stored.select("prediction_id"), "prediction_id", "left_anti"), sink)


def score_forecasts(predictions: DataFrame, feed: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Score all forecasts whose bars are there, and go on from there when called again.

    A batch that is run again after a stop adds only the scores it had not
    stored yet.  Returns the whole table of scores.
    """
    query = (forecast_matches(predictions, feed).writeStream
             .foreachBatch(lambda matches, _: append_scores(matches, sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_if_exists(predictions.sparkSession, sink, schemas.FORECAST_SCORES)


# --- DuckDB statement of the scores (used by the tests) --------------------------

FORECAST_SCORES_SQL = f"""
SELECT prediction_id, model_name, symbol, horizon, target_date, predicted_close, actual_close,
       predicted_close - actual_close AS error, scored_at
FROM (SELECT p.prediction_id, p.model_name, upper(trim(p.symbol)) AS symbol, p.horizon, p.target_date, p.predicted_close,
             f."Close" AS actual_close, f.fetched_at AS scored_at,
             row_number() OVER (PARTITION BY p.prediction_id ORDER BY f.fetched_at, f.delivery_id, f.line_no) AS n
      FROM predictions p JOIN feed f
        ON upper(trim(f.symbol)) = upper(trim(p.symbol)) AND CAST(f."Date" AS DATE) = p.target_date
       AND f.fetched_at > p.created_at AND f.fetched_at <= p.created_at + INTERVAL {VALID_DAYS} DAY
      WHERE CAST(abs(p.predicted_close) AS VARCHAR) NOT IN ('nan', 'inf')
        AND CAST(abs(f."Close") AS VARCHAR) NOT IN ('nan', 'inf')) m
WHERE n = 1"""
