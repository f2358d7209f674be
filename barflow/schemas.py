"""Declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, FloatType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed vendor responses: one row per bar line of one response.
FEED = _schema(
    ("delivery_id", LongType()), ("line_no", IntegerType()), ("symbol", StringType()),
    ("Date", TimestampNTZType()), ("Open", DoubleType()), ("High", DoubleType()),
    ("Low", DoubleType()), ("Close", DoubleType()), ("Volume", LongType()),
    ("Dividends", DoubleType()), ("Stock_Splits", DoubleType()),
    ("fetched_at", TimestampNTZType()),
)

# The stored bar table, one row per (symbol, date).
BARS = _schema(
    ("symbol", StringType()), ("date", DateType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("created_at", TimestampNTZType()),
    ("last_modified_at", TimestampNTZType()),
)

# Feature rows as the legacy feature job stored them (EMAs and MACD 32-bit).
STORED_FEATURES = _schema(
    ("symbol", StringType()), ("date", DateType()), ("close", DoubleType()),
    ("volume", LongType()), ("ema_10", FloatType()), ("ema_12", FloatType()),
    ("ema_26", FloatType()), ("macd", FloatType()), ("sma_20", DoubleType()),
    ("std_20", DoubleType()), ("upper_band", DoubleType()), ("lower_band", DoubleType()),
    ("prev_volume", LongType()), ("volume_change_perc", DoubleType()),
)

# Feature rows as this library computes and appends them (all double).
FEATURES = _schema(
    ("symbol", StringType()), ("date", DateType()), ("close", DoubleType()),
    ("volume", LongType()), ("ema_10", DoubleType()), ("ema_12", DoubleType()),
    ("ema_26", DoubleType()), ("macd", DoubleType()), ("sma_20", DoubleType()),
    ("std_20", DoubleType()), ("upper_band", DoubleType()), ("lower_band", DoubleType()),
    ("prev_volume", LongType()), ("volume_change_perc", DoubleType()),
)
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
INDICATOR_COLUMNS = FEATURE_COLUMNS[4:]

BAR_CORRECTIONS = _schema(
    ("correction_id", LongType()), ("symbol", StringType()), ("trade_date", DateType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("volume", LongType()), ("corrected_at", TimestampNTZType()),
    ("note", StringType()),
)

PREDICTIONS = _schema(
    ("prediction_id", LongType()), ("model_name", StringType()), ("model_version", StringType()),
    ("symbol", StringType()), ("origin_date", DateType()), ("horizon", IntegerType()),
    ("target_date", DateType()), ("predicted_close", DoubleType()),
    ("created_at", TimestampNTZType()),
)

# Forecasts beside the first close that arrived for their target day.
FORECAST_SCORES = _schema(
    ("prediction_id", LongType()), ("model_name", StringType()), ("symbol", StringType()), ("horizon", IntegerType()),
    ("target_date", DateType()), ("predicted_close", DoubleType()), ("actual_close", DoubleType()),
    ("error", DoubleType()), ("scored_at", TimestampNTZType()),
)

# One summary per trading day: counts, and sketches of its symbols and returns.
DAY_SUMMARIES = _schema(
    ("date", DateType()), ("rows", LongType()), ("symbols", BinaryType()), ("n", LongType()),
    ("numbers", LongType()), ("largest", DoubleType()), ("returns", BinaryType()),
)

# Health of the vendor feed by hour, and the fetches that brought a symbol a later date than any before.
FEED_HEALTH = _schema(
    ("hour", TimestampNTZType()), ("responses", LongType()), ("symbols", LongType()), ("lines", LongType()),
    ("bad_lines", LongType()), ("late_lines", LongType()),
)
FEED_HIGHS = _schema(("symbol", StringType()), ("fetched_at", TimestampNTZType()), ("date", DateType()))

# What retraining stores: the model that serves each symbol, and the coefficients of its refits.
DEPLOYED_MODELS = _schema(("symbol", StringType()), ("deployed_model", StringType()))
MODEL_COEFFICIENTS = _schema(
    ("symbol", StringType()), ("horizon", IntegerType()), ("slope", DoubleType()), ("intercept", DoubleType()),
)

WATCHLISTS = _schema(
    ("entry_id", LongType()), ("list_name", StringType()), ("slot", StringType()),
    ("ticker", StringType()), ("added_at", TimestampNTZType()),
)

# How far the daily refresh has read, a row per symbol of its last run.
REFRESH_PROGRESS = _schema(
    ("symbol", StringType()), ("stored_to", DateType()), ("last_delivery", LongType()), ("as_of", DateType()),
)

REFRESH_STATUS = _schema(
    ("symbol", StringType()), ("status", StringType()), ("rows_added", LongType()),
)

WINDOWED = _schema(
    ("symbol", StringType()), ("date", DateType()),
    ("inputs", ArrayType(DoubleType())), ("targets", ArrayType(DoubleType())),
)

TABLE_SCHEMAS = {
    "feed": FEED,
    "daily_bars": BARS,
    "stored_features": STORED_FEATURES,
    "bar_corrections": BAR_CORRECTIONS,
    "predictions": PREDICTIONS,
    "watchlists": WATCHLISTS,
}

__all__ = [
    "FEED", "BARS", "STORED_FEATURES", "FEATURES", "FEATURE_COLUMNS", "INDICATOR_COLUMNS",
    "BAR_CORRECTIONS", "PREDICTIONS", "FORECAST_SCORES", "DAY_SUMMARIES", "FEED_HEALTH", "FEED_HIGHS",
    "DEPLOYED_MODELS", "MODEL_COEFFICIENTS", "WATCHLISTS", "REFRESH_PROGRESS", "REFRESH_STATUS", "WINDOWED",
    "TABLE_SCHEMAS", "BooleanType",
]
