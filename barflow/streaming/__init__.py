"""Structured Streaming jobs: bar ingest and indicator upkeep."""

from barflow.streaming.jobs import read_landed, run_to_table, stream_bars_ingest, stream_features

__all__ = ["read_landed", "run_to_table", "stream_bars_ingest", "stream_features"]
