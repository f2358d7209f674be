"""Cutting lineage so that long jobs survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
