"""Writing tables.

Parquet has no keys or transactions, so the jobs keep two rules: appends
only ever add rows whose keys were checked against what is stored, and
rewrites go to a new location, never over a table being read.  A write that
is cut short may leave some of its files visible, so appended rows are dealt to
files by symbol: a symbol's new rows are there in full or not at all, and a
rerun, which looks at what each symbol has, adds exactly the missing ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Bar and feature tables are clustered by date, then symbol, inside each
# written file, so Parquet row-group statistics let date-bounded reads skip
# most of a large table.  Sorting within write partitions needs no shuffle.
SERIES_CLUSTERING = ("date", "symbol")


def _clustered(df: DataFrame, cluster_by: Sequence[str] | None) -> DataFrame:
    return df.sortWithinPartitions(*cluster_by) if cluster_by else df


def append_rows(df: DataFrame, path: str, cluster_by: Sequence[str] | None = None) -> None:
    """Append the rows to the table at ``path`` (created if absent), each symbol's in one file."""
    _clustered(df.repartition("symbol"), cluster_by).write.mode("append").parquet(path)


def write_new_table(df: DataFrame, path: str, sources: list[str] | tuple[str, ...] = (),
                    cluster_by: Sequence[str] | None = None) -> None:
    """Write ``df`` to a location that must not exist yet.

    ``sources`` lists the locations the frame was read from; writing over
    one of them is refused before any work starts.
    """
    norm = path.rstrip("/")
    if any(norm == s.rstrip("/") for s in sources):
        raise ValueError(f"refusing to write over a table being read: {path}")
    _clustered(df, cluster_by).write.mode("errorifexists").parquet(path)


def replace_table(df: DataFrame, path: str, sources: list[str] | tuple[str, ...] = ()) -> None:
    """Replace a derived table (a dataset, a serving table) with ``df``.

    For tables no job reads back, so a restarted job can simply rewrite
    them; replacing one of the frame's own ``sources`` is refused.
    """
    norm = path.rstrip("/")
    if any(norm == s.rstrip("/") for s in sources):
        raise ValueError(f"refusing to replace a table being read: {path}")
    df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cache or
    a local checkpoint, so a check and a later write of the same rows see
    the same data even if the cluster loses nodes in between.
    """
    from barflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
