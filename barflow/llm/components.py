"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.work import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns node, component; nodes without a link
    to another node are absent.

    Each pass hangs every node's neighbours on the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left
    (a number of passes logarithmic in the longest chain).  Minima are
    pre-aggregated, so a node with very many links needs no single task.
    """
    edges = checkpointed(_downward(links.select("a", "b")))
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = checkpointed(both.groupBy("a").agg(F.min("b").alias("low"))
                             .select("a", F.least("a", "low").alias("low")))
        edges = checkpointed(both.filter("b > a").join(least, "a")
                             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = checkpointed(edges.groupBy("a").agg(F.min("b").alias("low")))
        hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(_downward(hung.unionByName(least.select("a", F.col("low").alias("b")))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    return (edges.filter("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
