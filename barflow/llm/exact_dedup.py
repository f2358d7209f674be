"""Exact duplicates by a heavy-hitter split.

A text's digest decides what it equals.  Digests so frequent that one task
could not hold their rows are found with Misra-Gries counters, their winners
are worked out by a pre-aggregated count, and those few rows are broadcast so
that their copies are settled where they lie.  Every other digest has a
bounded number of rows and takes one ordinary shuffle of ids and digests;
texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.work import checkpointed

#: White space that does not count when texts are compared.
IGNORED = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text without white space; null counts as empty."""
    kept = F.coalesce(text, F.lit(""))
    for char in IGNORED:
        kept = F.replace(kept, F.lit(char), F.lit(""))
    return F.unhex(F.sha2(kept, 256))


def find_copies(docs: DataFrame, heavy_share: float = 0.001) -> DataFrame:
    """Each document's group of equal texts and the document that stays.

    ``heavy_share`` is the share of all rows from which a digest counts as
    frequent; at most ``1 / heavy_share`` digests are broadcast.

    Of equal texts the longest original stays, then the smallest ``doc_id``
    (null ids last).  Rows that repeat both id and text share one decision, a
    null text equals an empty one, an empty table gives an empty result, and
    further columns of ``docs`` are not read.

    Returns doc_id, keep_id, group_size, kept, digest (binary).
    """
    rows = checkpointed(docs.select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("points")))

    key = F.xxhash64("digest").alias("digest_key")
    frequent = (rows.select(key).stat.freqItems(["digest_key"], heavy_share)
                .select(F.explode("digest_key_freqItems").alias("digest_key")))
    # The counters may hold digests that are not frequent: count them exactly.
    best = F.struct((-F.col("points")).alias("points"), F.isnull("doc_id").alias("no_id"), "doc_id")
    winners = (rows.withColumn("digest_key", key)
               .join(F.broadcast(frequent), "digest_key", "left_semi")
               .groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("copies"))
               .filter("copies > 1"))
    split = rows.join(F.broadcast(winners), "digest", "left")

    heavy = split.filter("copies IS NOT NULL").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), "digest")
    same = Window.partitionBy("digest")
    ranked = same.orderBy(F.desc("points"), F.asc_nulls_last("doc_id"))
    light = split.filter("copies IS NULL").select(
        "doc_id", F.first("doc_id").over(ranked).alias("keep_id"),
        F.count("*").over(same).alias("group_size"), "digest")
    return heavy.unionByName(light).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, heavy_share: float = 0.001) -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where ids repeat or are null."""
    key = lambda digest: F.struct("doc_id", digest.alias("digest"))
    copies = find_copies(docs, heavy_share).filter("group_size > 1").select(key(F.col("digest")).alias("row_key"), "kept")
    return keep_one_row(docs, key(text_digest(F.col("text"))), copies)


def keep_one_row(docs: DataFrame, key: Column, decided: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decided`` (row_key, kept) drops, and one row for each key it keeps.

    ``key`` gives a row's row_key; rows that ``decided`` does not name stay.
    """
    decided = checkpointed(decided.groupBy("row_key").agg(F.min("kept").alias("kept"), F.count("*").alias("copies"))
                           .filter("NOT kept OR copies > 1"))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("row_key"))
    rows = keyed.join(decided, "row_key", "left_anti").select("doc.*")
    repeated = decided.filter("kept")
    if repeated.isEmpty():
        return rows
    once = keyed.join(repeated, "row_key", "left_semi").groupBy("row_key").agg(F.first("doc").alias("doc"))
    return rows.unionByName(once.select("doc.*"))
