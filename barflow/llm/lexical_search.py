"""Ranked lexical search: the best documents for each text of a query set, by NRA.

Documents are dealt to shards.  A shard keeps, for every term that is asked
for, the documents holding it in falling order of the term's impact there.
An item's lists are read from the top, all at once and never by document
(no random access): what has been read is a document's lower bound, and the
impact at which a list stands bounds what the document may still get from it.
Reading goes on until no other document can reach or tie with the best ones
and their own bounds have met, so ranks and scores are exact.  The shards' best
documents are then ranked together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.work import checkpointed

#: On UTF-8 bytes, of which ``lower`` changes only A-Z.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Checksums of the terms asked for, as a table of fixed size that every task gets.
#: It only saves passing on what nobody asks for: other terms that share a checksum do no harm.
CHECKSUMS = 1 << 20
#: Documents of a shard, and items that are looked up in it together: these bound a task's memory.
SHARD_DOCS, BLOCK_ITEMS = 8192, 1024
#: Postings read from each list at first; each further read doubles them.
FIRST_READ = 64


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included; null has none."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def described(texts: DataFrame, wanted: bytes | None = None) -> DataFrame:
    """Each row's number of terms, and its different terms with their counts.

    ``texts`` has id, text.  With ``wanted``, only terms whose checksum it marks
    are listed.  Returns id, n_terms, terms, counts.
    """
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = sent.value
        for batch in batches:
            for part in range(0, len(batch), 256):  # bounds the lists held at once
                rows, few = [], batch.iloc[part:part + 256]
                for text in few["text"]:
                    found = terms_of(text)
                    counts = Counter(found)
                    kept = [t for t in counts if marks is None or marks[crc32(t) % CHECKSUMS]]
                    rows.append((len(found), [t.decode("utf-8", "surrogatepass") for t in kept], [counts[t] for t in kept]))
                yield few[["id"]].assign(**{k: [r[i] for r in rows] for i, k in enumerate(("n_terms", "terms", "counts"))})

    return texts.mapInPandas(describe, "id long, n_terms long, terms array<string>, counts array<long>")


def marked_checksums(terms: DataFrame) -> bytes:
    """A byte for every checksum, set for those of ``terms`` (term)."""
    marks = bytearray(CHECKSUMS)
    for row in terms.select((F.crc32(F.col("term").cast("binary")) % CHECKSUMS).alias("sum")).distinct().toLocalIterator():
        marks[row["sum"]] = 1
    return bytes(marks)


def best_in_shard(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents above 0 and their scores, best first, ties by position.

    Each of ``lists`` has documents (positions below ``n_docs``) and what they get
    from it, in falling order.
    """
    lists = [(docs, gains) for docs, gains in lists if len(docs) and gains[0] > 0]
    lower, unseen = np.zeros(n_docs, np.int64), np.ones((len(lists), n_docs), bool)
    heads, read = np.array([gains[0] for _, gains in lists], np.int64), [0] * len(lists)
    open_lists, step = range(len(lists)), FIRST_READ
    while True:
        for i in open_lists:
            docs, gains = (x[read[i]:read[i] + step] for x in lists[i])
            lower[docs] += gains  # a document is in a list once
            unseen[i, docs] = False
            read[i] += len(docs)
            heads[i] = lists[i][1][read[i]] if read[i] < len(lists[i][1]) else 0
        step *= 2
        upper = lower + heads @ unseen
        best = np.argpartition(-lower, k - 1)[:k] if n_docs > k else np.arange(n_docs)
        limit = lower[best].min() if n_docs > k else 0
        # Still in the running, and not yet settled: those that may reach or tie with the last of the best.
        unsettled = (upper >= max(limit, 1)) & (upper > lower)
        if not unsettled.any():
            break
        open_lists = [i for i in range(len(lists)) if heads[i] and (unseen[i] & unsettled).any()]
    found = np.flatnonzero(lower >= max(limit, 1))
    found = found[np.argsort(-lower[found], kind="stable")][:k]
    return found, lower[found]


def _search(docs: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """The best documents of one shard for one block of items."""
    if docs.num_rows and items.num_rows:
        docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending")]))  # ties go by position; null comes last
    terms, counts = docs["terms"].combine_chunks(), docs["counts"].combine_chunks()
    postings = terms.flatten().dictionary_encode()
    number = {t: i for i, t in enumerate(postings.dictionary.to_pylist())}
    term, tf = postings.indices.to_numpy(zero_copy_only=False), counts.flatten().to_numpy()
    doc = np.repeat(np.arange(docs.num_rows), terms.value_lengths().to_numpy(zero_copy_only=False))
    impact = 1_000_000_000 * tf // (1000 * tf + 8 * docs["damping"].to_numpy()[doc])
    order = np.lexsort((-impact, term))
    doc, impact = doc[order], impact[order]
    begins = np.searchsorted(term[order], np.arange(len(number) + 1))
    found = []
    for item in items.to_pylist():
        asked = [(number[t["term"]], t["weight"]) for t in item["asked"] if t["term"] in number]
        lists = [(doc[begins[i]:begins[i + 1]], impact[begins[i]:begins[i + 1]] * weight) for i, weight in asked]
        at, scores = best_in_shard(lists, docs.num_rows, k)
        found.append(pa.table({"item_id": pa.array([item["item_id"]] * len(at), pa.int64()),
                               "doc_id": docs["doc_id"].take(at).cast(pa.int64()), "score": scores}))
    return pa.concat_tables(found) if found else RESULT.empty_table()


RESULT = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def term_weight(n_docs: Column, holding: Column) -> Column:
    return F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * holding + 1)))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    ``docs`` has doc_id, text; ``items`` has item_id, text.  A document scores
    by how rare the item's terms are in all documents and how often it holds
    them for its length.  Returns item_id, rank (from 1), doc_id, score; only
    documents with a score above 0, equal ones by ascending doc_id.

    A null or empty text has no terms: as a document it is never found, as an
    item it has no rows.  Item rows that share an id are searched for as one
    text; document rows that share one are documents of their own, a null
    doc_id coming last among equals.  Without documents or items the result is
    empty, and further columns of either table are not read.
    """
    spark = docs.sparkSession
    asked = checkpointed(described(items.select(F.col("item_id").alias("id"), "text"))
                         .select(F.col("id").alias("item_id"), F.explode("terms").alias("term")).distinct())
    # Whatever repeats or is null in doc_id, each row has a number of its own.
    rows = checkpointed(described(docs.select(F.col("doc_id").alias("id"), "text"), marked_checksums(asked))
                        .where("n_terms > 0").withColumn("place", F.monotonically_increasing_id()))
    n_docs, n_terms = rows.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_items = asked.select("item_id").distinct().count()
    shards, blocks = (max(1, -(-n // most)) for n, most in ((n_docs, SHARD_DOCS), (n_items, BLOCK_ITEMS)))

    holding = rows.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holding"))
    weighted = (asked.join(holding, "term").withColumn("weight", term_weight(F.lit(n_docs), F.col("holding")))
                .groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("asked")))
    damping = 10 + F.expr(f"(90 * n_terms * {n_docs}L) div {max(1, n_terms)}L")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select(F.col("id").alias("doc_id"), "terms", "counts", damping.alias("damping"),
                        F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int").alias("shard"), each(blocks).alias("block"))
    sought = weighted.select("item_id", "asked", each(shards).alias("shard"),
                             F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block"))
    found = (dealt.groupBy("shard", "block").cogroup(sought.groupBy("shard", "block"))
             .applyInArrow(lambda left, right: _search(left, right, k), "item_id long, doc_id long, score long"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
