"""Near duplicates by SimHash: texts whose fingerprints differ in few bits.

Fingerprints are compared within buckets that agree in all but a few of their
eight bytes: two fingerprints no more than r bits apart agree in at least
8 - r bytes, so every near pair meets in some bucket and none is lost.  With r
bytes left free, a bucket holds at most 2 ** (8 r) different fingerprints, however
many documents there are.  Inside a bucket the comparison is bit-sliced: bit
planes stand vertically, 64 fingerprints to a word, and one fingerprint's
distances to all 64 are counted at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.exact_dedup import keep_one_row
from barflow.llm.work import checkpointed

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
#: (fingerprint, block) pairs compared at once; bounds memory.
PAIRS_AT_ONCE = 1 << 19
#: Bit planes added between two looks at which blocks are still in reach.
PLANES_AT_ONCE = 8


def simhash(text: str | None, shingle_words: int) -> int:
    """A text's fingerprint as a signed 64-bit number; zero without words.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles, repeats included.  A text shorter than a shingle is one shingle.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())  # bytes: only A-Z change
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 8192):
        bits = np.unpackbits(hashes[part:part + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def near_links(members: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each bucket, all fingerprints in reach of each other.

    ``members`` holds each bucket's different fingerprints.  Returns pairs
    (fingerprint, another one of its group): a bucket of n gives under n links.
    """
    sizes = np.array([len(m) for m in members])
    values = np.concatenate(members).astype(np.int64).view(np.uint64)
    blocks = -(-sizes // 64)
    first_block = np.cumsum(blocks) - blocks
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    block, lane = np.repeat(first_block, sizes) + place // 64, (place % 64).astype(np.uint64)
    begins = np.flatnonzero(np.diff(block, prepend=-1))
    one = np.uint64(1)
    planes = np.stack([np.bitwise_or.reduceat(((values >> np.uint64(p)) & one) << lane, begins) for p in range(64)])
    filled = np.bitwise_or.reduceat(one << lane, begins)

    # Each fingerprint is held against its own block and the later ones of its bucket.
    later = np.repeat(first_block + blocks, sizes) - block
    group = np.arange(len(values))
    steps = np.cumsum(later)
    start = 0
    while start < len(values):
        stop = max(start + 1, int(np.searchsorted(steps, (steps[start - 1] if start else 0) + PAIRS_AT_ONCE)))
        who = np.repeat(np.arange(start, stop), later[start:stop])
        offset = np.arange(len(who)) - np.repeat(np.cumsum(later[start:stop]) - later[start:stop], later[start:stop])
        a, b = _within(values, planes, filled, who, block[who] + offset, begins, max_bits)
        group = _joined(group, a, b)
        start = stop
    linked = np.flatnonzero(group != np.arange(len(values)))
    return values[linked].view(np.int64), values[group[linked]].view(np.int64)


def _within(values, planes, filled, who, against, begins, max_bits):
    """Index pairs (a, b) of fingerprints at most ``max_bits`` apart."""
    digits = max_bits.bit_length()
    counter = [np.zeros(len(who), np.uint64) for _ in range(digits)]  # of each lane, one binary digit an array
    over = ~filled[against]
    for p in range(0, 64, PLANES_AT_ONCE):
        for plane in range(p, p + PLANES_AT_ONCE):
            own = np.uint64(0) - ((values[who] >> np.uint64(plane)) & np.uint64(1))
            carry = planes[plane, against] ^ own
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            over |= carry
        # Lanes above the radius: compare the counter with it from the top digit.
        above, equal = np.zeros_like(over), ~np.zeros_like(over)
        for d in reversed(range(digits)):
            if max_bits >> d & 1:
                equal &= counter[d]
            else:
                above |= equal & counter[d]
                equal &= ~counter[d]
        over |= above
        near = ~over != 0
        who, against, over = who[near], against[near], over[near]
        counter = [c[near] for c in counter]
    lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, lane = np.nonzero(lanes)
    return who[pair], begins[against[pair]] + lane


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each one's smallest partner so far) after joining all a with b."""
    while True:
        low = np.minimum(group[a], group[b])
        after = group.copy()
        for x in (group[a], group[b], a, b):
            np.minimum.at(after, x, low)
        after = after[after]
        if (after == group).all():
            return group
        group = after


def find_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's fingerprint and its group of near copies.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and so are chains of them.  Returns doc_id, fingerprint (signed
    long), component_id: the smallest doc_id of the group.

    Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows fall into one group; an empty table gives an empty result;
    further columns of ``docs`` are not read.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    marked = checkpointed(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    first = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))

    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
                               for i, m in enumerate(signed)])).alias("key")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = first.repartition(tasks, "fingerprint").select("fingerprint", keys).select("fingerprint", "key.*")
    # Nearly all keys have one fingerprint, and most others two: those need no list.
    low, high = F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")
    shared = checkpointed(entries.groupBy("table", "part").agg(low, high, F.count("*").alias("n")).filter("n > 1"))
    crowded = (entries.join(shared.filter("n > 2").select("table", "part"), ["table", "part"], "left_semi")
               .groupBy("table", "part").agg(F.collect_list("fingerprint").alias("members")).select("members"))
    buckets = shared.filter("n = 2").select(F.array("low", "high").alias("members")).unionByName(crowded)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = near_links(list(batch["members"]), max_bits)
                yield pd.DataFrame({"a": a, "b": b})

    groups = connected_components(buckets.mapInPandas(compared, "a long, b long"))
    grouped = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = checkpointed(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")))
    by_print = checkpointed(grouped.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: one with the smallest id, null last.

    Rows that share an id or have none are told apart by their texts.
    """
    text = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", text.alias("digest"))
    found = find_near_copies(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    return keep_one_row(docs, key, found.select(F.col("doc_id").alias("row_key"), (F.col("doc_id") == F.col("component_id")).alias("kept")))
