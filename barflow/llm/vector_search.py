"""Nearest neighbours by graphs with robustly pruned edges, one graph per shard.

Vectors are dealt to shards at random.  In each shard a directed graph grows
batch by batch: greedy searches from a central vector propose neighbours for
the new ones, and of these an edge stays only if no kept neighbour lies much
nearer to its end (the relaxed distance rule), so that edges lead in all
directions and searches stay short.  A beam search then answers every query in
every shard, and the shards' answers are ranked together by exact distance.

Equal vectors stand in a graph once, with as many of their ids as can matter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.embedding_dedup import usable
from barflow.llm.work import checkpointed

#: Edges that pruning leaves a vector at most, and how many it may have until it is pruned again.
DEGREE, ROOM = 24, 40
#: How much nearer a kept neighbour must be to an edge's end to make the edge needless.
RELAXED = 1.2
#: Vectors kept in view by the searches that build a graph, and by those that answer queries in one of
#: BEAM_VECTORS or fewer; in larger graphs the latter grow with the square root, which holds the share found.
BUILD_BEAM, QUERY_BEAM, BEAM_VECTORS = 48, 96, 5000
#: Searches that run side by side, and vectors each of them opens at a time.
SIDE_BY_SIDE, OPENED = 256, 4
#: Vectors of a shard at most, and queries that are answered in it together: these bound a task's memory.
SHARD_VECTORS, BLOCK_QUERIES = 100_000, 16_384
SEED = 5


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``points`` found for each query, nearest first, and their squared distances.

    ``edges`` has each point's neighbours, padded with -1.  Where fewer than
    ``beam`` are found, the rest is -1 at an infinite distance.
    """
    n = len(queries)
    seen = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    seen[:, 0], far[:, 0], opened[:, 0] = start, ((queries - points[start]) ** 2).sum(1), False
    busy = np.arange(n)
    while len(busy):
        # The nearest ones not opened yet; those already opened come last.
        next_ones = np.argsort(np.where(opened[busy], np.inf, far[busy]), axis=1, kind="stable")[:, :OPENED]
        row = busy[:, None]
        new = np.where(opened[row, next_ones][:, :, None], -1, edges[seen[row, next_ones]]).reshape(len(busy), -1)
        opened[row, next_ones] = True
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[(new[:, :, None] == seen[busy][:, None, :]).any(2)] = -1
        apart = points[new] - queries[busy][:, None]
        new_far = np.where(new < 0, np.inf, np.einsum("qnd,qnd->qn", apart, apart)).astype(np.float32)
        all_far = np.hstack([far[busy], new_far])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[busy] = np.take_along_axis(all_far, best, 1)
        seen[busy] = np.take_along_axis(np.hstack([seen[busy], new]), best, 1)
        opened[busy] = np.take_along_axis(np.hstack([opened[busy], new < 0]), best, 1)
        busy = busy[~opened[busy].all(1)]
    return seen, far


def pruned(points: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Which of the proposed neighbours keep an edge: at most DEGREE a row, padded to ROOM with -1.

    ``near`` has proposals in order of their squared distances ``far``, padded with -1.
    """
    out = np.full((len(near), ROOM), -1)
    for part in range(0, len(near), 64):  # small enough for the processor's cache
        rows = slice(part, part + 64)
        ends = points[near[rows]]
        size = (ends ** 2).sum(2)
        between = size[:, :, None] + size[:, None, :] - 2 * ends @ ends.transpose(0, 2, 1)
        needless = (RELAXED ** 2 * between <= far[rows, None, :]).transpose(1, 0, 2).copy()
        alive, count = near[rows] >= 0, np.zeros(len(ends), int)
        for i in range(near.shape[1]):
            kept = np.flatnonzero(alive[:, i] & (count < DEGREE))
            out[part + kept, count[kept]] = near[part + kept, i]
            count[kept] += 1
            alive[kept] &= ~needless[i, kept]
    return out


def grow_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges between ``points``, and where searches start."""
    edges = np.full((len(points), ROOM), -1)
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(SEED).permutation(len(points))
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < len(points):
        batch = order[done:done + min(done, SIDE_BY_SIDE)]
        near, far = beam_search(points, edges, start, points[batch], BUILD_BEAM)
        edges[batch] = pruned(points, near, far)
        _link_back(points, edges, batch)
        done += len(batch)
    return edges, start


def _link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Let the new neighbours of ``batch`` lead back to it, pruned where that makes too many."""
    origin, end = np.repeat(batch, ROOM), edges[batch].ravel()
    origin, end = origin[end >= 0], end[end >= 0]
    apart = ((points[origin] - points[end]) ** 2).sum(1)
    order = np.lexsort((apart, end))
    origin, end = origin[order], end[order]
    ends, first, number = np.unique(end, return_index=True, return_counts=True)
    place = np.arange(len(end)) - np.repeat(first, number)
    nearest = place < DEGREE
    new = np.full((len(ends), DEGREE), -1)
    new[np.repeat(np.arange(len(ends)), number)[nearest], place[nearest]] = origin[nearest]
    both = np.hstack([edges[ends], new])
    far = np.where(both < 0, np.inf, ((points[both] - points[ends][:, None]) ** 2).sum(2)).astype(np.float32)
    order = np.argsort(far, axis=1, kind="stable")
    both, far = np.take_along_axis(both, order, 1), np.take_along_axis(far, order, 1)
    full = (both >= 0).sum(1) > ROOM
    edges[ends[~full]] = both[~full, :ROOM]
    edges[ends[full]] = pruned(points, both[full], far[full])


def _rows(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _search(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The nearest vectors of one shard for one block of queries, one vector a row with its ids."""
    if not shard.num_rows or not queries.num_rows:
        return RESULT.empty_table()
    vectors, asked = _rows(shard["embedding"]).astype(np.float64), _rows(queries["embedding"]).astype(np.float64)
    middle, spread = vectors.mean(0), np.abs(vectors).max()
    points = ((vectors - middle) / spread).astype(np.float32)  # for the way through the graph only
    edges, start = grow_graph(points)
    beam = max(2 * k, int(QUERY_BEAM * max(1, len(points) / BEAM_VECTORS) ** 0.5))
    found = []
    for part in range(0, len(asked), SIDE_BY_SIDE):
        own = asked[part:part + SIDE_BY_SIDE]
        near, _ = beam_search(points, edges, start, ((own - middle) / spread).astype(np.float32), beam)
        score = np.where(near < 0, np.inf, np.sqrt(((vectors[near] - own[:, None]) ** 2).sum(2)))
        # The query's own vector may be one of them, and the last place may be shared.
        limit = np.sort(score, axis=1)[:, min(k, near.shape[1] - 1), None]
        who, place = np.nonzero((near >= 0) & (score <= limit))
        found.append(pa.table([queries["query_id"].take(who + part), shard["ids"].take(near[who, place]), score[who, place]],
                              names=["query_id", "ids", "score"]))
    return pa.concat_tables(found).cast(RESULT)


RESULT = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors found nearest to each query by Euclidean distance.

    Both tables have vec_id, embedding.  Returns query_id, rank (from 1),
    vec_id, score (the distance in double precision), ties by smaller vec_id;
    all vectors, if there are fewer than ``k``.  Vectors with the query's own
    id are not among them.

    Rows with a null id, or with a vector that is null, empty, zero or not
    finite, take no part, and vectors meet only those of their own length.
    Repeated rows count once; an id with several vectors may be found with
    each, and as a query gets what is nearest to any of them.  An empty table
    gives an empty result, and further columns are not read.
    """
    fit = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    # Of equal vectors, only the k + 1 with the smallest ids can be among a query's k nearest.
    distinct = checkpointed(vectors.where(fit).select("vec_id", "embedding").distinct()
                            .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                            .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                            .withColumn("length", F.size("embedding")))
    asked = checkpointed(queries.where(fit).select(F.col("vec_id").alias("query_id"), "embedding").distinct())
    n, n_asked = distinct.count(), asked.count()
    # The more vectors, the larger the shards: a search takes little longer in a large one.
    shards = max(1, math.ceil(n ** 0.5 / 16), math.ceil(n / SHARD_VECTORS))
    blocks = max(1, math.ceil(n_asked / BLOCK_QUERIES))
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = distinct.select("length", "embedding", "ids", each(blocks).alias("block"),
                            F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    sought = asked.select("query_id", "embedding", F.size("embedding").alias("length"),
                          F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), each(shards).alias("shard"))
    group = ["length", "shard", "block"]
    near = (dealt.groupBy(*group).cogroup(sought.groupBy(*group))
            .applyInArrow(lambda left, right: _search(left, right, k), "query_id long, ids array<long>, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
