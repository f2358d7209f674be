"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions and rounded to the E8
lattice, several times over.  Each vector enters its nearest cell and the
neighbouring one that lies next nearest, so close vectors share a cell in at
least one table very likely, and only vectors that share one are compared, by
exact cosine.  In larger tables a cell is named by several lattice points, so
that a vector meets no more others by chance, and more tables hold the share
of links found.  Equal vectors are compared once.  A crowded cell is cut into
blocks that are compared two by two, and a block reports link counts and
groups, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from barflow.llm.components import connected_components
from barflow.llm.work import checkpointed

#: Vectors of a cell that are compared as one block.
BLOCK = 1024
SEED = 11
#: Width of a lattice cell, in distances of the least similar linked vectors.
WIDTH = 6.25
#: How often two such vectors share a lattice point at that width (measured).
POINT_SHARED = 0.7
LINKS_FOUND = 0.98
MET_BY_CHANCE = 8


def nearest_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row, and the next one to probe.

    E8 is the union of D8 (whole numbers with an even sum) and D8 + 1/2; the
    nearest point of the other half is the neighbour probed.
    """
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half), np.where(nearer[:, None], half, whole)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(1) % 2)  # there, the coordinate furthest off is rounded the other way
    turn = np.abs(off[odd]).argmax(1)
    near[odd, turn] += np.where(off[odd, turn] >= 0, 1, -1)
    return near


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def lattice_plan(vectors: int, least_cosine: float) -> tuple[int, int, float]:
    """Lattice points a cell, tables, and width of a lattice cell, for so many vectors.

    The width follows the largest distance of linked vectors, so that any two of
    them share a lattice point alike often; the points are as few as keep a
    vector from meeting more than ``MET_BY_CHANCE`` others, if directions are
    evenly spread; the tables are as many as find ``LINKS_FOUND`` of the links.
    """
    width = max(WIDTH * math.sqrt(max(2 - 2 * least_cosine, 0.0)), 0.05)
    by_chance = min(4 * width ** 8 / (4 * math.pi) ** 4, 0.5)
    points = 1
    while True:
        tables = math.ceil(math.log(1 - LINKS_FOUND) / math.log(1 - POINT_SHARED ** points))
        if vectors * tables * by_chance ** points <= MET_BY_CHANCE:
            return points, tables, width
        points += 1


def cell_keys(rows: np.ndarray, points: int, tables: int, width: float) -> np.ndarray:
    """Cell numbers of each unit vector: tables x 2**points 64-bit keys, table by table.

    A cell is named by one of the two nearest points of each of its lattices.
    """
    random = np.random.default_rng(SEED)
    keys = []
    for table in range(tables):
        named = np.full((len(rows), 1), random.integers(1, 1 << 63, dtype=np.uint64))
        for _ in range(points):
            mix = random.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
            two = [((cell * 2).astype(np.int64).view(np.uint64) * mix).sum(1, dtype=np.uint64)
                   for cell in nearest_cells(rows @ random.standard_normal((rows.shape[1], 8)) / width)]
            named = np.concatenate([named + one[:, None] for one in two], 1)
        keys.append(named ^ (named >> np.uint64(29)))
    return np.concatenate(keys, 1).view(np.int64)


def _compare(cell: pd.DataFrame, least_cosine: float, tables: int) -> pd.DataFrame | None:
    """Links found in one block pair: node, links, root (its group's smallest node here)."""
    rows, keys, copies = unit_rows(cell["embedding"]), np.stack(cell["keys"].to_numpy()), cell["copies"].to_numpy()
    part, key = cell["part"].to_numpy(), cell["key"].iloc[0]
    left = np.flatnonzero(part == part.min())
    right = left if part.min() == part.max() else np.flatnonzero(part != part.min())
    if part.min() == part.max() and cell["low"].iloc[0] != cell["high"].iloc[0]:
        return None  # one of the two blocks is empty
    i, j = np.nonzero(rows[left] @ rows[right].T >= least_cosine)
    i, j = left[i], right[j]
    once = (i < j) if right is left else np.ones(len(i), bool)
    i, j = i[once], j[once]
    # Two vectors may share several cells: they count in the one with the smallest key.
    earlier = np.zeros(len(i), bool)
    for table in np.split(keys, tables, 1):  # cells of different tables are never the same
        others = table[j]
        for own in table.T:
            earlier |= (own[i] < key) & (own[i][:, None] == others).any(1)
    i, j = i[~earlier], j[~earlier]
    if not len(i):
        return None
    links = np.bincount(i, copies[j], len(cell)) + np.bincount(j, copies[i], len(cell))
    nodes = cell["node"].to_numpy()
    root = nodes.copy()
    while True:
        low, before = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        if (root == before).all():
            break
    some = links > 0
    return pd.DataFrame({"node": nodes[some], "links": links[some].astype(np.int64), "root": root[some]})


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or not-a-number parts."""
    bound = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (x > -bound) & (x < bound))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_near_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Each vector's number of near vectors and its group.

    ``vectors`` has vec_id, embedding, label.  Vectors are linked if their
    labels are equal and not null, their lengths are equal and their cosine
    is ``least_cosine`` or more.

    Returns vec_id, n_links, component_id: the smallest vec_id reachable.
    A row with a null id, or with a vector that is null, zero or not finite,
    links with nothing.  Repeated rows are vectors of their own.  An empty
    table gives an empty result, and further columns are not read.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))
    distinct = checkpointed(rows.filter(fit).groupBy("label", "embedding")
                            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))

    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    points, tables, width = lattice_plan(largest, least_cosine)
    with_keys = StructType([*distinct.schema, StructField("keys", ArrayType(LongType()))])

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                yield same.assign(keys=list(cell_keys(unit_rows(same["embedding"]), points, tables, width)))

    keyed = checkpointed(distinct.mapInPandas(hashed, with_keys).withColumn("row", F.monotonically_increasing_id()))
    cell = ["label", "length", "key"]
    entries = keyed.select("row", "label", F.size("embedding").alias("length"), F.explode(F.array_distinct("keys")).alias("key"))
    crowds = entries.groupBy(cell).agg(F.count("*").alias("crowd")).filter("crowd > 1")
    parts = F.ceil(F.col("crowd") / BLOCK)
    # Only what shares a cell is sent on with its vector.
    members = (entries.join(crowds, cell).join(keyed.drop("label"), "row")
               .withColumn("part", F.pmod(F.xxhash64("row"), parts))
               .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
               .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    block_pair = [*cell, "low", "high"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # rows of the block pair that the next batch may go on with
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            change = np.flatnonzero((batch[block_pair] != batch[block_pair].shift()).any(axis=1))
            yield from _each(batch, change)
            rest = batch.iloc[change[-1]:] if len(change) else batch
        if rest is not None:
            yield from _each(rest, np.array([0, len(rest)]))

    def _each(batch: pd.DataFrame, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
        for k in np.flatnonzero(np.diff(bounds) > 1):
            found = _compare(batch.iloc[bounds[k]:bounds[k + 1]], least_cosine, tables)
            if found is not None:
                yield found

    near = checkpointed(members.repartition(*block_pair).sortWithinPartitions(*block_pair)
                        .select(*block_pair, "part", "node", "copies", "embedding", "keys")
                        .mapInPandas(compared, "node long, links long, root long"))
    groups = connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    settled = checkpointed(distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    known = rows.filter(fit).join(settled, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(alone)
