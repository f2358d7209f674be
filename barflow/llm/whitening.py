"""Whitening of embeddings with MLlib's distributed block matrices.

The centred vectors become the rows of a block matrix.  Its transpose times
itself is their scatter, a matrix as small as a vector is long, whose
eigenvectors are found on the driver.  The block matrix times the whitening
matrix then projects every vector.

MLlib computes each block of a product in one task, and deals the blocks out by
row and column.  A product as narrow as these would end up in a few tasks, so
the blocks are laid out over many columns: every block of vectors then meets
its counterpart in a place of its own, and small partial results are summed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.work import checkpointed

#: Vectors of a block at most.
BLOCK_ROWS = 1024
#: A component with less than this share of the first one's variance has none but rounding errors.
LEAST_VARIANCE = 1e-12
#: Entries from here on count as not finite: their squares could not be summed exactly.
LARGEST = 2.0 ** 40


@dataclass
class Whitened:
    """Vectors without correlations.

    ``rows`` has vec_id, deviation and whitened (one number per component).
    ``n`` is the number of vectors, ``explained`` each component's share of the
    variance, and ``identity_error`` the largest entry of the whitened
    vectors' covariance minus the identity.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whiten(vectors: DataFrame, components: int = 32, steps: int = 64) -> Whitened:
    """Project vectors on their ``components`` principal directions, each scaled to variance 1.

    ``vectors`` has vec_id, embedding.  Entries are rounded down to whole steps
    of ``1 / steps``, in which all results are counted, so that sums are exact.
    ``deviation`` is n squared times a vector's squared distance from the mean.

    Rows whose vector is null or empty, or has entries that are null or not
    finite, are left out, and so are vectors of another than the commonest
    length.  Repeated rows, and rows with a null vec_id, are vectors of their
    own.  Where the vectors don't vary in as many directions, the components
    without variance are null.  Without vectors the result is empty.  Further
    columns are not read.
    """
    part = lambda x: F.floor(x.cast("double") * steps)
    whole = checkpointed(vectors.where(_finite(F.col("embedding")))
                         .select("vec_id", F.transform("embedding", part).alias("x")))
    size = F.size("x").alias("length")
    usual = whole.groupBy(size).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    length, n = usual or (0, 0)
    whole = whole.where(F.size("x") == length)
    sums = whole.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()

    blocks = checkpointed(whole.mapInArrow(_into_blocks(n, np.array([r["total"] for r in sums], np.int64)), BLOCK)
                          .withColumn("place", F.monotonically_increasing_id()))
    places = blocks.select("place", "centred").rdd.zipWithIndex()
    numbered = places.map(lambda row: (row[1], _matrix(row[0]["centred"], length)))
    covariance = _scatter(numbered, length) / n if n else np.zeros((0, 0))
    variances, directions = (x[..., ::-1][..., :components] for x in np.linalg.eigh(covariance))
    varied = variances > LEAST_VARIANCE * variances.max(initial=0)
    explained = np.where(varied, variances, 0) / (np.trace(covariance) or 1)

    projected, off = blocks.select("place").limit(0).withColumn("projected", F.lit(b"")), np.zeros(0)
    if varied.any():
        place_of = places.map(lambda row: (row[1], row[0]["place"]))
        result = _times(numbered, directions[:, varied] / np.sqrt(variances[varied]))
        named = place_of.join(result.map(lambda block: (block[0], block[1].tobytes()))).values()
        projected = checkpointed(blocks.sparkSession.createDataFrame(named, "place long, projected binary"))
        white = projected.rdd.zipWithIndex().map(lambda row: (row[1], _matrix(row[0]["projected"], int(varied.sum()))))
        off = _scatter(white, int(varied.sum())) / n - np.eye(int(varied.sum()))
    rows = blocks.join(projected, "place", "left").select("ids", "deviations", "projected").mapInArrow(
        _into_rows(varied), "vec_id long, deviation decimal(38,0), whitened array<double>")
    return Whitened(rows, n, explained.tolist(), float(np.abs(off).max(initial=0)))


def _finite(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


BLOCK = "ids array<long>, deviations array<decimal(38,0)>, centred binary"


def _into_blocks(n: int, sums: np.ndarray):
    """Batches of vectors as blocks of centred rows, with their ids and deviations."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK_ROWS) for i in range(0, len(batch), BLOCK_ROWS)):
                apart = part["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1) * n - sums
                exact = (apart.astype(object) ** 2).sum(1).tolist()
                yield pa.record_batch({
                    "ids": pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "deviations": pa.array([exact], pa.list_(pa.decimal128(38, 0))),
                    "centred": pa.array([(apart / n).tobytes()], pa.binary())})
    return blocks


def _into_rows(varied: np.ndarray):
    """Blocks as rows again, with null for components without variance."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                ids, deviations = (batch[c].slice(block, 1).flatten() for c in ("ids", "deviations"))
                values = np.zeros((len(ids), len(varied)))
                values[:, varied] = _matrix(batch["projected"][block].as_py() or b"", int(varied.sum()), len(ids))
                missing = np.broadcast_to(~varied, values.shape)
                whitened = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * len(varied),
                                                    pa.array(values.ravel(), mask=missing.ravel()))
                yield pa.record_batch({"vec_id": ids, "deviation": deviations, "whitened": whitened})
    return rows


def _matrix(data: bytes, columns: int, rows: int = -1) -> np.ndarray:
    return np.frombuffer(data).reshape(rows, columns)


def _dense(rows: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*rows.shape, rows.ravel(order="F"))


def _laid_out(blocks: RDD, column: Callable[[int], int], columns: int, width: int) -> BlockMatrix:
    """A matrix with each numbered block in a row of its own, in the given column of blocks."""
    placed = blocks.map(lambda b: ((b[0], column(b[0])), _dense(b[1])))
    return BlockMatrix(placed, BLOCK_ROWS, width, blocks.count() * BLOCK_ROWS, columns * width)


def _scatter(blocks: RDD, width: int) -> np.ndarray:
    """The sum of every block's transpose times itself.

    ``blocks`` has (number, rows).  Block b stands in column b mod m of one
    matrix and in row (b div m) mod m of the other, so their product has m * m
    partial sums, each from the blocks that share both.
    """
    spread = math.ceil(math.sqrt(blocks.getNumPartitions()))
    left = _laid_out(blocks, lambda number: number % spread, spread, width)
    right = _laid_out(blocks, lambda number: number // spread % spread, spread, width)
    parts = left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray())
    return parts.treeAggregate(np.zeros((width, width)), np.add, np.add)


def _times(blocks: RDD, factor: np.ndarray) -> RDD:
    """Every block times ``factor``, as (number, rows)."""
    spread = math.ceil(math.sqrt(blocks.getNumPartitions()))
    diagonal = blocks.context.parallelize([((i, i), _dense(factor)) for i in range(spread)])
    laid_out = _laid_out(blocks, lambda number: number % spread, spread, factor.shape[0])
    return laid_out.multiply(BlockMatrix(diagonal, *factor.shape)).blocks.map(lambda b: (b[0][0], b[1].toArray()))
