"""Whitens vectors: uncorrelated components of variance 1, the strongest first.

Centred vectors are stored in blocks of rows.  MLlib's BlockMatrix multiplies them
with their transpose, which gives the covariance; its eigenvectors are found on the
driver, for that matrix is as small as a vector is long, and BlockMatrix multiplies
the blocks by the whitening matrix.  The blocks lie on a square grid, because MLlib
divides a product evenly among tasks only if it has about as many rows of blocks as
columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from thermocline.llm.storage import stored

# Numbers in one block of centred vectors, and blocks in one task.
BLOCK_NUMBERS = 1 << 17
BLOCKS_PER_TASK = 8


class Whitening(NamedTuple):
    """Whitened vectors with figures about all of them.

    ``rows`` has the kept columns, ``whitened``, an array with a number per component,
    and ``deviation``, the squared distance from the mean times ``count`` squared; for
    vectors of whole numbers it is an exact decimal.  ``explained`` is each component's share of the variance, and
    ``identity_error`` the largest difference between the covariance of the whitened
    vectors and the identity.  ``sums`` are those of the vectors' dimensions.
    """

    rows: DataFrame
    count: int
    sums: list
    explained: list[float]
    identity_error: float


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither null nor NaN nor infinity."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def deviation(count: int, sums: list, whole: bool) -> Column:
    """The sum over dimensions of ``(count * x - sum) ** 2`` for the column ``vector``."""
    factor, result = ("decimal(19,0)", "decimal(38,0)") if whole else ("double", "double")
    distances = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, total: (x * F.lit(count) - total).cast(factor))
    return F.aggregate(distances, F.lit(0).cast(result), lambda total, x: (total + x * x).cast(result))


def centred_blocks(vectors: DataFrame, count: int, sums: list) -> DataFrame:
    """Blocks of ``vector`` minus the mean: ``block`` from 0, ``kept`` of its rows, and its ``numbers`` row by row."""
    mean = F.array(*map(F.lit, sums))
    centred = F.zip_with("vector", mean, lambda x, total: (x * F.lit(count) - total) / F.lit(float(count)))  # exact up to the division for whole numbers
    rows_per_block = max(1, BLOCK_NUMBERS // len(sums))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.Table) -> pa.RecordBatch:
            kept, numbers = (rows.column(i).combine_chunks() for i in (0, 1))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (kept, numbers.flatten())]
            return pa.RecordBatch.from_arrays(lists, names=["kept", "numbers"])

        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            held = part if held is None else pa.concat_tables([held, part])
            while held.num_rows >= rows_per_block:
                yield block(held.slice(0, rows_per_block))
                held = held.slice(rows_per_block)
        if held is not None and held.num_rows:
            yield block(held)

    schema = StructType([StructField("kept", ArrayType(vectors.schema["kept"].dataType)), StructField("numbers", ArrayType(DoubleType()))])
    blocks = stored(vectors.select("kept", centred.alias("numbers")).mapInArrow(gathered, schema).withColumn("_id", F.monotonically_increasing_id()), "centred")
    task = F.shiftright("_id", 33)  # how many blocks the tasks before one have written: a row per task
    tasks = blocks.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_blocks"))
    tasks = tasks.select("_task", (F.sum("_blocks").over(Window.orderBy("_task")) - F.col("_blocks")).alias("_before"))
    numbered = blocks.withColumn("_task", task).join(F.broadcast(tasks), "_task")
    return numbered.select((F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("block"), "kept", "numbers")


class Grid:
    """Numbered blocks of rows as BlockMatrix operands whose products fill a square grid."""

    def __init__(self, blocks: RDD, count: int, width: int):
        self.blocks, self.count, self.width = blocks, count, width  # (number, matrix)
        self.side, self.height = math.isqrt(max(count - 1, 0)) + 1, max(1, BLOCK_NUMBERS // width)

    def scatter(self) -> np.ndarray:
        """The transposed matrix of all rows times itself: block g * side + h gives place (g, h), and all places are added up."""
        side, height, width = self.side, self.height, self.width
        flat = self.blocks.map(lambda x: ((x[0] // side, x[0]), DenseMatrix(width, len(x[1]), x[1].ravel())))
        tall = self.blocks.map(lambda x: ((x[0], x[0] % side), DenseMatrix(*x[1].shape, x[1].ravel(order="F"))))
        places = BlockMatrix(flat, width, height).multiply(BlockMatrix(tall, height, width)).blocks
        return places.map(lambda x: x[1].toArray()).treeReduce(np.add)

    def times(self, matrix: np.ndarray) -> RDD:
        """Each block times a small matrix, which stands on the diagonal of the right operand."""
        side, height, (width, columns) = self.side, self.height, matrix.shape
        left = self.blocks.map(lambda x: ((x[0] // side, x[0] % side), DenseMatrix(*x[1].shape, x[1].ravel(order="F"))))
        right = self.blocks.context.parallelize(range(side)).map(lambda h: ((h, h), DenseMatrix(width, columns, matrix.ravel(order="F"))))
        product = BlockMatrix(left, height, width).multiply(BlockMatrix(right, width, columns)).blocks
        return product.map(lambda x: (x[0][0] * side + x[0][1], x[1].toArray()))


def whiten(df: DataFrame, vector: Column, kept: list[str], components: int = 32) -> Whitening:
    """Projects vectors on the unit eigenvectors of their covariance, over the square root of the eigenvalue.

    Rows whose vector :func:`is_finite` denies take no part, nor do vectors that are
    shorter than the longest.  Components without variance are left out, so there are
    none if all vectors are equal, and then no rows either.  Repeated rows all count.
    Columns named as the results are replaced.
    """
    kept = [x for x in kept if x not in ("whitened", "deviation")]
    vectors = df.select(F.struct(*kept).alias("kept"), vector.alias("vector")).where(is_finite(F.col("vector")))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    vectors = stored(vectors.where(F.size("vector") == width), "vectors")
    sums = [x["total"] for x in vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    count, whole = vectors.count(), vectors.schema["vector"].dataType.elementType.typeName() in ("integer", "long")
    vectors = vectors.withColumn("kept", F.struct("kept.*", deviation(count, sums, whole).alias("deviation")))
    nothing = vectors.select("kept.*", F.array().cast("array<double>").alias("whitened")).limit(0)
    if not count:
        return Whitening(nothing, 0, sums, [], 0.0)
    blocks = stored(centred_blocks(vectors, count, sums), "blocks")
    n_blocks = blocks.count()
    spread = blocks.repartition(n_blocks // BLOCKS_PER_TASK + 1, "block")
    grid = Grid(spread.select("block", "numbers").rdd.map(lambda x: (x[0], np.array(x[1]).reshape(-1, width))), n_blocks, width)
    values, directions = np.linalg.eigh(grid.scatter() / count)
    strongest = np.argsort(-values, kind="stable")[:components]
    strongest = strongest[values[strongest] > max(values.max(), 0) * width * np.finfo(float).eps]
    if not len(strongest):
        return Whitening(nothing, count, sums, [], 0.0)
    projected = grid.times(directions[:, strongest] / np.sqrt(values[strongest]))
    schema = StructType([StructField("block", LongType()), StructField("whitened", ArrayType(ArrayType(DoubleType())))])
    done = stored(df.sparkSession.createDataFrame(projected.map(lambda x: (x[0], x[1].tolist())), schema, verifySchema=False), "whitened")
    again = done.rdd.map(lambda x: (x[0], np.array(x[1])))
    mean = again.map(lambda x: x[1].sum(0)).treeReduce(np.add) / count
    covariance = Grid(again.mapValues(lambda x: x - mean), n_blocks, len(strongest)).scatter() / count
    rows = done.join(blocks.select("block", "kept"), "block").select(F.inline(F.arrays_zip("kept", "whitened"))).select("kept.*", "whitened")
    return Whitening(rows, count, sums, (values[strongest] / values.sum()).tolist(), float(np.abs(covariance - np.eye(len(strongest))).max()))
