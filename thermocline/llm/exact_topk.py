"""Exact nearest vectors by inner product, with columnar branch and bound.

Queries and candidates are dealt to cells of bounded size.  A cell stores its
candidates dimension by dimension and adds up their scores a block of dimensions
at a time.  What the remaining dimensions can add at most is bounded by the
vectors' remaining mass; candidates that can't reach the best any more drop out,
and the survivors are compacted before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_CANDIDATES = 16_384
CELL_QUERIES = 4096
BLOCK_DIMENSIONS = 8


def scaled(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """floor(256 * x) of every component; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def best_in_cell(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k highest scores among the vectors with another id, ties to the smaller id."""
    mass = np.abs(queries).sum(0)
    order = np.argsort(-mass, kind="stable")  # dimensions that matter most to the queries come first
    queries, columns = queries[:, order], np.ascontiguousarray(vectors[:, order].T)
    starts = range(0, columns.shape[0], BLOCK_DIMENSIONS)
    rest = [np.sqrt((columns[s + BLOCK_DIMENSIONS:] ** 2).sum(0)) for s in starts]
    found = []
    for number, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[number])
        part = np.zeros(len(alive))
        for turn, s in enumerate(starts):
            part = part + query[s:s + BLOCK_DIMENSIONS] @ columns[s:s + BLOCK_DIMENSIONS, alive]
            if len(alive) <= k:
                continue
            bound = rest[turn][alive] * np.sqrt((query[s + BLOCK_DIMENSIONS:] ** 2).sum()) * (1 + 1e-9)
            least = np.partition(part - bound, len(part) - k)[len(part) - k]
            stays = part + bound >= least
            if stays.sum() < len(alive):
                alive, part = alive[stays], part[stays]
        best = np.lexsort((ids[alive], -part))[:k]
        found.append((np.full(len(best), query_ids[number]), ids[alive[best]], part[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _usable(vector: Column) -> Column:
    """No null and no NaN or infinite component."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per query its ``k`` candidates with the highest inner product, ties to the smaller id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Every row is a
    candidate except those with the query's own id.  Vectors that are null or hold a
    null or non-finite component take no part, nor do rows without an id.  Scores are
    whole numbers, exact below 2 ** 53.
    """
    usable = vectors.where(F.coalesce(_usable(F.col(vector_column)), F.lit(False)) & F.col(id_column).isNotNull()) \
        .select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("vector"), is_query.alias("is_query"))
    rows, asked = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    across, down = -(-rows // CELL_CANDIDATES) or 1, -(-asked // CELL_QUERIES) or 1
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))
    candidates = usable.select("vec_id", "vector", dealt(across).alias("column"), every(down).alias("row"))
    queries = usable.where("is_query").dropDuplicates(["vec_id"]).select("vec_id", "vector", dealt(down).alias("row"), every(across).alias("column"))

    def cell(asking: pa.Table, given: pa.Table) -> pa.Table:
        if not asking.num_rows or not given.num_rows:
            found = [np.zeros(0, np.int64)] * 3
        else:
            one, two = (x["vector"].combine_chunks() for x in (asking, given))
            one, two = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (one, two))
            width = max(int(x.value_lengths().to_numpy(zero_copy_only=False).max()) for x in (one, two))
            found = best_in_cell(scaled(one, width), asking["vec_id"].to_numpy(), scaled(two, width), given["vec_id"].to_numpy(), k)
        return pa.table([pa.array(x.astype(np.int64)) for x in found], names=["query_id", "vec_id", "score"])

    scores = queries.groupBy("row", "column").cogroup(candidates.groupBy("row", "column")).applyInArrow(cell, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
