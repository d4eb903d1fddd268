"""Joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (country list, unit table) are broadcast when they hold at
# most this many rows; beyond it the join falls back to a shuffle join, which
# adaptive execution may still turn into a broadcast at runtime.
SMALL_TABLE_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small``.

    The check reads at most ``max_rows + 1`` rows of ``small``.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Join a large table to a reference table with a checked broadcast."""
    return big.join(bounded_broadcast(small, max_rows), on=on, how=how)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer splits than cores.

    A large input already has many splits and is left alone; a small input
    stored in few row groups would otherwise run CPU-heavy parsing in a
    handful of tasks.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df  # a remote (Spark Connect) session does not expose partitions
    if current < target:
        return df.repartition(target)
    return df
