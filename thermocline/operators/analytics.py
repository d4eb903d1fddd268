"""Means, extremes, rankings and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_value(col) -> Column:
    """A measure rounded to 12 significant digits, for ordering.

    Sums of doubles differ in their last bits with the order of addition;
    ranking on the rounded value keeps ties (and their tie-breakers)
    independent of how the work was partitioned.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.isNotNull(), F.format_string("%.11e", col)).try_cast("double")


def global_mean(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.agg(F.avg(column).alias(name))


def _valid(df: DataFrame, measure: str) -> DataFrame:
    col = F.col(measure)
    cond = col.isNotNull()
    if dict(df.dtypes).get(measure) in ("double", "float"):
        cond = cond & ~F.isnan(col)
    return df.where(cond)


def max_row(df: DataFrame, key: str, measure: str, tie_breakers: list[str] | None = None) -> DataFrame:
    """The row with the largest measure; ties by ascending key. Null/NaN ignored.

    Planned as a ``TakeOrderedAndProject`` (top-1 per partition, then merged).
    """
    order = [F.col(measure).desc(), F.col(key).asc()] + [F.col(c).asc() for c in tie_breakers or []]
    return _valid(df, measure).orderBy(*order).limit(1)


def min_row(df: DataFrame, key: str, measure: str, tie_breakers: list[str] | None = None) -> DataFrame:
    order = [F.col(measure).asc(), F.col(key).asc()] + [F.col(c).asc() for c in tie_breakers or []]
    return _valid(df, measure).orderBy(*order).limit(1)


def sort_by_measure(df: DataFrame, key: str, measure: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(key).asc())


def top_k(df: DataFrame, key: str, measure: str, k: int = 10, rank: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the largest measure, ties by key, numbered from 1. Null/NaN ignored.

    ``limit`` over ``orderBy`` becomes a per-partition top-k; the rank is
    then numbered on at most ``k`` rows.
    """
    top = _valid(df, measure).orderBy(rank_value(measure).desc(), F.col(key).asc()).limit(k)
    if rank is None:
        return top
    w = Window.orderBy(rank_value(measure).desc(), F.col(key).asc())
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def rank_within(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Dense numbering 1, 2, 3 within each partition with no shared ranks."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    The window is filtered right after numbering, which Spark plans as a
    group limit applied before the shuffle as well as after it.
    """
    return rank_within(df, groups, order, name).where(F.col(name) <= k)
