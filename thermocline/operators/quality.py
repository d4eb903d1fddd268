"""Profiling: missing-cell counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame) -> DataFrame:
    """One row with each column's null count under the same name.

    NaN is a value, not null.  An empty input gives zeros.  One global
    aggregate: partial counts per partition, then a single final merge.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
