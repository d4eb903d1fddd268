"""The layered table store: Parquet datasets under ``<root>/<layer>/<table>``.

Writes replace a whole dataset (or, with ``partition_by`` and dynamic mode,
only the partitions present in the written rows).  A dataset is never
overwritten by a plan that reads it: callers stage through another layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def table_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Scan a Parquet dataset, or ``None`` when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan a stored dataset."""
    return spark.read.parquet(table_path(root, layer, name))


def write_table(df: DataFrame, root: str, layer: str, name: str,
                partition_by: list[str] | None = None,
                replace_partitions_only: bool = False) -> str:
    """Write ``df`` as Parquet, replacing the dataset.

    With ``replace_partitions_only`` the overwrite is dynamic: only the
    partitions that occur in ``df`` are replaced, all others stay.
    """
    path = table_path(root, layer, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def _row_fingerprint(df: DataFrame) -> Column:
    """One comparable value per row; null equals null and NaN equals NaN.

    Spark's grouping already treats nulls, and NaNs, as equal keys, so a
    struct of all columns is the row's identity for a multiset comparison.
    """
    return F.struct(*[F.col(c) for c in df.columns])


def multiset_difference_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows of ``expected`` missing from ``actual`` and extra rows, with multiplicity.

    Both sides are grouped by the whole row (partial aggregation keeps the
    shuffle to one row per distinct row and partition), then joined.
    """
    left = expected.groupBy(_row_fingerprint(expected).alias("row")).agg(F.count(F.lit(1)).alias("n_expected"))
    right = actual.groupBy(_row_fingerprint(actual).alias("row")).agg(F.count(F.lit(1)).alias("n_actual"))
    both = left.join(right, on="row", how="full_outer").select(
        F.coalesce("n_expected", F.lit(0)).alias("n_expected"),
        F.coalesce("n_actual", F.lit(0)).alias("n_actual"),
    )
    return both.agg(
        F.sum("n_expected").cast("bigint").alias("written"),
        F.sum("n_actual").cast("bigint").alias("read_back"),
        F.sum(F.greatest(F.col("n_expected") - F.col("n_actual"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("n_actual") - F.col("n_expected"), F.lit(0))).cast("bigint").alias("extra"),
    ).na.fill(0)


def verify_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Compare ``df`` with the stored dataset of that name.

    One row: written, read_back, missing and extra, counted as multisets.
    """
    stored = read_table(df.sparkSession, root, layer, name).select(*df.columns)
    return multiset_difference_counts(df, stored)
