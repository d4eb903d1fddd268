"""Source tables as delivered: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``.

    Nothing is read until an action runs, so filters and projections applied
    by the caller reach the Parquet scan (pushed filters, pruned columns).
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
