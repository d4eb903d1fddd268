"""Shared scratch tables: they cut a job's lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from thermocline.session import checkpoint_dir


def scratch_folder(spark, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
