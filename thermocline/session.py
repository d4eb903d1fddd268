"""Spark session settings and the shared storage location.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join once the runtime size
of one side is known to be small, and splits skewed join partitions. These are
the settings a cluster deployment should carry; :func:`build_session` applies
them for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects.  Time zone: all timestamps are UTC instants.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LAKE_ROOT_KEY = "thermocline.lake.root"


def build_session(master: str = "local[*]", app_name: str = "thermocline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def private_folder(master: str) -> str:
    """A fresh folder on this machine, for a session that runs on this machine alone."""
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"spark.checkpoint.dir must name storage that all executors of {master} share")
    return tempfile.mkdtemp(prefix="thermocline-ckpt-")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; without it this raises an
    error.  Local runs and tests get a fresh private folder instead.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote (Spark Connect) session exposes no SparkContext
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = private_folder(spark.conf.get("spark.master", "local"))
    if context is None:
        return configured
    context.setCheckpointDir(configured)
    return context.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root of the bronze/silver/gold table store.

    ``thermocline.lake.root`` wins when set; otherwise the store lives under
    the shared checkpoint folder so that every executor can reach it.
    """
    configured = spark.conf.get(LAKE_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "lake")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the lake root for one run's work."""
    import uuid

    return f"{lake_root(spark)}/_runs/{name}-{uuid.uuid4().hex[:12]}"


def job_root(spark: SparkSession, name: str) -> str:
    """Where a job writes its tables.

    The configured ``thermocline.lake.root`` when set (the shared, published
    store).  Otherwise a fresh folder per run under the checkpoint folder, so
    runs without a configured store never overwrite each other's tables.
    """
    configured = spark.conf.get(LAKE_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return scratch_path(spark, name)
