"""Disasters that several sources recorded, counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.plans.disasters.jobs import resolved_events
from thermocline.session import job_root
from thermocline.sources.layers import read_table, write_table


def episodes(events: DataFrame) -> DataFrame:
    """Records of one ``code`` and ``kind`` that share a day, also through others, merged into one row.

    Records that start on one day and come from one source are summed up first, so what is
    ordered grows with the days and sources of a country, not with its records.
    """
    damage = F.when(~F.isnan("damage_kusd"), F.col("damage_kusd"))
    days = events.groupBy("code", "kind", "start_day", F.lower(F.trim("source")).alias("source")).agg(
        F.max(F.greatest("start_day", "end_day")).alias("last_day"), F.count(F.lit(1)).alias("records"),
        F.max("deaths").alias("deaths"), F.max("affected").alias("affected"), F.max(damage).alias("damage_kusd"))
    in_order = Window.partitionBy("code", "kind").orderBy("start_day", "source")
    covered = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.withColumn("begins", F.coalesce(F.col("start_day") > covered, F.lit(True)).cast("int"))
    return begins.withColumn("episode", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "code", F.col("kind").alias("event_type"), "episode").agg(
        F.min("start_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("records").alias("records"),
        F.countDistinct("source").alias("sources"), F.max("deaths").alias("deaths"), F.max("affected").alias("affected"),
        F.max("damage_kusd").alias("damage_kusd")).drop("episode")


def disaster_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per disaster to the gold layer, however many sources recorded it, and return them."""
    root = job_root(spark, "disaster_episodes")
    events = resolved_events(spark, data_dir).where("code is not null and start_day is not null")
    write_table(episodes(events), root, "gold", "disaster_episodes")
    return read_table(spark, root, "gold", "disaster_episodes")
