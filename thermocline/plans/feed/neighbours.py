"""Stations compared with the stations around them, to find faulty or misplaced sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators.neighbours import nearest_places
from thermocline.plans.feed.jobs import station_day_means
from thermocline.session import job_root
from thermocline.sources.layers import read_table, write_table
from thermocline.sources.tables import load_table

NEIGHBOURS = 5
REPORTING_NEIGHBOURS = 3


def station_places(stations: DataFrame) -> DataFrame:
    """One place per station code, from the row with the smallest id."""
    place = F.min_by(F.struct("latitude", "longitude"), "station_id").alias("at")
    return stations.groupBy(F.upper(F.trim("station_code")).alias("place")).agg(place).select("place", "at.*")


def station_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day its mean air temperature next to the mean of its nearest stations.

    Days on which fewer than three of the five nearest stations report are left out.
    """
    root = job_root(spark, "station_neighbour_check")
    write_table(station_day_means(spark, data_dir), root, "silver", "station_days")
    days = read_table(spark, root, "silver", "station_days")
    near = nearest_places(station_places(load_table(spark, data_dir, "stations")), NEIGHBOURS)
    around = near.join(days.withColumnRenamed("station", "neighbour"), "neighbour").groupBy(F.col("place").alias("station"), "day").agg(
        F.avg("daily_mean_c").alias("neighbour_mean_c"), F.count(F.lit(1)).alias("neighbours")).where(F.col("neighbours") >= REPORTING_NEIGHBOURS)
    return days.join(around, ["station", "day"]).select(
        "station", "day", "daily_mean_c", "neighbour_mean_c", "neighbours", (F.col("daily_mean_c") - F.col("neighbour_mean_c")).alias("difference_c"))
