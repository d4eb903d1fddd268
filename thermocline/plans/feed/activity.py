"""How many stations reported, by region and period, from one small table of summaries.

Counts of distinct stations can't be added up: a station reports on many days.  So a
sketch of the stations is stored per country and day, and sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.timeutil import utc_day
from thermocline.plans.facts.jobs import country_dimension
from thermocline.plans.feed.jobs import feed_messages, valid_readings
from thermocline.session import job_root
from thermocline.sources.layers import read_table, write_table
from thermocline.sources.tables import load_table

# 2^14 registers: a standard error of 0.8%, at most 16 KB per country and day.
SKETCH_BITS = 14


def station_sketches(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One sketch of the reporting stations per ``country`` and ``day``."""
    located = stations.where("country_code is not null").groupBy(F.upper(F.trim("station_code")).alias("station")).agg(
        F.min_by(F.upper(F.trim("country_code")), "station_id").alias("country"))
    reported = readings.select("station", utc_day(F.col("observed_at")).alias("day")).distinct()
    return reported.join(located, "station").groupBy("country", "day").agg(F.hll_sketch_agg("station", SKETCH_BITS).alias("stations"))


def active_stations(sketches: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimated stations per country, continent and world, in each day, month and year, from sketches alone."""

    def named(level: str, name: F.Column) -> F.Column:
        return F.struct(F.lit(level).alias("level"), name.alias("name"))

    levels = F.array(named("country", F.col("country")), named("continent", F.col("continent")), named("world", F.lit("World")))
    periods = F.array(*(F.struct(F.lit(unit).alias("period"), F.trunc("day", unit).alias("period_start")) for unit in ("month", "year")),
                      F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    placed = sketches.join(regions.select(F.col("code").alias("country"), "continent"), "country", "left")
    return placed.select(F.explode(levels).alias("of"), "day", "stations").select("of.*", F.explode(periods).alias("in"), "stations").groupBy(
        "level", "name", "in.period", "in.period_start").agg(F.hll_sketch_estimate(F.hll_union_agg("stations")).cast("double").alias("stations_estimate"))


def active_station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of reporting stations per country and day; return the counts that follow from them."""
    root = job_root(spark, "active_station_rollup")
    readings = valid_readings(feed_messages(spark, data_dir))
    write_table(station_sketches(readings, load_table(spark, data_dir, "stations")), root, "gold", "station_sketches")
    return active_stations(read_table(spark, root, "gold", "station_sketches"), country_dimension(load_table(spark, data_dir, "country_codes")))
