"""All tables behind the dashboard, published together.

A release is a folder of its own with every table in it.  Once all are written and
checked, one row appended to the list of releases makes it current; readers take the
newest release on that list.  So a run that fails or is stopped changes nothing for them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.plans.crossdomain.jobs import climate_facts, region_rows
from thermocline.plans.disasters.jobs import disaster_occurrence_map
from thermocline.plans.facts.jobs import emissions_by_sector, regional_rollup
from thermocline.plans.feed.jobs import country_daily_temperature
from thermocline.plans.series.jobs import decade_trend
from thermocline.session import job_root
from thermocline.sources.layers import read_if_exists
from thermocline.sources.tables import load_table

# The columns that name a row of each table.
KEYS = {
    "climate_fact_table": ["code", "year"],
    "region_dimension": ["code"],
    "year_dimension": ["year"],
    "regional_rollup": ["year", "level", "name"],
    "emissions_by_sector": ["sector", "year"],
    "decade_trend": ["source_file", "decade"],
    "disaster_occurrence_map": ["code", "event_type"],
    "country_daily_temperature": ["country", "day"],
}
REPORTS = (regional_rollup, emissions_by_sector, decade_trend, disaster_occurrence_map, country_daily_temperature)


def repeated_keys(table: DataFrame, key: list[str]) -> int:
    """How many keys stand in several rows; null equals null."""
    return table.groupBy(*key).count().where("count > 1").count()


def check_release(tables: dict[str, DataFrame]) -> None:
    """Raise an error if a table holds a key twice or a fact lacks its row in a dimension."""
    faults = [f"{name} holds {n} keys twice" for name, key in KEYS.items() if (n := repeated_keys(tables[name], key))]
    facts = tables["climate_fact_table"]
    for name in ("region_dimension", "year_dimension"):
        column, dimension = KEYS[name][0], tables[name].withColumnRenamed(KEYS[name][0], "own")
        if n := facts.join(dimension, F.col(column).eqNullSafe(F.col("own")), "left_anti").count():
            faults.append(f"{n} facts have no row in {name}")
    if faults:
        raise ValueError("release not published: " + "; ".join(faults))


def current_release(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The tables of the newest published release, or None before the first."""
    published = read_if_exists(spark, f"{root}/releases/published")
    newest = None if published is None else published.orderBy(F.desc("number")).first()
    return newest and {name: spark.read.parquet(f"{root}/releases/{newest.release}/{name}") for name in KEYS}


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Write all tables named in :data:`KEYS`, check them, and make them current together."""
    release = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{root}/releases/{release}/{name}")
    check_release({name: spark.read.parquet(f"{root}/releases/{release}/{name}") for name in KEYS})
    published = read_if_exists(spark, f"{root}/releases/published")
    number = 0 if published is None else (published.agg(F.max("number")).first()[0] or 0)
    spark.range(number + 1, number + 2, 1, 1).select(F.col("id").alias("number"), F.lit(release).alias("release"), F.current_timestamp().alias("published_at")).write.mode(
        "append").parquet(f"{root}/releases/published")


def publish_dashboard_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the dashboard's eight tables; return the size of each in the current release."""
    root = job_root(spark, "publish_dashboard_release")
    facts = climate_facts(spark, data_dir).persist()
    try:
        publish(spark, root, {
            "climate_fact_table": facts, "region_dimension": region_rows(facts, load_table(spark, data_dir, "country_codes")),
            "year_dimension": facts.select("year").distinct(), **{report.__name__: report(spark, data_dir) for report in REPORTS}})
    finally:
        facts.unpersist()
    sizes = [table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, table in current_release(spark, root).items()]
    return reduce(DataFrame.unionByName, sizes)
