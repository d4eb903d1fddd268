"""Run ingest, refine and publish from landed lines to gold.

Stages hand data to each other only through stored tables: ingest writes
silver from the landed lines, refine reads silver and writes gold, publish
reads gold and writes the analysis tables.  No stage overwrites a table it
reads, and each stage replaces its outputs wholly, so rerunning the whole
refresh after a stop at any point leaves the same seven tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.plans.panels import jobs as panels
from thermocline.plans.series import jobs as series
from thermocline.session import job_root
from thermocline.sources.layers import read_table
from thermocline.sources.tables import load_table

LAYER_TABLES = [
    ("silver", "emissions"),
    ("silver", "temperature_anomalies"),
    ("gold", "emissions_transformed"),
    ("gold", "temperature_anomalies_transformed"),
    ("gold", "analysis_emissions"),
    ("gold", "analysis_temperature_anomalies"),
    ("gold", "total_emissions_by_country"),
]


def refresh(spark: SparkSession, panel_lines: DataFrame, series_lines: DataFrame, root: str) -> None:
    """Rebuild all seven tables under ``root``.

    The emission and anomaly chains share no table until publishing, so they
    are submitted from two threads and their Spark jobs run side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    def emissions() -> None:
        panels.run_ingest(spark, panel_lines, root)
        panels.run_refine(spark, root)

    def anomalies() -> None:
        series.run_ingest(spark, series_lines, root)
        series.run_refine(spark, root)

    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(emissions), pool.submit(anomalies)]:
            done.result()
    panels.run_publish(spark, root)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per layer table with its row count, all counted in one job."""
    from functools import reduce

    parts = [read_table(spark, root, layer, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(f"{layer}/{name}").alias("table_name"), "row_count") for layer, name in LAYER_TABLES]
    return reduce(DataFrame.unionByName, parts)


def silver_null_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and nulls of every column of both silver tables, before anything is filled.

    A country counts in the files that have it; NaN is a value.
    """
    lines = panels.line_values(load_table(spark, data_dir, "panel_lines"))
    nulls = F.count_if(F.col("value").isNull()).alias("nulls")
    cells = lines.select(F.explode(F.arrays_zip("countries", "values")).alias("cell")).select(
        F.col("cell.countries").alias("column_name"), F.col("cell.values").alias("value"))
    countries = cells.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"), nulls)
    years = lines.where(F.size("countries") > 0).select("source_file", "line_no", F.col("Year").alias("value")).dropDuplicates(
        ["source_file", "line_no"]).agg(F.count(F.lit(1)).alias("rows"), nulls).select(F.lit("Year").alias("column_name"), "rows", "nulls")
    emissions = countries.unionByName(years).select(F.lit("emissions").alias("table_name"), "*")
    columns = ["Year", "Month", "Temperature_Anomaly"]
    records = series.anomaly_records(load_table(spark, data_dir, "series_lines"))
    counts = records.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return emissions.unionByName(counts.unpivot("rows", columns, "column_name", "nulls").withColumn(
        "table_name", F.lit("temperature_anomalies")))


def layered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every layer from the landed lines; report the row count of each table."""
    root = job_root(spark, "layered_refresh")
    refresh(spark, load_table(spark, data_dir, "panel_lines"), load_table(spark, data_dir, "series_lines"), root)
    return table_counts(spark, root)
