"""The bronze -> silver -> gold stages over raw CSV files in folders.

These are the user-level stages for files as they arrive: point
``ingest_emissions`` at a folder of wide yearly emission CSV files and
``ingest_anomalies`` at a folder of monthly anomaly files, refine both, then
report and publish.  Each stage is a plain function; the storage root is an
argument; nothing is tied to a fixed path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators.timeseries import linear_fit, project_line
from thermocline.plans.crossdomain.jobs import metric_rows
from thermocline.plans.layers.jobs import LAYER_TABLES
from thermocline.plans.panels import jobs as panels
from thermocline.plans.series import jobs as series
from thermocline.sources.landing import read_lines, relative_to
from thermocline.sources.layers import read_table, write_table


def _landed(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path)
    return lines.withColumn("file_path", relative_to(F.col("file_path"), path))


def ingest_emissions(spark: SparkSession, path: str) -> DataFrame:
    """Raw wide emission CSV files under ``path`` to the wide silver panel.

    One row per record line with a non-empty Year; one double column per
    sanitized country name over all files (null where a file lacks it).
    """
    lines = _landed(spark, path)
    return panels.wide_emissions(panels.line_values(lines), panels.country_columns(lines), panels.panel_headers(lines))


def ingest_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Raw monthly anomaly CSV files under ``path`` to the typed silver series."""
    return series.anomaly_records(_landed(spark, path))


def refine_emissions(silver: DataFrame) -> DataFrame:
    """Zero-fill, drop all-zero lines, add ``Total_Emissions`` (no shuffle)."""
    return panels.refine_wide(silver)


def refine_anomalies(silver: DataFrame) -> DataFrame:
    """Zero-fill anomalies; null years and months become 0."""
    return series.zero_filled(silver)


def summary_report(emissions: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Mean, highest and lowest line total and monthly anomaly: six ``(Metric, Year, Value)`` rows."""
    return metric_rows(emissions, "Total_Emissions", F.col("Year"), "emissions").unionByName(
        metric_rows(anomalies, "Temperature_Anomaly", F.col("Year").cast("string"), "anomaly"))


def publish_analysis(emissions: DataFrame, anomalies: DataFrame, root: str) -> DataFrame:
    """Export both gold tables and the ranked country totals under ``root``; return the totals."""
    write_table(emissions, root, "gold", "analysis_emissions")
    write_table(anomalies, root, "gold", "analysis_temperature_anomalies")
    totals = panels.country_totals(read_table(emissions.sparkSession, root, "gold", "analysis_emissions"))
    write_table(totals, root, "gold", "total_emissions_by_country")
    return read_table(emissions.sparkSession, root, "gold", "total_emissions_by_country")


def run(spark: SparkSession, emissions_path: str, anomalies_path: str, root: str) -> dict[str, int]:
    """All stages, table by table; returns the row count of each of the seven tables."""
    write_table(ingest_emissions(spark, emissions_path), root, "silver", "emissions")
    write_table(ingest_anomalies(spark, anomalies_path), root, "silver", "temperature_anomalies")
    write_table(refine_emissions(read_table(spark, root, "silver", "emissions")), root, "gold",
                "emissions_transformed")
    write_table(refine_anomalies(read_table(spark, root, "silver", "temperature_anomalies")), root, "gold",
                "temperature_anomalies_transformed")
    publish_analysis(read_table(spark, root, "gold", "emissions_transformed"),
                     read_table(spark, root, "gold", "temperature_anomalies_transformed"), root)
    return {f"{layer}/{name}": read_table(spark, root, layer, name).count() for layer, name in LAYER_TABLES}


def emissions_trend(refined: DataFrame) -> DataFrame:
    """(Year int, Total_Emissions) chart points; non-integer years dropped."""
    return refined.where(F.trim("Year").rlike(r"^[+-]?[0-9]+$")).select(
        F.trim("Year").try_cast("int").alias("Year"), "Total_Emissions").orderBy("Year")


def anomaly_trend(refined: DataFrame) -> DataFrame:
    """Monthly chart points by year and month, no averaging."""
    return refined.select("Year", "Month", "Temperature_Anomaly").orderBy("Year", "Month")


def forecast_trend(df: DataFrame, keys: list[str], time: str, measure: str, horizon: int = 5) -> DataFrame:
    """Least-squares line per series, projected ``horizon`` steps past its last point."""
    fit = linear_fit(df, keys, time, measure, min_points=2, distinct_x=True)
    return project_line(fit, keys, horizon, time, f"predicted_{measure}")
