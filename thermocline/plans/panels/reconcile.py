"""Panel values in MtCO2, and their agreement with the long emission deliveries.

A panel file names its unit in the free-text preamble (line 1), for example
``Invented yearly totals, ktCO2, release 2021-02``: the unit is the first
comma-separated token that the unit table knows as a mass unit.  Header
names are resolved to country codes the same way raw labels are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators.joins import bounded_broadcast
from thermocline.plans.facts.jobs import country_rows, label_lookup, mtco2_factors
from thermocline.plans.panels.jobs import line_values, panel_headers
from thermocline.functions.text import is_whole_number, normalize_label
from thermocline.sources.tables import load_table


def preamble_units(panel_lines: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """One row per file whose preamble names a known mass unit: ``source_file, scale``."""
    tokens = panel_lines.where(F.col("line_no") == 1).select(
        F.col("file_path").alias("source_file"),
        F.posexplode(F.split("line", ",")).alias("pos", "token"),
    ).select("source_file", "pos", F.trim("token").alias("unit"))
    known = tokens.join(bounded_broadcast(mtco2_factors(unit_factors)), on="unit")
    first = known.groupBy("source_file").agg(F.min(F.struct("pos", "unit", "scale")).alias("u"))
    return first.select("source_file", F.col("u.unit").alias("unit"), F.col("u.scale").alias("scale"))


def header_codes(panel_lines: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``source_file, Country, code``: each measure column's sanitized name and resolved code."""
    headers = panel_headers(panel_lines)
    cols = headers.select("source_file", F.posexplode(F.arrays_zip("raw_names", "names")).alias("pos", "c")) \
        .where("pos >= 1").select("source_file", F.col("c.names").alias("Country"),
                                  normalize_label(F.col("c.raw_names")).alias("label_key"))
    return cols.join(bounded_broadcast(label_lookup(country_codes)), on="label_key", how="left").drop("label_key")


def panel_mtco2(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "panel_lines")
    per_line = line_values(lines).where(is_whole_number(F.col("Year")))
    long = per_line.select("source_file", "line_no", F.trim("Year").try_cast("int").alias("year"),
                           F.explode(F.arrays_zip("countries", "values")).alias("p")).select(
        "source_file", "line_no", "year", F.col("p.countries").alias("Country"), F.col("p.values").alias("value"))
    units = preamble_units(lines, load_table(spark, data_dir, "unit_factors"))
    codes = header_codes(lines, load_table(spark, data_dir, "country_codes"))
    joined = long.join(units, on="source_file", how="left").join(codes, on=["source_file", "Country"], how="left")
    return joined.select("source_file", "line_no", "year", "Country", "code", "unit",
                         (F.col("value") * F.col("scale")).alias("value_mtco2"))


def panel_emissions_mtco2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel value with a whole-number year, in MtCO2, with its country code."""
    return panel_mtco2(spark, data_dir)


def panel_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code and year: the panels' mean value and the facts' total, in MtCO2.

    Panel values are averaged over every file and line that reports the
    country-year (files are alternative releases, not parts of a sum); rows
    appear where both sides have a value.
    """
    v = F.col("value_mtco2")
    panel = panel_mtco2(spark, data_dir).where(F.col("code").isNotNull() & v.isNotNull() & ~F.isnan(v)) \
        .groupBy("code", "year").agg(F.avg("value_mtco2").alias("panel_mtco2"),
                                     F.countDistinct("source_file").alias("panel_files"))
    facts = country_rows(spark, data_dir).select("code", "year", F.col("total_mtco2").alias("facts_mtco2"))
    both = panel.join(facts, on=["code", "year"])
    return both.select("code", "year", "panel_mtco2", "panel_files", "facts_mtco2",
                       (F.col("panel_mtco2") - F.col("facts_mtco2")).alias("difference"),
                       F.when(F.col("facts_mtco2") != 0, F.col("panel_mtco2") / F.col("facts_mtco2")).alias("ratio"))
