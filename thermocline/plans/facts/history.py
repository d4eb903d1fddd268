"""Emission records over time: every version with its period, and totals kept current.

Deliveries revise earlier ones and may arrive out of order.  The history tells
which record of a key was current when.  The gold totals follow the monthly
deliveries, and each delivery refreshes only the countries and years it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.plans.facts.jobs import (
    KEY, keyed_facts, loaded_in, log_delivery_state, merged_deliveries, replace_years, resolve, rollup, star_rows,
)
from thermocline.session import job_root
from thermocline.sources.layers import read_if_exists, read_table, table_path, write_table
from thermocline.sources.tables import load_table

TOTALS = "code string, year int, total_mtco2 double, facts bigint, refreshed_month date"


def record_periods(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Every record that was current at some time, with ``valid_from`` and ``valid_to`` (null while it is).

    At any time the current record of a key is the best one loaded so far: by revision,
    then latest load, then largest id.  A lower revision that arrives after a higher one
    is never current.  Whole repeated rows count once.
    """
    needed = facts.select("record_id", "dataset_id", "country_label", "year", "sector", "value", "unit", "revision", "loaded_at").distinct()
    rank = F.struct("revision", "loaded_at", "record_id")
    by_load = Window.partitionBy(*KEY).orderBy("loaded_at")  # a key has as many rows as it has revisions
    so_far = by_load.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = keyed_facts(needed, codes).withColumn("best", F.max(rank).over(so_far)).where(F.col("best") == rank)
    return current.select("record_id", "dataset_id", "country", "year", F.col("sector_key").alias("sector"), "value", "unit", "revision",
                          F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to"))


def emission_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each emission record with the period in which it was current."""
    root = job_root(spark, "emission_record_history")
    write_table(record_periods(load_table(spark, data_dir, "emission_facts"), load_table(spark, data_dir, "country_codes")), root, "gold", "emission_record_history")
    return read_table(spark, root, "gold", "emission_record_history")


# ---------------------------------------------------------------- totals

def touched_pairs(records: DataFrame, month: str, codes: DataFrame) -> DataFrame:
    """Countries and years in which a row of the month's delivery is the kept record of a key."""
    kept = resolve(records.where(loaded_in(month)).select("country_label", "year"), "country_label", codes)
    return kept.where("code is not null and year is not null").select("code", "year").distinct()


def refreshed_totals(records: DataFrame, stored: DataFrame, touched: DataFrame, month: str, codes: DataFrame, units: DataFrame) -> DataFrame:
    """The gold rows of all years that a delivery touches, after its merge.

    Touched pairs are totalled anew, or vanish without facts; the others of these years
    stay as stored.  ``records`` hold one row per emission key already.
    """
    years = touched.select("year").distinct()
    kept = resolve(records.select("dataset_id", "country_label", "year", "sector_key", "value", "unit"), "country_label", codes)
    star = star_rows(kept.join(touched, ["code", "year"], "left_semi"), units)
    totals = rollup(star, codes).where("level = 'country'").select(
        F.col("name").alias("code"), "year", "total_mtco2", "facts", F.lit(f"{month}-01").cast("date").alias("refreshed_month"))
    others = stored.join(years, "year", "left_semi").join(touched, ["code", "year"], "left_anti")
    return totals.unionByName(others.select(totals.columns))


def refresh_totals_by_delivery(spark: SparkSession, facts: DataFrame, codes: DataFrame, units: DataFrame, root: str, table: str = "country_totals") -> DataFrame:
    """Merge each monthly delivery once and bring the gold table up to date before the next.

    The table is partitioned by year.  A delivery's new rows are written to a staging
    folder and logged before they replace the partitions of its years, so a run that
    stopped anywhere goes on where it was and repeating a delivery changes nothing.  A year
    that loses its last fact keeps a row without a code, which readers leave out.
    """
    log_path, data_path = table_path(root, "gold", f"{table}_log"), table_path(root, "gold", table)
    log = read_if_exists(spark, log_path)
    states = set() if log is None else {tuple(r) for r in log.select("delivery", "rows", "latest", "state").distinct().collect()}
    for delivery in merged_deliveries(spark, facts, codes, root):
        if (*delivery, "merged") in states:
            continue
        staging = f"{root.rstrip('/')}/gold/_staging_{table}/{'-'.join(map(str, delivery))}"
        if (*delivery, "staged") not in states:
            records, stored = read_table(spark, root, "silver", "emission_records"), read_if_exists(spark, data_path)
            stored = spark.createDataFrame([], TOTALS) if stored is None else stored
            touched = touched_pairs(records, delivery[0], codes)
            refreshed_totals(records, stored, touched, delivery[0], codes, units).write.mode("overwrite").parquet(staging)
            emptied = stored.select("year").distinct().join(touched, "year", "left_semi").join(spark.read.parquet(staging), "year", "left_anti")
            nothing = [F.lit(None).cast(x.dataType).alias(x.name) for x in stored.schema if x.name != "year"]
            emptied.select("year", *nothing).write.mode("append").parquet(staging)
            log_delivery_state(spark, log_path, delivery, "staged")
        replace_years(spark.read.parquet(staging), data_path)
        log_delivery_state(spark, log_path, delivery, "merged")
    return spark.read.parquet(data_path).where("code is not null").select("code", F.col("year").cast("int").alias("year"), "total_mtco2", "facts", "refreshed_month")


def incremental_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly country totals after all monthly deliveries, each row with the month that last touched it."""
    facts, codes, units = (load_table(spark, data_dir, x) for x in ("emission_facts", "country_codes", "unit_factors"))
    return refresh_totals_by_delivery(spark, facts, codes, units, job_root(spark, "incremental_gold_totals"))
