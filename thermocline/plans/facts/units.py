"""What a provider means by a unit that the unit table lacks.

The values of its records are held against what other datasets report for the same
country, year and sector; the known unit that brings them closest is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.plans.facts.jobs import canonical_sector, consensus_emissions, deduplicated, mtco2_factors
from thermocline.sources.tables import load_table


def inferred_units(lost: DataFrame, factors: DataFrame) -> DataFrame:
    """``provider``, ``unit``, and the ``inferred_unit`` and ``scale`` that fit its records best.

    ``lost`` has a ``value`` and a ``reference`` in the base unit, null where nothing compares.
    """
    value, reference = F.col("value"), F.col("reference")
    comparable = ((value > 0) & (reference > 0)) | ((value < 0) & (reference < 0))
    # The unit table names a handful of units; each is one average of the same aggregation.
    known = factors.select("unit", "scale").distinct().orderBy("unit").collect()
    misfits = [F.struct(F.avg(F.when(comparable, F.abs(F.ln(value * k.scale / reference)))).alias("misfit"),
                        F.lit(k.unit).alias("unit"), F.lit(k.scale).alias("scale")) for k in known]
    none = F.lit(None).cast("struct<misfit:double,unit:string,scale:double>")
    fit = lost.groupBy("provider", "unit").agg(F.array_min(F.array(*misfits, none)).alias("fit"))
    fitted = F.col("fit.misfit").isNotNull()
    return fit.select("provider", "unit", F.when(fitted, F.col("fit.unit")).alias("inferred_unit"), F.when(fitted, F.col("fit.scale")).alias("scale"))


def recover_unknown_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emission records with an unknown unit, the unit they seem to be in, and their value in MtCO2."""
    codes, factors = load_table(spark, data_dir, "country_codes"), mtco2_factors(load_table(spark, data_dir, "unit_factors"))
    records = deduplicated(load_table(spark, data_dir, "emission_facts").drop("notes"), codes)
    lost = records.where("code is not null and year is not null and value is not null and not isnan(value)").join(
        factors, "unit", "left_anti").withColumn("sector", canonical_sector(F.col("sector_key")))
    consensus = consensus_emissions(spark, data_dir).select("code", "year", "sector", F.col("consensus_mtco2").alias("reference"))
    compared = lost.select("record_id", "provider", "unit", "value", "code", "year", "sector").join(consensus, ["code", "year", "sector"], "left")
    units = inferred_units(compared, factors).toDF("of_provider", "of_unit", "inferred_unit", "scale")
    same = F.col("provider").eqNullSafe(F.col("of_provider")) & F.col("unit").eqNullSafe(F.col("of_unit"))
    return lost.join(units, same).select("record_id", "provider", "unit", "inferred_unit", (F.col("value") * F.col("scale")).alias("value_mtco2"))
