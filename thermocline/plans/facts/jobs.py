"""Long emission deliveries: resolution, deduplication, units and the star schema.

``emission_facts`` holds records from several providers, re-delivered and
revised.  Country labels are resolved against the country list, the latest
revision of every emission key is kept, values are converted to MtCO2, and a
fact table with country and year dimensions feeds the rollups and rankings.

The country list and the unit table are reference tables joined through a
size-checked broadcast.  "Latest per key" is a ``max`` over a struct of the
ordering columns and the row, which aggregates map-side, so a country that
holds a large share of all rows does not concentrate its rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions.timeutil import utc_day
from thermocline.functions.text import normalize_label
from thermocline.operators.analytics import rank_value, top_k_per_group
from thermocline.operators.joins import bounded_broadcast
from thermocline.operators.quality import null_counts
from thermocline.operators.timeseries import change_from_previous, linear_fit, project_line, running_total
from thermocline.session import job_root, scratch_path
from thermocline.sources.layers import (
    multiset_difference_counts,
    read_if_exists,
    read_table,
    table_path,
    write_table,
)
from thermocline.sources.tables import load_table

FACT_COLUMNS = ["record_id", "dataset_id", "provider", "country_label", "year", "sector", "gas",
                "value", "unit", "revision", "loaded_at", "notes"]
KEY = ["dataset_id", "country", "year", "sector_key"]

# Canonical sector names.
SECTORS = ["Power", "Industry", "Transport", "Buildings", "Agriculture", "Land use", "Other"]
BASE_UNIT = "MtCO2"


# ---------------------------------------------------------------- labels

def label_lookup(country_codes: DataFrame) -> DataFrame:
    """Normalized name or code -> code (a name match wins over a code match)."""
    names = country_codes.select(normalize_label(F.col("name")).alias("label_key"), "code", F.lit(0).alias("pref"))
    codes = country_codes.select(normalize_label(F.col("code")).alias("label_key"), "code", F.lit(1).alias("pref"))
    both = names.unionByName(codes)
    best = both.groupBy("label_key").agg(F.min(F.struct("pref", "code")).alias("b"))
    return best.select("label_key", F.col("b.code").alias("code"))


def resolve(df: DataFrame, label_col: str, country_codes: DataFrame) -> DataFrame:
    """Add ``label_key`` (normalized label) and ``code`` (null when unresolved)."""
    keyed = df.withColumn("label_key", normalize_label(F.col(label_col)))
    return keyed.join(bounded_broadcast(label_lookup(country_codes)), on="label_key", how="left")


def resolve_country_labels_from(facts: DataFrame, disasters: DataFrame, codes: DataFrame) -> DataFrame:
    labels = facts.select("country_label").unionByName(disasters.select("country_label"))
    counted = labels.groupBy("country_label").agg(F.count(F.lit(1)).alias("rows"))
    return resolve(counted, "country_label", codes).select("country_label", "code", "rows")


def keyed_facts(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Facts with the emission key: country (code or normalized label) and sector key."""
    resolved = resolve(facts, "country_label", codes)
    return resolved.withColumns({
        "country": F.coalesce(F.col("code"), F.col("label_key")),
        "sector_key": F.lower(F.trim(F.col("sector"))),
    })


def latest_per_key(keyed: DataFrame, *within: str) -> DataFrame:
    """Per emission key (and the columns ``within``) the row with the highest revision, then latest
    loaded_at, then largest record_id.  Exact copies tie completely, so they collapse too."""
    order = [F.col("revision"), F.col("loaded_at"), F.col("record_id")]
    keys = [*KEY, *within]
    carried = [c for c in keyed.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      F.struct(*carried).alias("__row"))
    best = keyed.groupBy(*keys).agg(F.max(packed).alias("__b"))
    return best.select(*keys, *[F.col("__b.__row").getField(c).alias(c) for c in carried])


def deduplicated(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Latest revision of every emission key, with the key columns attached."""
    return latest_per_key(keyed_facts(facts, codes))


def latest_values(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Code, value and unit of every emission key's latest revision.

    Reads and shuffles only what that takes; free text stays in the table.
    """
    needed = facts.select("dataset_id", "country_label", "year", "sector", "revision", "loaded_at", "record_id", "value", "unit")
    return latest_per_key(keyed_facts(needed, codes).select(*KEY, "code", "value", "unit", "revision", "loaded_at", "record_id"))


def mtco2_factors(unit_factors: DataFrame) -> DataFrame:
    return unit_factors.where(F.col("base_unit") == BASE_UNIT).select("unit", "scale", "offset")


def with_mtco2(df: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Add ``value_mtco2 = value * scale + offset``; unknown units give null."""
    joined = df.join(bounded_broadcast(mtco2_factors(unit_factors)), on="unit", how="left")
    return joined.withColumn("value_mtco2", F.col("value") * F.col("scale") + F.col("offset")).drop("scale", "offset")


def canonical_sector(sector_key) -> F.Column:
    expr = None
    for name in SECTORS:
        cond = sector_key == name.lower()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def star_facts(facts: DataFrame, codes: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Fact rows: resolved code, year present, a usable MtCO2 value, canonical sector."""
    return star_rows(latest_values(facts, codes), unit_factors)


def star_rows(latest: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """:func:`star_facts` of keyed facts that hold one row per emission key already."""
    dedup = with_mtco2(latest, unit_factors)
    v = F.col("value_mtco2")
    usable = dedup.where(F.col("code").isNotNull() & F.col("year").isNotNull() & v.isNotNull() & ~F.isnan(v))
    return usable.select("code", "year", canonical_sector(F.col("sector_key")).alias("sector"), "dataset_id",
                         "value_mtco2").where(F.col("sector").isNotNull())


def country_dimension(codes: DataFrame) -> DataFrame:
    """One row per code: the country's rather than an aggregate's, then the one with the smallest id."""
    columns = ["name", "continent", "sub_region", "is_aggregate"]
    best = codes.groupBy("code").agg(F.min_by(F.struct(*columns), F.struct("is_aggregate", "country_id")).alias("row"))
    return best.select("code", "row.*")


def rollup(star: DataFrame, codes: DataFrame) -> DataFrame:
    """Totals and fact counts per year at country, continent and world level."""
    dims = country_dimension(codes).select("code", "continent", "is_aggregate")
    facts = star.join(bounded_broadcast(dims), on="code").where(~F.col("is_aggregate"))
    grouped = facts.rollup("year", "continent", "code").agg(
        F.sum("value_mtco2").alias("total_mtco2"),
        F.count(F.lit(1)).alias("facts"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: year=4, continent=2, code=1.
    level = (F.when(F.col("gid") == 0, F.lit("country"))
             .when(F.col("gid") == 1, F.lit("continent"))
             .when(F.col("gid") == 3, F.lit("world")))
    name = (F.when(F.col("gid") == 0, F.col("code"))
            .when(F.col("gid") == 1, F.col("continent"))
            .otherwise(F.lit("World")))
    return grouped.where(F.col("gid") != 7).select(
        "year", level.alias("level"), name.alias("name"), "total_mtco2", "facts")


# ---------------------------------------------------------------- inputs

def _inputs(spark: SparkSession, data_dir: str):
    return (load_table(spark, data_dir, "emission_facts"),
            load_table(spark, data_dir, "country_codes"),
            load_table(spark, data_dir, "unit_factors"))


def regional_rollup_from(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, codes, units = _inputs(spark, data_dir)
    return rollup(star_facts(facts, codes, units), codes)


def country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_rollup_from(spark, data_dir).where(F.col("level") == "country").select(
        F.col("name").alias("code"), "year", "total_mtco2")


# ---------------------------------------------------------------- reports

def resolve_country_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw country label with its code (or null) and row count."""
    facts, codes, _ = _inputs(spark, data_dir)
    return resolve_country_labels_from(facts, load_table(spark, data_dir, "disaster_events"), codes)


def dedup_emission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision per emission key, all source columns unchanged."""
    facts, codes, _ = _inputs(spark, data_dir)
    return deduplicated(facts, codes).select(*FACT_COLUMNS)


def standardize_emission_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered value in MtCO2 (unknown units give null)."""
    facts, _, units = _inputs(spark, data_dir)
    return with_mtco2(facts.select("record_id", "unit", "value"), units).select("record_id", "unit", "value_mtco2")


def emissions_by_sector_from(facts, codes, units) -> DataFrame:
    dedup = with_mtco2(latest_values(facts, codes), units)
    v = F.col("value_mtco2")
    rows = dedup.where(F.col("year").isNotNull() & v.isNotNull() & ~F.isnan(v)).withColumn(
        "sector_name", canonical_sector(F.col("sector_key"))).where(F.col("sector_name").isNotNull())
    return rows.groupBy(F.col("sector_name").alias("sector"), "year").agg(
        F.sum("value_mtco2").alias("total_mtco2"), F.count(F.lit(1)).alias("records"))


def emissions_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total MtCO2 per sector and year after deduplication."""
    return emissions_by_sector_from(*_inputs(spark, data_dir))


def consensus_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, year and sector the median over all datasets, with their range and count."""
    value = F.col("value_mtco2")
    return star_facts(*_inputs(spark, data_dir)).groupBy("code", "year", "sector").agg(
        F.median(value).alias("consensus_mtco2"), F.min(value).alias("lowest_mtco2"), F.max(value).alias("highest_mtco2"),
        F.count(value).alias("datasets"))


def sector_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of the year's total (null when the total is 0)."""
    by_sector = emissions_by_sector(spark, data_dir)
    year_total = by_sector.groupBy("year").agg(F.sum("total_mtco2").alias("__year_total"))
    joined = by_sector.join(year_total, on="year")
    share = F.when(F.col("__year_total") != 0, F.col("total_mtco2") / F.col("__year_total"))
    return joined.select("sector", "year", "total_mtco2", share.alias("share"))


def star_schema_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and its country and year dimensions; return the facts."""
    facts, codes, units = _inputs(spark, data_dir)
    root = job_root(spark, "star_schema_facts")
    write_table(star_facts(facts, codes, units), root, "gold", "emission_fact")
    stored = read_table(spark, root, "gold", "emission_fact")
    write_table(country_dimension(codes).join(stored.select("code").distinct(), on="code", how="left_semi"), root, "gold", "country_dim")
    write_table(stored.select("year").distinct(), root, "gold", "year_dim")
    return stored.select("code", "year", "sector", "dataset_id", "value_mtco2")


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and fact counts by country, continent and world per year."""
    return regional_rollup_from(spark, data_dir)


def country_rank_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by total within every year (no shared ranks)."""
    rows = country_rows(spark, data_dir)
    w = Window.partitionBy("year").orderBy(rank_value("total_mtco2").desc(), F.col("code").asc())
    return rows.select("year", "code", "total_mtco2", F.row_number().over(w).cast("int").alias("rank"))


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each country's yearly totals."""
    rows = country_rows(spark, data_dir)
    return running_total(rows, ["code"], "year", "total_mtco2", "cumulative_mtco2").select(
        "code", "year", "total_mtco2", "cumulative_mtco2")


def emission_share_of_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of the year's world total."""
    roll = regional_rollup_from(spark, data_dir)
    countries = roll.where(F.col("level") == "country").select(F.col("name").alias("code"), "year", "total_mtco2")
    world = roll.where(F.col("level") == "world").select("year", F.col("total_mtco2").alias("__world"))
    share = F.when(F.col("__world") != 0, F.col("total_mtco2") / F.col("__world"))
    return countries.join(world, on="year", how="left").select("code", "year", "total_mtco2", share.alias("share"))


def year_over_year_emission_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's total and its change from the previous calendar year."""
    rows = country_rows(spark, data_dir)
    joined = change_from_previous(rows, ["code"], "year", "total_mtco2", 1, "previous_total")
    change = F.col("total_mtco2") - F.col("previous_total")
    pct = F.when(F.col("previous_total") != 0, change / F.abs(F.col("previous_total")))
    return joined.select("code", "year", "total_mtco2", "previous_total", change.alias("change"), pct.alias("pct_change"))


def top_emitters_per_continent(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest all-year emitters of each continent."""
    _, codes, _ = _inputs(spark, data_dir)
    totals = country_rows(spark, data_dir).groupBy("code").agg(F.sum("total_mtco2").alias("total_mtco2"))
    countries = country_dimension(codes).where(~F.col("is_aggregate")).select("code", "continent")
    with_continent = totals.join(bounded_broadcast(countries), on="code")
    ranked = top_k_per_group(with_continent, ["continent"], [rank_value("total_mtco2").desc(), F.col("code").asc()], k)
    return ranked.select("continent", "rank", "code", "total_mtco2")


def forecast_emission_trend(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Least-squares line per country through yearly totals, projected ``horizon`` years."""
    rows = country_rows(spark, data_dir)
    fit = linear_fit(rows, ["code"], "year", "total_mtco2", min_points=2, distinct_x=True)
    return project_line(fit, ["code"], horizon, "year", "predicted_mtco2").select(
        "code", "year", "predicted_mtco2", "slope", "intercept")


def orphan_country_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized labels that match no country, per table, with counts and spellings."""
    facts, codes, _ = _inputs(spark, data_dir)
    disasters = load_table(spark, data_dir, "disaster_events")
    labels = facts.select(F.lit("emission_facts").alias("table_name"), "country_label").unionByName(
        disasters.select(F.lit("disaster_events").alias("table_name"), "country_label"))
    per_label = labels.groupBy("table_name", "country_label").agg(F.count(F.lit(1)).alias("n"))
    resolved = resolve(per_label, "country_label", codes).where(F.col("code").isNull())
    return resolved.groupBy("table_name", F.col("label_key").alias("label")).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("raw_variants"))


def provider_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, counts of defects in its delivered records."""
    facts, codes, units = _inputs(spark, data_dir)
    keyed = keyed_facts(facts, codes)
    known_units = mtco2_factors(units).select("unit", F.lit(True).alias("__known"))
    rows = keyed.join(bounded_broadcast(known_units), on="unit", how="left")
    v = F.col("value")
    per_provider = rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.countDistinct("record_id")).alias("repeated_rows"),
        F.count_if(F.col("code").isNull()).alias("unresolved_labels"),
        F.count_if(F.col("__known").isNull()).alias("unknown_units"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(F.isnan(v)).alias("nan_values"),
        F.count_if(F.col("year").isNull()).alias("null_years"),
    )
    corrected = keyed.groupBy("provider", *KEY).agg(F.countDistinct("revision").alias("revs")) \
        .where("revs > 1").groupBy("provider").agg(F.count(F.lit(1)).alias("corrected_keys"))
    out = per_provider.join(corrected, on="provider", how="left")
    cols = ["rows", "repeated_rows", "unresolved_labels", "unknown_units", "null_values", "nan_values",
            "null_years", "corrected_keys"]
    return out.select("provider", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each corrected key: revisions, first and latest value, and the change."""
    facts, codes, _ = _inputs(spark, data_dir)
    keyed = keyed_facts(facts, codes)
    first = F.min(F.struct("revision", "loaded_at", "record_id", "value"))
    last = F.max(F.struct("revision", "loaded_at", "record_id", "value"))
    per_key = keyed.groupBy(*KEY).agg(
        F.countDistinct("revision").alias("revisions"), first.alias("f"), last.alias("l"))
    changed = per_key.where(F.col("revisions") > 1)
    return changed.select(
        "dataset_id", "country", "year", F.col("sector_key").alias("sector"), "revisions",
        F.col("f.value").alias("first_value"), F.col("l.value").alias("latest_value"),
        (F.col("l.value") - F.col("f.value")).alias("delta"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per column of the emission feed (NaN is a value)."""
    return null_counts(load_table(spark, data_dir, "emission_facts"))


def verify_written_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emission feed to a new table, read it back, compare as multisets."""
    facts = load_table(spark, data_dir, "emission_facts")
    path = scratch_path(spark, "verify_emission_facts")
    facts.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path).select(*facts.columns)
    return multiset_difference_counts(facts, back)


def wide_emission_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold wide panel: one row per year, one column per country code (MtCO2)."""
    _, codes, _ = _inputs(spark, data_dir)
    rows = country_rows(spark, data_dir)
    # Column names come from the country list (a fixed reference table).
    names = [r["code"] for r in codes.where(~F.col("is_aggregate")).select("code").orderBy("code").collect()]
    wide = rows.groupBy("year").pivot("code", names).agg(F.first("total_mtco2"))
    root = job_root(spark, "wide_emission_panel")
    write_table(wide, root, "gold", "emissions_wide")
    return read_table(spark, root, "gold", "emissions_wide")


# ---------------------------------------------------------------- upsert

def merge_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert: per key, the better of the stored row and the delivery's rows."""
    return latest_per_key(stored.unionByName(delivery))


def merged_deliveries(spark: SparkSession, facts: DataFrame, codes: DataFrame, root: str,
                      table: str = "emission_records") -> Iterator[tuple[str, int, int]]:
    """Merge the deliveries of each loaded_at month, in month order, into a silver table.

    Yields each delivery (month, row count and latest ``loaded_at``) once the table
    holds it, and merges the next one only then.

    The table is partitioned by emission year.  For each month the merge log
    records two states.  ``staged``: the delivery's best row per key has been
    merged with the stored rows of the years it touches and written to a
    staging folder.  ``merged``: those year partitions of the table have been
    replaced from the staging folder (dynamic overwrite).  A resumed run skips
    merged months and finishes staged ones from their staging folder, so a stop
    at any point never loses or doubles a row.  The log also holds each month's
    row count and latest ``loaded_at``: a month that has grown since is merged
    again, which leaves rows that are already there as they are.
    """
    log_path = table_path(root, "silver", f"{table}_merge_log")
    data_path = table_path(root, "silver", table)
    month_of = F.date_format(utc_day(F.col("loaded_at")), "yyyy-MM").alias("delivery")
    delivered = facts.groupBy(month_of).agg(
        F.count(F.lit(1)).alias("rows"), F.unix_micros(F.max("loaded_at")).alias("latest"))
    log = read_if_exists(spark, log_path)
    states = set() if log is None else {
        tuple(r) for r in log.select("delivery", "rows", "latest", "state").distinct().collect()}
    columns = KEY + [c for c in FACT_COLUMNS if c not in ("dataset_id", "year")]
    deliveries = [tuple(r) for r in delivered.orderBy("delivery").collect()]
    new = [d[0] for d in deliveries if not {(*d, "staged"), (*d, "merged")} & states]
    if new:
        # One pass over the facts for all new deliveries, not one for each.
        split = f"{root.rstrip('/')}/silver/_staging_{table}/deliveries-{uuid4().hex}"
        keyed = keyed_facts(facts.withColumn("delivery", month_of), codes).where(F.col("delivery").isin(new)).select("delivery", *columns)
        latest_per_key(keyed, "delivery").hint("rebalance", "delivery").write.partitionBy("delivery").parquet(split)
    for month, rows, latest in deliveries:
        known = (month, rows, latest)
        if (*known, "merged") in states:
            yield known
            continue
        staging = f"{root.rstrip('/')}/silver/_staging_{table}/{month}-{rows}-{latest}"
        if (*known, "staged") not in states:
            delivery = spark.read.parquet(f"{split}/delivery={month}").select(*columns)
            years = [r["year"] for r in delivery.select("year").distinct().collect()]
            stored = _stored_years(spark, data_path, years, delivery.schema)
            merge_delivery(stored.select(*columns), delivery).write.mode("overwrite").parquet(staging)
            log_delivery_state(spark, log_path, known, "staged")
        replace_years(spark.read.parquet(staging), data_path)
        log_delivery_state(spark, log_path, known, "merged")
        yield known


def upsert_monthly_deliveries(spark: SparkSession, facts: DataFrame, codes: DataFrame, root: str,
                              table: str = "emission_records") -> DataFrame:
    """The silver table after all deliveries; see :func:`merged_deliveries`."""
    for _ in merged_deliveries(spark, facts, codes, root, table):
        pass
    return spark.read.parquet(table_path(root, "silver", table))


def replace_years(rows: DataFrame, path: str) -> None:
    """Replace the partitions of a table that ``rows`` has years of.

    Rebalancing gives each year few files, and a large year several tasks.
    """
    rows.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def loaded_in(month: str) -> F.Column:
    """Rows loaded in a UTC month ``yyyy-MM``, as a range that the scan can skip files by."""
    year, number = map(int, month.split("-"))
    following = f"{year + number // 12:04}-{number % 12 + 1:02}"
    first, end = (F.lit(f"{x}-01T00:00:00Z").cast("timestamp") for x in (month, following))
    return (F.col("loaded_at") >= first) & (F.col("loaded_at") < end)


def log_delivery_state(spark: SparkSession, log_path: str, delivery: tuple[str, int, int], state: str) -> None:
    """``delivery``: month, row count and latest ``loaded_at`` in microseconds."""
    spark.createDataFrame([(*delivery, state)], "delivery string, rows bigint, latest bigint, state string").write.mode("append").parquet(log_path)


def _stored_years(spark: SparkSession, data_path: str, years: list, schema) -> DataFrame:
    stored = read_if_exists(spark, data_path)
    if stored is None:
        return spark.createDataFrame([], schema)
    present = [y for y in years if y is not None]
    cond = F.col("year").isin(present) if present else F.lit(False)
    if any(y is None for y in years):
        cond = cond | F.col("year").isNull()
    return stored.where(cond)


def upsert_emission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly deliveries into a fresh silver table; return the final table."""
    facts, codes, _ = _inputs(spark, data_dir)
    root = scratch_path(spark, "upsert")
    final = upsert_monthly_deliveries(spark, facts, codes, root)
    return final.select(*FACT_COLUMNS)
