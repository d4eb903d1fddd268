"""Wide yearly emission panels.

A landed panel file has a free-text preamble on line 1, a CSV header on
line 2 whose first cell is blank and whose other cells name countries, and
one line per year.  Files differ in width and columns, so the canonical
parsed form is long: one value per (file, line, country).  The wide silver
and gold tables that dashboards read are pivots of it.

Work is spread by line: headers are parsed once per file (one row each) and
joined to the lines, which adaptive execution broadcasts while the header
table is small and splits by skew otherwise.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions.text import (
    without_cr,
    csv_cells,
    is_decimal,
    is_whole_number,
    parse_decimal,
    sanitize_name,
)
from thermocline.operators.analytics import rank_value, top_k
from thermocline.operators.clean import drop_all_zero_rows, fill_nulls, measure_array, sanitized_names
from thermocline.operators.joins import spread
from thermocline.operators.reshape import row_total
from thermocline.session import job_root
from thermocline.sources.layers import read_table, write_table
from thermocline.sources.tables import load_table

KEY_COLUMNS = ["source_file", "line_no", "Year"]
TOTAL_COLUMN = "Total_Emissions"
COUNTRIES_KEY = "countries"  # metadata of a wide table's source_file: exact country names by column
HEADER_LINE = 2


# ---------------------------------------------------------------- headers

def _final_names(bases: Column) -> Column:
    """Scan header names left to right; a name equal (ignoring case) to an
    earlier final name gets the smallest suffix ``_2``, ``_3``, ... that is new.

    Runs as a fold inside the JVM on one header row; cost is quadratic in the
    header width only.
    """
    def pick(acc: Column, base: Column) -> Column:
        taken = F.transform(acc, lambda n: F.lower(n))
        free = F.filter(
            F.sequence(F.lit(2), F.size(acc) + 2),
            lambda k: ~F.array_contains(taken, F.lower(F.concat(base, F.lit("_"), k.cast("string")))),
        )
        suffixed = F.concat(base, F.lit("_"), F.get(free, 0).cast("string"))
        return F.when(F.array_contains(taken, F.lower(base)), suffixed).otherwise(base)

    return F.aggregate(bases, F.array().cast("array<string>"),
                       lambda acc, base: F.concat(acc, F.array(pick(acc, base))))


def panel_headers(panel_lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file, raw_names, names``.

    Position 0 is named ``Year``; a blank cell becomes ``_c<position>``; other
    cells keep letters, digits and underscores and turn every other character
    into ``_`` (case and accents kept), then collisions get suffixes.
    """
    header = panel_lines.where(F.col("line_no") == HEADER_LINE).select(
        F.col("file_path").alias("source_file"), csv_cells(F.col("line")).alias("raw_names"))
    bases = F.transform(
        F.col("raw_names"),
        lambda raw, i: F.when(i == 0, F.lit("Year"))
        .when(F.trim(raw) == "", F.concat(F.lit("_c"), i.cast("string")))
        .otherwise(sanitize_name(raw)),
    )
    return header.select("source_file", "raw_names", bases.alias("bases")).withColumn(
        "names", _final_names(F.col("bases")))


def sanitize_panel_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header cell of every panel file, before and after sanitizing."""
    headers = panel_headers(load_table(spark, data_dir, "panel_lines"))
    return headers.select(
        "source_file",
        F.posexplode(F.arrays_zip("raw_names", "names")).alias("position", "cell"),
    ).select(
        "source_file",
        F.col("position").cast("int").alias("position"),
        F.col("cell.raw_names").alias("raw_name"),
        F.col("cell.names").alias("name"),
    )


# ---------------------------------------------------------------- records

def panel_records(panel_lines: DataFrame) -> DataFrame:
    """Record lines after the header, empty lines dropped: cells split, Year first."""
    return panel_lines.where(
        (F.col("line_no") > HEADER_LINE) & (F.trim(without_cr(F.col("line"))) != "")
    ).select(
        F.col("file_path").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        csv_cells(F.col("line")).alias("cells"),
    ).withColumn("Year", F.get(F.col("cells"), 0))


def line_values(panel_lines: DataFrame) -> DataFrame:
    """Per record line with a non-empty first cell: its file's measure names and
    the parsed values aligned with them (``countries``, ``values`` arrays).

    Values are decimal numbers (``NaN`` gives NaN), anything else null; absent
    trailing cells are null.  Everything downstream of this is a projection of
    it, except the per-country totals.
    """
    records = panel_records(spread(panel_lines)).where(F.col("Year") != "")
    headers = panel_headers(panel_lines).select("source_file", "names")
    joined = records.join(headers, on="source_file")
    countries = F.slice(F.col("names"), 2, F.size("names") - 1)
    values = F.transform(countries, lambda _, i: parse_decimal(F.try_element_at(F.col("cells"), i + 2)))
    return joined.select("source_file", "line_no", "Year", countries.alias("countries"), values.alias("values"))


def emission_values(panel_lines: DataFrame) -> DataFrame:
    """Long silver form: ``source_file, line_no, Year, Country, Value``.

    One row per record line with a non-empty first cell and per measure
    column of its file.  Units are the file's own.
    """
    pairs = line_values(panel_lines).select(
        "source_file", "line_no", "Year", F.explode(F.arrays_zip("countries", "values")).alias("p"))
    return pairs.select("source_file", "line_no", "Year", F.col("p.countries").alias("Country"),
                        F.col("p.values").alias("Value"))


def country_columns(panel_lines: DataFrame) -> list[str]:
    """Distinct measure names over all headers, sorted.

    Brings only the distinct names to the driver (bounded by the naming
    vocabulary, not by the number of files or lines).
    """
    headers = panel_headers(panel_lines)
    names = headers.select(F.explode(F.slice("names", 2, F.size("names"))).alias("name")).distinct()
    return sorted(r["name"] for r in names.collect())


def name_array(names: list[str]) -> Column:
    """A constant array of names."""
    return F.from_json(F.lit(json.dumps(names)), "array<string>")


def wide_emissions(lines: DataFrame, countries: list[str], headers: DataFrame | None = None) -> DataFrame:
    """One row per record line and one column per country (null where a file lacks it).

    Each file's measure names are aligned with the global column list once
    per file (a one-row-per-file table); each line then gathers its values
    through that alignment.  A projection of :func:`line_values`: no shuffle.

    Parquet columns can't differ by case alone, so a column may get a suffix;
    the table's metadata keeps the exact country names.  ``Total_Emissions`` stays free
    for the line total.
    """
    per_file = (headers.select("source_file", F.slice("names", 2, F.size("names") - 1).alias("countries"))
                if headers is not None else lines.select("source_file", "countries").dropDuplicates(["source_file"]))
    aligned = per_file.select("source_file", F.transform(name_array(countries), lambda c: F.array_position("countries", c))
                              .alias("slots"))
    gathered = lines.join(aligned, on="source_file").select(
        *KEY_COLUMNS,
        F.transform("slots", lambda p: F.when(p > 0, F.try_element_at("values", p.cast("int")))).alias("row"))
    reserved = [*KEY_COLUMNS, TOTAL_COLUMN]
    columns = sanitized_names(reserved + countries)[len(reserved):]
    wide = gathered.selectExpr(*KEY_COLUMNS, *[f"row[{i}] AS `{column}`" for i, column in enumerate(columns)])
    return wide.withMetadata("source_file", {COUNTRIES_KEY: dict(zip(columns, countries, strict=True))})


def long_emissions(wide: DataFrame, headers: DataFrame) -> DataFrame:
    """The values of a wide table as :func:`emission_values` gives them: a file's own countries only."""
    measures = measure_columns(wide)
    if not measures:
        return wide.select(*KEY_COLUMNS, F.lit("").alias("Country"), F.lit(0.0).alias("Value")).where(F.lit(False))
    own = headers.select("source_file", F.slice("names", 2, F.size("names") - 1).alias("countries"))
    slots = own.select("source_file", F.transform("countries", lambda c: F.struct(
        c.alias("Country"), F.array_position(name_array(list(measures.values())), c).cast("int").alias("slot"))).alias("slots"))
    # Wide tables are mostly gaps and tiny as files, so their size on disk must not choose a broadcast: a merge join can spill.
    lines = wide.select(*KEY_COLUMNS, measure_array(measures).alias("row")).hint("merge").join(slots, on="source_file")
    cells = F.transform("slots", lambda s: F.struct(s["Country"], F.element_at("row", s["slot"]).alias("Value")))
    return lines.select(*KEY_COLUMNS, F.inline(cells).alias("Country", "Value"))


# ---------------------------------------------------------------- refine

def measure_columns(wide: DataFrame) -> dict[str, str]:
    """The country columns of a wide table, each with the exact name of its country."""
    schema = wide.schema
    names = schema["source_file"].metadata.get(COUNTRIES_KEY, {})
    return {c: names.get(c, c) for c in schema.names if c not in KEY_COLUMNS and c != TOTAL_COLUMN}


def refine_wide(silver: DataFrame) -> DataFrame:
    """Zero-fill nulls and NaN, drop lines with no non-zero value, add the line total.

    Narrow: one pass over the silver rows, no shuffle.  Without any country
    column there is nothing to keep, and the result is empty.
    """
    measures = measure_columns(silver)
    if not measures:
        return silver.where(F.lit(False)).withColumn(TOTAL_COLUMN, F.lit(0.0))
    filled = fill_nulls(silver, 0.0, measures)
    return row_total(drop_all_zero_rows(filled, measures), measures, TOTAL_COLUMN)


def refined_totals(lines: DataFrame) -> DataFrame:
    """Per record line: the total of its zero-filled values, kept when any is non-zero.

    Works on :func:`line_values` rows, one line at a time (no shuffle).
    """
    filled = F.transform("values", lambda v: F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)))
    staged = lines.select("source_file", "line_no", "Year", filled.alias("filled"))
    return staged.where(F.exists("filled", lambda v: v != 0)).select(
        "source_file", "line_no", "Year",
        F.aggregate("filled", F.lit(0.0), lambda acc, v: acc + v).alias("Total_Emissions"))


# ---------------------------------------------------------------- stages

def run_ingest(spark: SparkSession, panel_lines: DataFrame, root: str) -> DataFrame:
    """Write ``silver/emissions`` (wide, one row per record line); return its values in long form."""
    headers = panel_headers(panel_lines)
    write_table(wide_emissions(line_values(panel_lines), country_columns(panel_lines), headers), root, "silver", "emissions")
    return long_emissions(read_table(spark, root, "silver", "emissions"), headers)


def run_refine(spark: SparkSession, root: str) -> DataFrame:
    """Read ``silver/emissions``, write ``gold/emissions_transformed``."""
    silver = read_table(spark, root, "silver", "emissions")
    write_table(refine_wide(silver), root, "gold", "emissions_transformed")
    return read_table(spark, root, "gold", "emissions_transformed")


def country_totals(gold: DataFrame) -> DataFrame:
    """Sum of every country column over all kept lines, ranked.

    The wide row is exploded as an array and summed by position: one distributed
    aggregation instead of one very wide single-row sum.
    """
    measures = measure_columns(gold)
    if not measures:
        return gold.select(F.lit("").alias("Country"), F.lit(0.0).alias(TOTAL_COLUMN), F.lit(0).alias("rank")).where(F.lit(False))
    cells = gold.select(F.posexplode(measure_array(measures)).alias("position", "value"))
    sums = cells.groupBy("position").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias(TOTAL_COLUMN))
    totals = sums.select(F.get(name_array(list(measures.values())), F.col("position")).alias("Country"), TOTAL_COLUMN)
    # One row per country name: the unpartitioned window orders a table bounded
    # by the naming vocabulary, not by the data.
    w = Window.orderBy(rank_value("Total_Emissions").desc(), F.col("Country").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def run_publish(spark: SparkSession, root: str) -> DataFrame:
    """Copy the refined tables to the analysis tables and publish country totals."""
    gold = read_table(spark, root, "gold", "emissions_transformed")
    write_table(gold, root, "gold", "analysis_emissions")
    series = read_table(spark, root, "gold", "temperature_anomalies_transformed")
    write_table(series, root, "gold", "analysis_temperature_anomalies")
    totals = country_totals(read_table(spark, root, "gold", "analysis_emissions"))
    write_table(totals, root, "gold", "total_emissions_by_country")
    return read_table(spark, root, "gold", "total_emissions_by_country")


# ---------------------------------------------------------------- reports

def ingest_emission_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed panel file into long silver values and write silver/emissions."""
    root = job_root(spark, "ingest_emission_panels")
    return run_ingest(spark, load_table(spark, data_dir, "panel_lines"), root)


def refine_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then refine: one row per kept record line with its total."""
    root = job_root(spark, "refine_emissions")
    run_ingest(spark, load_table(spark, data_dir, "panel_lines"), root)
    gold = run_refine(spark, root)
    return gold.select("source_file", "line_no", "Year", "Total_Emissions")


def publish_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and refine both datasets, then publish the analysis tables and country totals."""
    from thermocline.plans.layers.jobs import refresh

    root = job_root(spark, "publish_country_totals")
    refresh(spark, load_table(spark, data_dir, "panel_lines"), load_table(spark, data_dir, "series_lines"), root)
    return read_table(spark, root, "gold", "total_emissions_by_country").select("Country", "Total_Emissions", "rank")


def top_emitters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` country columns with the largest totals, for the bar chart."""
    lines = load_table(spark, data_dir, "panel_lines")
    totals = country_totals_long(line_values(lines), panel_headers(lines))
    return top_k(totals, "Country", "Total_Emissions", k).select("rank", "Country", "Total_Emissions")


def country_totals_long(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per header name, the sum of filled values over the kept lines (0 when none).

    Kept lines are exploded into (country, value) pairs and summed per country:
    map-side partial sums, then one row per country crosses the shuffle.
    """
    filled = F.transform("values", lambda v: F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)))
    kept = lines.select("countries", filled.alias("filled")).where(F.exists("filled", lambda v: v != 0))
    pairs = kept.select(F.explode(F.arrays_zip("countries", "filled")).alias("p"))
    sums = pairs.groupBy(F.col("p.countries").alias("Country")).agg(F.sum("p.filled").alias("Total_Emissions"))
    names = headers.select(F.explode(F.slice("names", 2, F.size("names"))).alias("Country")).distinct()
    return names.join(sums, on="Country", how="left").select(
        "Country", F.coalesce("Total_Emissions", F.lit(0.0)).alias("Total_Emissions"))


def emissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined line totals whose Year is a whole number, as integer points."""
    refined = refined_totals(line_values(load_table(spark, data_dir, "panel_lines")))
    return refined.where(is_whole_number(F.col("Year"))).select(
        "source_file", "line_no", F.trim("Year").try_cast("int").alias("Year"), "Total_Emissions")


def interpolate_emission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's yearly series per file, gaps between known years filled along a straight line.

    A repeated year counts by its first line.  Values missing before the first or
    after the last known one stay null.
    """
    lines = line_values(load_table(spark, data_dir, "panel_lines")).where(is_whole_number(F.col("Year")))
    # Repeated years go while a line is still one row; its countries would make a hundred times the groups.
    first = lines.groupBy("source_file", F.trim("Year").try_cast("int").alias("Year")).agg(
        F.min_by(F.arrays_zip("countries", "values"), "line_no").alias("cells"))
    yearly = first.select("source_file", "Year", F.inline("cells").alias("Country", "Value"))
    known = F.col("Value").isNotNull() & ~F.isnan("Value")
    point = F.when(known, F.struct("Year", "Value"))
    series = Window.partitionBy("source_file", "Country").orderBy("Year")  # one row per year
    around = yearly.select(
        "*", F.last(point, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)).alias("a"),
        F.first(point, ignorenulls=True).over(series.rowsBetween(1, Window.unboundedFollowing)).alias("b"))
    between = F.col("a.Value") + (F.col("b.Value") - F.col("a.Value")) * (F.col("Year") - F.col("a.Year")) / (F.col("b.Year") - F.col("a.Year"))
    return around.select("source_file", "Country", "Year", F.when(known, F.col("Value")).otherwise(between).alias("Value"),
                         (~known & between.isNotNull()).alias("filled"))


def panel_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel file, counts of the defects the ingest handles."""
    lines = load_table(spark, data_dir, "panel_lines")
    headers = panel_headers(lines)
    header_stats = headers.select(
        "source_file",
        (F.size("names") - 1).cast("int").alias("measure_columns"),
        F.size(F.filter(F.arrays_zip("bases", "names"), lambda z: z["bases"] != z["names"]))
        .cast("int").alias("renamed_columns"),
    )
    records = panel_records(lines).join(headers.select("source_file", "names"), on="source_file")
    first = F.col("Year")
    whole = is_whole_number(first)
    measures = F.transform(F.slice("names", 2, F.size("names") - 1),
                           lambda _, i: F.try_element_at(F.col("cells"), i + 2))
    per_line = records.select(
        "source_file", "line_no", first.alias("first"), whole.alias("whole"),
        F.size(F.filter(measures, lambda c: c.isNull() | (F.trim(c) == ""))).alias("empty"),
        F.size(F.filter(measures, lambda c: (F.trim(c) != "") & ~is_decimal(c))).alias("non_numeric"),
    )
    # A whole-number first cell already used by an earlier line of the same file.
    year_key = F.trim("first").try_cast("decimal(38,0)")
    repeats = per_line.where("whole").groupBy("source_file", year_key.alias("y")).agg(
        (F.count(F.lit(1)) - 1).alias("repeats"))
    line_stats = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("record_lines"),
        F.count_if(F.col("first") == "").alias("empty_key_lines"),
        F.count_if((F.col("first") != "") & ~F.col("whole")).alias("text_key_lines"),
        F.sum("empty").alias("empty_cells"),
        F.sum("non_numeric").alias("non_numeric_cells"),
    )
    repeat_stats = repeats.groupBy("source_file").agg(F.sum("repeats").alias("repeated_year_lines"))
    out = header_stats.join(line_stats, "source_file", "left").join(repeat_stats, "source_file", "left")
    return out.select(
        "source_file", "measure_columns",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ["record_lines", "empty_key_lines", "text_key_lines", "empty_cells", "non_numeric_cells",
           "repeated_year_lines"]],
        "renamed_columns",
    )
