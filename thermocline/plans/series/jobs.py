"""Monthly temperature-anomaly series.

A landed series file opens with ``# Key: Value`` metadata lines (Title,
Units, Base Period, Missing), then the header ``Date,Anomaly`` and one
``yyyyMM,value`` record per line.  Records are parsed line by line; the
file's metadata is a one-row-per-file table joined back where needed.

Per-file statistics are aggregations (partial sums per partition), never a
window over a whole file, so one very long file does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions.text import digits_or_null, parse_decimal, without_cr
from thermocline.operators.clean import first_per_key
from thermocline.operators.timeseries import (
    change_from_previous,
    linear_fit,
    project_line,
    trailing_mean,
)
from thermocline.session import job_root
from thermocline.sources.layers import read_table, write_table
from thermocline.sources.tables import load_table

SERIES_COLUMNS = ["source_file", "line_no", "Year", "Month", "Temperature_Anomaly"]
HEADER_TEXT = "Date,Anomaly"
DEFAULT_MISSING_CODE = -999.0

# Declared units of anomaly files and the factor to degrees Celsius.
# Anomalies are differences, so no offset applies.
ANOMALY_UNIT_FACTORS = {
    "Degrees Celsius": 1.0,
    "Kelvin": 1.0,
    "Degrees Fahrenheit": 5.0 / 9.0,
}


def _meta_value(key: str):
    return F.trim(F.regexp_extract(without_cr(F.col("line")), rf"^#\s*{key}:(.*)$", 1))


def series_metadata(series_lines: DataFrame, all_files: bool = False) -> DataFrame:
    """One row per file with ``#`` lines: title, units, base_period, missing code.

    With ``all_files`` files without metadata lines get a row too (one extra
    pass over the file names); callers that left-join the result skip it.
    """
    meta = series_lines.where(F.col("line").startswith("#")).select(
        F.col("file_path").alias("source_file"), "line_no", "line")
    fields = {"title": "Title", "units": "Units", "base_period": "Base Period", "missing": "Missing"}
    aggs = []
    for name, key in fields.items():
        present = F.col("line").rlike(rf"^#\s*{key}:")
        aggs.append(F.min_by(F.when(present, _meta_value(key)), F.when(present, F.col("line_no"))).alias(name))
    per_file = meta.groupBy("source_file").agg(*aggs)
    if all_files:
        files = series_lines.select(F.col("file_path").alias("source_file")).distinct()
        per_file = files.join(per_file, on="source_file", how="left")
    return per_file.withColumn(
        "missing_code", F.coalesce(parse_decimal(F.col("missing"), nan_text=False), F.lit(DEFAULT_MISSING_CODE)))


def record_lines(series_lines: DataFrame) -> DataFrame:
    """Record lines: not ``#`` metadata, not the header, not empty."""
    line = without_cr(F.col("line"))
    return series_lines.where(
        ~line.startswith("#") & (F.trim(line) != "") & (F.trim(line) != HEADER_TEXT)
    ).select(F.col("file_path").alias("source_file"), F.col("line_no").cast("int").alias("line_no"), "line")


def anomaly_records(series_lines: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Typed records: Year and Month from the packed date, the anomaly in the file's unit.

    The value is trimmed and read as a decimal number; empty or unparsable
    text, or the file's declared missing code, gives null.  ``codes``
    (``source_file, missing_code``) may be passed when already computed.
    """
    recs = record_lines(series_lines).withColumn("line", without_cr(F.col("line")))
    line = F.col("line")
    has_comma = F.instr(line, ",") > 0
    date = F.substring_index(line, ",", 1)
    value_text = F.when(has_comma, F.expr("substring(line, instr(line, ',') + 1)"))
    typed = recs.select(
        "source_file", "line_no",
        digits_or_null(F.substring(date, 1, 4)).alias("Year"),
        digits_or_null(F.substring(date, 5, 2)).alias("Month"),
        parse_decimal(value_text, nan_text=False).alias("value"),
    )
    if codes is None:
        codes = series_metadata(series_lines).select("source_file", "missing_code")
    return typed.join(codes, on="source_file", how="left").select(
        "source_file", "line_no", "Year", "Month",
        F.when(F.col("value") != F.coalesce("missing_code", F.lit(DEFAULT_MISSING_CODE)), F.col("value"))
        .alias("Temperature_Anomaly"),
    )


def zero_filled(records: DataFrame) -> DataFrame:
    """Null or NaN anomaly becomes 0.0; null Year or Month becomes 0."""
    return records.select(
        "source_file", "line_no",
        F.coalesce("Year", F.lit(0)).alias("Year"),
        F.coalesce("Month", F.lit(0)).alias("Month"),
        F.coalesce(F.nanvl("Temperature_Anomaly", F.lit(0.0)), F.lit(0.0)).alias("Temperature_Anomaly"),
    )


def observed(records: DataFrame) -> DataFrame:
    """Records with a value: drops null or NaN anomalies and null Year or Month."""
    a = F.col("Temperature_Anomaly")
    return records.where(a.isNotNull() & ~F.isnan(a) & F.col("Year").isNotNull() & F.col("Month").isNotNull())


def calendar_months(records: DataFrame) -> DataFrame:
    return records.where(F.col("Month").between(1, 12))


# ---------------------------------------------------------------- stages

def run_ingest(spark: SparkSession, series_lines: DataFrame, root: str) -> DataFrame:
    write_table(anomaly_records(series_lines), root, "silver", "temperature_anomalies")
    return read_table(spark, root, "silver", "temperature_anomalies")


def run_refine(spark: SparkSession, root: str) -> DataFrame:
    silver = read_table(spark, root, "silver", "temperature_anomalies")
    write_table(zero_filled(silver), root, "gold", "temperature_anomalies_transformed")
    return read_table(spark, root, "gold", "temperature_anomalies_transformed")


# ---------------------------------------------------------------- reports

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_records(load_table(spark, data_dir, "series_lines"))


def ingest_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed series files and write the silver temperature table."""
    root = job_root(spark, "ingest_anomaly_series")
    return run_ingest(spark, load_table(spark, data_dir, "series_lines"), root)


def refine_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then zero-fill into the gold temperature table."""
    root = job_root(spark, "refine_anomalies")
    run_ingest(spark, load_table(spark, data_dir, "series_lines"), root)
    return run_refine(spark, root)


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refined record as a chart point (no averaging)."""
    return zero_filled(_records(spark, data_dir))


def drop_missing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a value, the alternative to zero-filling."""
    return observed(_records(spark, data_dir))


def yearly_means(records: DataFrame) -> DataFrame:
    return observed(records).groupBy("source_file", "Year").agg(
        F.avg("Temperature_Anomaly").alias("mean_anomaly"), F.count(F.lit(1)).alias("months"))


def yearly_mean_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean anomaly and observed months per file and year."""
    return yearly_means(_records(spark, data_dir))


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean anomaly per file and decade, with the change from the decade before."""
    obs = observed(_records(spark, data_dir)).withColumn(
        "decade", (F.floor(F.col("Year") / 10) * 10).cast("int"))
    per = obs.groupBy("source_file", "decade").agg(
        F.avg("Temperature_Anomaly").alias("mean_anomaly"), F.count(F.lit(1)).alias("records"))
    with_prev = change_from_previous(per, ["source_file"], "decade", "mean_anomaly", 10, "__prev")
    return with_prev.select("source_file", "decade", "mean_anomaly", "records",
                            (F.col("mean_anomaly") - F.col("__prev")).alias("change"))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean anomaly per file and calendar month over all years."""
    obs = calendar_months(observed(_records(spark, data_dir)))
    return obs.groupBy("source_file", "Month").agg(
        F.avg("Temperature_Anomaly").alias("mean_anomaly"), F.count(F.lit(1)).alias("records"))


def warmest_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and year, the month with the highest anomaly (ties: smallest month)."""
    obs = calendar_months(observed(_records(spark, data_dir)))
    best = obs.groupBy("source_file", "Year").agg(
        F.min(F.struct((-F.col("Temperature_Anomaly")).alias("neg"), F.col("Month").alias("m"),
                       F.col("Temperature_Anomaly").alias("v"))).alias("b"))
    return best.select("source_file", "Year", F.col("b.m").alias("Month"), F.col("b.v").alias("Temperature_Anomaly"))


def rolling_12_month_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month mean per file and month (calendar gaps not filled)."""
    obs = calendar_months(observed(_records(spark, data_dir)))
    once = first_per_key(obs, ["source_file", "Year", "Month"], ["line_no"])
    indexed = once.select("source_file", (F.col("Year") * 12 + F.col("Month")).alias("m"),
                          "Temperature_Anomaly")
    rolled = trailing_mean(indexed, ["source_file"], "m", "Temperature_Anomaly", 12,
                           "rolling_mean", "months_used")
    year = F.floor((F.col("m") - 1) / 12).cast("int")
    return rolled.select("source_file", year.alias("Year"), (F.col("m") - year * 12).cast("int").alias("Month"),
                         "rolling_mean", "months_used")


def record_warm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years whose annual mean beats every earlier year of the same file.

    The window runs over yearly means (one row per file and year), a table
    bounded by the years of a file however many records it holds.
    """
    yearly = yearly_means(_records(spark, data_dir))
    earlier = Window.partitionBy("source_file").orderBy("Year").rowsBetween(Window.unboundedPreceding, -1)
    marked = yearly.withColumn("previous_record", F.max("mean_anomaly").over(earlier))
    return marked.where(F.col("previous_record").isNull() | (F.col("mean_anomaly") > F.col("previous_record"))) \
        .select("source_file", "Year", "mean_anomaly", "previous_record")


def extreme_anomaly_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the warmest and the coldest record (ties: Year, Month, line_no)."""
    recs = _records(spark, data_dir)
    a = F.col("Temperature_Anomaly")
    valid = recs.where(a.isNotNull() & ~F.isnan(a))
    payload = [F.col("Year").alias("y"), F.col("Month").alias("mo"), F.col("line_no").alias("ln"), a.alias("v")]
    ext = valid.groupBy("source_file").agg(
        F.min(F.struct((-a).alias("k"), *payload)).alias("hi"),
        F.min(F.struct(a.alias("k"), *payload)).alias("lo"),
    )
    both = ext.select("source_file", F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("hi").alias("r")),
        F.struct(F.lit("min").alias("kind"), F.col("lo").alias("r")),
    )).alias("e"))
    return both.select("source_file", F.col("e.kind").alias("kind"), F.col("e.r.y").alias("Year"),
                       F.col("e.r.mo").alias("Month"), F.col("e.r.v").alias("Temperature_Anomaly"))


def unit_factor(units) -> F.Column:
    expr = None
    for name, factor in ANOMALY_UNIT_FACTORS.items():
        expr = (F.when(units == name, F.lit(factor)) if expr is None
                else expr.when(units == name, F.lit(factor)))
    return expr


def anomalies_in_celsius(series_lines: DataFrame) -> DataFrame:
    """Observed records with the file's declared unit and the value in degrees Celsius."""
    obs = observed(anomaly_records(series_lines))
    units = series_metadata(series_lines).select("source_file", "units")
    return obs.join(units, on="source_file", how="left").select(
        "source_file", "line_no", "Year", "Month", "units",
        (F.col("Temperature_Anomaly") * unit_factor(F.col("units"))).alias("anomaly_c"),
    )


def standardize_anomaly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed record in degrees Celsius (Fahrenheit differences times 5/9)."""
    return anomalies_in_celsius(load_table(spark, data_dir, "series_lines"))


def forecast_anomaly_trend(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Least-squares line through each file's yearly means, projected ``horizon`` years."""
    yearly = yearly_means(_records(spark, data_dir))
    fit = linear_fit(yearly, ["source_file"], "Year", "mean_anomaly", min_points=2)
    out = project_line(fit, ["source_file"], horizon, "year", "predicted")
    return out.select("source_file", "year", "predicted", "slope", "intercept")


def file_profiles(series_lines: DataFrame) -> DataFrame:
    """One pass over all lines, one row per file: metadata, missing code and a content fingerprint.

    The fingerprint is an order-independent sum of 64- and 32-bit hashes of
    (line_no, line) with the line count: equal for files with the same lines
    in the same order.
    """
    fields = {"title": "Title", "units": "Units", "base_period": "Base Period", "missing": "Missing"}
    aggs = []
    for name, key in fields.items():
        present = F.col("line").rlike(rf"^#\s*{key}:")
        aggs.append(F.min_by(F.when(present, _meta_value(key)), F.when(present, F.col("line_no"))).alias(name))
    per_file = series_lines.groupBy(F.col("file_path").alias("source_file")).agg(
        *aggs,
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("h2"),
    )
    return per_file.withColumn(
        "missing_code", F.coalesce(parse_decimal(F.col("missing"), nan_text=False), F.lit(DEFAULT_MISSING_CODE)))


def exact_copies(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of (source_file, candidate) pairs with equal fingerprints, those whose lines
    are equal at every line number: ``source_file, copy_of``.

    Only the lines of candidate files are joined, so the work follows the
    copied content.  Equal fingerprints imply equal line counts, so a line of
    the file with no equal line at the same number in the candidate disproves it.
    """
    mine = lines.join(pairs, lines["file_path"] == pairs["source_file"]).select(
        "source_file", "candidate", "line_no", "line")
    theirs = lines.select(F.col("file_path").alias("candidate"), "line_no", F.col("line").alias("other"))
    differing = mine.join(theirs, on=["candidate", "line_no"], how="left").where(
        F.col("other").isNull() | (F.col("other") != F.col("line"))).select("source_file").distinct()
    return pairs.join(differing, on="source_file", how="left_anti").select(
        "source_file", F.col("candidate").alias("copy_of"))


def copied_files(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """``source_file`` and ``copy_of`` for every file whose lines all equal those of an earlier file."""
    first_of = profiles.groupBy("n", "h1", "h2").agg(F.min("source_file").alias("candidate"))
    candidates = profiles.join(first_of, on=["n", "h1", "h2"]).where(F.col("candidate") < F.col("source_file"))
    return exact_copies(lines, candidates.select("source_file", "candidate"))


def harmonized_series(lines: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """One monthly series (degC) per title from all its files, against a common base period.

    Every file is moved by its own monthly means over the base years, so its unit and
    base period no longer matter, and months without a value in those years are left out.
    Copies of other files don't count, nor do files without a title; a month counts once
    per file, by its first record, and each file weighs the same.
    """
    profiles = file_profiles(lines)
    own = profiles.where("title is not null").join(copied_files(lines, profiles), "source_file", "left_anti").select("source_file", "title", "units")
    records = calendar_months(observed(anomaly_records(lines, profiles.select("source_file", "missing_code")))).join(own, "source_file")
    value = (F.col("Temperature_Anomaly") * unit_factor(F.col("units"))).alias("value")
    months = records.select("title", "source_file", "Year", "Month", "line_no", value).where("value is not null").groupBy(
        "title", "source_file", "Year", "Month").agg(F.min_by("value", "line_no").alias("value"))
    # At most one value a year stands in each window.
    normal = F.avg(F.when(F.col("Year").between(first_year, last_year), F.col("value"))).over(Window.partitionBy("title", "source_file", "Month"))
    rebased = months.withColumn("rebased", F.col("value") - normal).where("rebased is not null")
    return rebased.groupBy("title", "Year", "Month").agg(F.avg("rebased").alias("anomaly_c"), F.count(F.lit(1)).alias("files"))


def harmonize_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged series of all titles to the gold layer and return them."""
    root = job_root(spark, "harmonize_anomaly_series")
    write_table(harmonized_series(load_table(spark, data_dir, "series_lines")), root, "gold", "harmonized_anomalies")
    return read_table(spark, root, "gold", "harmonized_anomalies")


def warm_month_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file the longest run of calendar months above the base period, and the run it ends in.

    A month counts once, by its first record; a month without one ends a run.
    """
    records = calendar_months(observed(anomaly_records(load_table(spark, data_dir, "series_lines"))))
    months = records.groupBy("source_file", (F.col("Year") * 12 + F.col("Month") - 1).alias("month")).agg(
        F.min_by("Temperature_Anomaly", "line_no").alias("anomaly"))
    # At most twelve rows per file and year: month minus the warm months so far is constant within a run.
    own, warm = Window.partitionBy("source_file"), F.col("anomaly") > 0
    marked = months.select("source_file", "month", F.max("month").over(own).alias("latest"),
                           F.when(warm, F.col("month") - F.count_if(warm).over(own.orderBy("month"))).alias("run"))
    runs = marked.groupBy("source_file", "run").agg(
        F.count("run").alias("months"), F.min("month").alias("first"), F.max("month").alias("last"), F.max("latest").alias("latest"))
    best = runs.groupBy("source_file").agg(
        F.max(F.struct("months", (-F.col("first")).alias("earliest"), "last")).alias("best"),
        F.max(F.when(F.col("last") == F.col("latest"), F.col("months"))).alias("current_months"))

    def period(month: Column) -> Column:
        return F.when(F.col("best.months") > 0, F.floor(month / 12) * 100 + month % 12 + 1).cast("int")

    return best.select("source_file", F.col("best.months").alias("longest_months"), period(-F.col("best.earliest")).alias("first_period"),
                       period(F.col("best.last")).alias("last_period"), "current_months")


def series_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: metadata, record counts, defects, time coverage and exact copies."""
    lines = load_table(spark, data_dir, "series_lines")
    profiles = file_profiles(lines)
    recs = anomaly_records(lines, profiles.select("source_file", "missing_code"))
    cal = F.col("Month").between(1, 12)
    period = F.when(cal, F.col("Year") * 100 + F.col("Month"))
    month_index = F.when(cal, F.col("Year") * 12 + F.col("Month"))
    per_month = recs.groupBy("source_file", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Temperature_Anomaly").isNull()).alias("missing"),
    )
    stats = per_month.groupBy("source_file").agg(
        F.sum("n").alias("records"),
        F.sum("missing").alias("missing"),
        F.sum(F.when(~F.coalesce(cal, F.lit(True)), F.col("n")).otherwise(0)).alias("bad_months"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        (F.max(month_index) - F.min(month_index) + 1 - F.count(month_index)).alias("absent_months"),
    )
    copies = profiles.select("source_file", "title", "units", "base_period").join(copied_files(lines, profiles), on="source_file", how="left")
    out = copies.join(stats, "source_file", "left")
    return out.select(
        "source_file", "title", "units", "base_period",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["records", "missing", "bad_months", "repeated"]],
        F.col("first_period").cast("int"), F.col("last_period").cast("int"),
        F.col("absent_months").cast("bigint"), "copy_of",
    )
