"""Station readings from a message feed: validation, dedup, units and statistics.

Each message carries one JSON reading.  Payloads are parsed once into
Spark's variant type; the reading's fields are read with typed path
lookups, so validation needs no second parse and stays in the JVM.

Chain: valid messages (``read_json_feed``) -> one row per reading id
(``dedup_feed_readings``) -> base units (``standardize_reading_units``) ->
plausibility (``implausible_readings``); clean readings are plausible ones
with qc ``ok``.  Grouped statistics aggregate map-side, so one station that
sends a large share of the feed is combined per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.text import DECIMAL_PATTERN
from thermocline.functions.timeutil import parse_utc_timestamp, utc_day, utc_hour_start
from thermocline.operators.analytics import top_k
from thermocline.operators.joins import bounded_broadcast, spread
from thermocline.operators.timeseries import gaps_longer_than, linear_fit, with_previous
from thermocline.session import job_root, scratch_path

from thermocline.sources.tables import load_table

READING_COLUMNS = ["partition", "msg_offset", "reading_id", "station", "observed_at", "variable", "value",
                   "unit", "qc", "broker_ts"]
QUARANTINE_COLUMNS = ["partition", "msg_offset", "payload", "reason", "broker_ts"]

# Plausible ranges (inclusive) in base units per variable.
PLAUSIBLE_RANGES = {
    "air_temp": (-90.0, 60.0),
    "co2_ppm": (250.0, 1000.0),
    "pressure": (850.0, 1090.0),
    "precip": (0.0, 500.0),
}

# Declared schema of a reading payload.  Fields are read as variants so that
# their JSON types can be checked.  The payload is read as the only element of
# an array, so text after the object or a second object makes it unreadable.
PAYLOAD_SCHEMA = ("reading_id variant, station variant, observed_at variant, variable variant, "
                  "value variant, unit variant, qc variant")
PAYLOAD_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_TYPES_PREFIX = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type(x: Column) -> Column:
    return F.schema_of_variant(x)


def _present(x: Column) -> Column:
    return x.isNotNull() & ~F.is_variant_null(x)


def _nonempty(text: Column) -> Column:
    return text.isNotNull() & (F.trim(text) != "")


def parsed_payloads(feed: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``v``, the payload parsed once into a variant.

    The parse sits in a generator (a one-element explode): filters on fields
    derived from ``v`` cannot be pushed beneath it, which would otherwise
    inline the parse into every field lookup of the filter.
    """
    return feed.select(*keep, F.explode(F.array(F.try_parse_json(F.col("payload")))).alias("v"))


def declared_payloads(feed: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``j``, the payload read with :data:`PAYLOAD_SCHEMA` once.

    The parse sits in a generator (a one-element explode) so that filters on
    its fields are not pushed beneath it and repeated for every field.
    """
    parsed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), f"array<struct<{PAYLOAD_SCHEMA.replace(' variant', ': variant')}>>", PAYLOAD_OPTIONS)
    read = feed.select(*keep, F.explode(F.array(parsed)).alias("objects"))
    return read.select(*keep, F.when(F.size("objects") == 1, F.get("objects", F.lit(0))).alias("j"))


def classify_messages(feed: DataFrame) -> DataFrame:
    """Every message with its parsed reading and, when invalid, the first failing reason."""
    payload = F.col("payload")
    parsed = declared_payloads(feed, "partition", "msg_offset", "broker_ts", "payload").select(
        "partition", "msg_offset", "broker_ts", "payload",
        F.col("j").isNull().alias("malformed"),
        F.col("j.reading_id").alias("f_rid"),
        F.col("j.station").alias("f_station"),
        F.col("j.observed_at").alias("f_obs"),
        F.col("j.variable").alias("f_var"),
        F.col("j.value").alias("f_value"),
        F.col("j.unit").alias("f_unit"),
        F.try_variant_get(F.col("j.qc"), "$", "string").alias("qc"),
    )
    # Types, texts and values are columns of their own: each is found once per message, however often the rules ask for it.
    typed = parsed.select(
        "*", _type(F.col("f_rid")).alias("t_rid"), _type(F.col("f_value")).alias("t_value"),
        *[F.when(_type(F.col(f"f_{x}")) == "STRING", F.try_variant_get(F.col(f"f_{x}"), "$", "string")).alias(x) for x in ("station", "obs", "var", "unit")])
    value_text = F.trim(F.try_variant_get(F.col("f_value"), "$", "string"))
    is_integer = F.col("t_rid").isin(*INTEGER_TYPES) | F.col("t_rid").rlike(r"^DECIMAL\(\d+,0\)$")
    is_number = F.col("t_value").rlike("^(" + "|".join(NUMBER_TYPES_PREFIX) + ")")
    read = typed.select(
        "*",
        F.when(is_integer, F.try_variant_get(F.col("f_rid"), "$", "bigint")).alias("reading_id"),
        F.when(is_number, F.try_variant_get(F.col("f_value"), "$", "double"))
        .when((F.col("t_value") == "STRING") & value_text.rlike(DECIMAL_PATTERN), value_text.try_cast("double")).alias("value"),
        parse_utc_timestamp(F.col("obs")).alias("observed_at"))
    complete = (_present(F.col("f_rid")) & _nonempty(F.col("station")) & _present(F.col("f_obs"))
                & _nonempty(F.col("var")) & _nonempty(F.col("unit")) & _present(F.col("f_value")))
    reason = (
        F.when(payload.isNull() | payload.rlike(r"^\s*$"), F.lit("empty"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(~complete, F.lit("missing_field"))
        .when(F.col("value").isNull() | F.col("reading_id").isNull(), F.lit("bad_value"))
        .when(F.col("observed_at").isNull(), F.lit("bad_timestamp"))
    )
    fields = F.struct(
        "partition", "msg_offset", "broker_ts", "payload",
        reason.alias("reason"),
        "reading_id",
        F.upper(F.trim("station")).alias("station"),
        "observed_at",
        F.col("var").alias("variable"),
        "value",
        "unit",
        "qc",
    )
    # A second generator keeps later filters on ``reason`` from being pushed
    # beneath this projection, so each message is classified once.
    return read.select(F.inline(F.array(fields)))


def valid_readings(feed: DataFrame) -> DataFrame:
    return classify_messages(feed).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def quarantined(feed: DataFrame) -> DataFrame:
    return classify_messages(feed).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def first_copies(readings: DataFrame) -> DataFrame:
    """One row per reading id: the earliest broker_ts, then partition, then offset."""
    others = [c for c in READING_COLUMNS if c != "reading_id"]
    best = readings.groupBy("reading_id").agg(
        F.min(F.struct("broker_ts", "partition", "msg_offset", F.struct(*others).alias("row"))).alias("b"))
    return best.select("reading_id", *[F.col("b.row").getField(c).alias(c) for c in others]).select(*READING_COLUMNS)


def to_base_units(readings: DataFrame, unit_factors: DataFrame, *keep: str) -> DataFrame:
    """``value_base = value * scale + offset`` and its base unit; unknown units give null.

    ``keep`` names further columns to hand on.
    """
    factors = unit_factors.select("unit", "scale", "offset", "base_unit")
    joined = readings.join(bounded_broadcast(factors), on="unit", how="left")
    return joined.select(
        "reading_id", "station", "observed_at", "variable", "qc",
        (F.col("value") * F.col("scale") + F.col("offset")).alias("value_base"), "base_unit",
        "broker_ts", *keep,
    )


def plausible(variable: Column, value: Column) -> Column:
    cond = None
    for name, (lo, hi) in PLAUSIBLE_RANGES.items():
        c = (variable == name) & value.between(lo, hi)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def implausible_reason(variable: Column, value: Column) -> Column:
    known = variable.isin(*PLAUSIBLE_RANGES)
    return (F.when(value.isNull(), F.lit("unknown_unit"))
            .when(~F.coalesce(known, F.lit(False)), F.lit("unknown_variable"))
            .when(~plausible(variable, value), F.lit("out_of_range")))


def converted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = feed_messages(spark, data_dir)
    units = load_table(spark, data_dir, "unit_factors")
    return to_base_units(first_copies(valid_readings(feed)), units)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible readings with qc ``ok``, values in base units."""
    conv = converted_readings(spark, data_dir)
    return conv.where(plausible(F.col("variable"), F.col("value_base")) & (F.col("qc") == "ok"))


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log, spread over the cluster when it arrives in few splits."""
    return spread(load_table(spark, data_dir, "feed_messages"))


# ---------------------------------------------------------------- reports

def write_checked_messages(feed: DataFrame, root: str) -> str:
    """Classify every message once and store it under ``status=valid`` or ``status=quarantine``.

    Valid readings keep the reading columns; quarantined messages keep the
    payload and the first reason.  Either side is then a partition scan.
    """
    classified = classify_messages(feed)
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    path = f"{root.rstrip('/')}/silver/feed_checked"
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    classified.withColumns({"status": status, "payload": payload}).write.mode("overwrite").partitionBy("status").parquet(path)
    return path


def read_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as typed readings, redeliveries included; invalid ones go to quarantine."""
    path = write_checked_messages(feed_messages(spark, data_dir), job_root(spark, "read_json_feed"))
    return spark.read.parquet(path).where(F.col("status") == "valid").select(*READING_COLUMNS)


def quarantine_bad_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid message with its first failing reason, from the quarantine partition."""
    root = job_root(spark, "quarantine_bad_feed_messages")
    path = write_checked_messages(feed_messages(spark, data_dir), root)
    return spark.read.parquet(path).where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


def dedup_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading once: its earliest delivered copy."""
    return first_copies(valid_readings(feed_messages(spark, data_dir)))


def standardize_reading_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading in its quantity's base unit."""
    return converted_readings(spark, data_dir).drop("broker_ts")


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with an unknown unit, unknown variable or out-of-range value."""
    conv = converted_readings(spark, data_dir)
    reason = implausible_reason(F.col("variable"), F.col("value_base"))
    return conv.select("reading_id", "station", "variable", "value_base", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def _stats(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.avg("value_base").alias("mean_value"), F.min("value_base").alias("min_value"),
        F.max("value_base").alias("max_value"), F.count(F.lit(1)).alias("readings"))


def station_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean, minimum, maximum and count of clean readings per station and variable."""
    clean = clean_readings(spark, data_dir)
    return _stats(clean, ["station", "variable", utc_hour_start(F.col("observed_at")).alias("hour_start")])


def station_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean, minimum, maximum and count of clean readings per station and variable."""
    clean = clean_readings(spark, data_dir)
    return _stats(clean, ["station", "variable", utc_day(F.col("observed_at")).alias("day")])


def station_reporting_gaps(spark: SparkSession, data_dir: str, hours: float = 6.0) -> DataFrame:
    """Periods longer than ``hours`` without a clean air temperature reading, per station."""
    clean = clean_readings(spark, data_dir).where(F.col("variable") == "air_temp")
    return gaps_longer_than(clean, "station", "observed_at", hours * 3600.0)


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observation day, readings that arrived late or ahead of their event time."""
    readings = dedup_feed_readings(spark, data_dir)
    lateness = F.unix_seconds("broker_ts") - F.unix_seconds("observed_at")
    staged = readings.select(utc_day(F.col("observed_at")).alias("day"), lateness.alias("lateness_s"))
    return staged.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lateness_s") > 3600).alias("late_over_1h"),
        F.count_if(F.col("lateness_s") > 86400).alias("late_over_1d"),
        F.count_if(F.col("lateness_s") < 0).alias("ahead"),
        F.max("lateness_s").cast("bigint").alias("max_lateness_s"),
    )


def feed_partition_report(spark: SparkSession, data_dir: str, offsets_per_bucket: int = 100_000) -> DataFrame:
    """Per message partition: volume, offset range and gaps, null keys, arrival order."""
    feed = load_table(spark, data_dir, "feed_messages").select("partition", "msg_offset", "msg_key", "broker_ts")
    ordered = with_previous(feed, ["partition"], "msg_offset", ["broker_ts"], offsets_per_bucket)
    out = ordered.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("msg_key").isNull()).alias("null_keys"),
        F.max("broker_ts").alias("max_broker_ts"),
        F.count_if(F.col("broker_ts") < F.col("prev_broker_ts")).alias("out_of_order"),
    )
    return out.select(
        "partition", "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("offset_gaps"),
        "null_keys", "max_broker_ts", "out_of_order")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    st = load_table(spark, data_dir, "stations")
    return st.select(F.upper(F.trim("station_code")).alias("station"),
                     F.upper(F.trim("country_code")).alias("country"))


def station_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_readings(spark, data_dir).where(F.col("variable") == "air_temp")
    return clean.groupBy("station", utc_day(F.col("observed_at")).alias("day")).agg(
        F.avg("value_base").alias("daily_mean_c"))


def country_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean air temperature per country, each reporting station weighted equally.

    Readings are reduced to one mean per station and day before the join
    with the station list, so the join sees one row per station-day.
    """
    per_station = station_day_means(spark, data_dir)
    located = per_station.join(_stations(spark, data_dir).where(F.col("country").isNotNull()), on="station")
    return located.groupBy("country", "day").agg(
        F.avg("daily_mean_c").alias("mean_temp_c"), F.count(F.lit(1)).alias("stations"))


def station_daily_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily mean air temperature and its departure from the station's mean day."""
    daily = station_day_means(spark, data_dir)
    baseline = daily.groupBy("station").agg(F.avg("daily_mean_c").alias("baseline_c"))
    return daily.join(baseline, on="station").select(
        "station", "day", "daily_mean_c", "baseline_c",
        (F.col("daily_mean_c") - F.col("baseline_c")).alias("anomaly_c"))


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each station's daily mean air temperature (degrees per day)."""
    daily = station_day_means(spark, data_dir).withColumn(
        "d", F.datediff(F.col("day"), F.lit("2024-01-01").cast("date")))
    fit = linear_fit(daily, ["station"], "d", "daily_mean_c", min_points=2)
    return fit.select("station", F.col("points").alias("days"), F.col("slope").alias("slope_c_per_day"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean readings per station and variable.

    ``percentile_approx`` keeps a mergeable quantile summary per group
    (relative rank error ``1 / accuracy``); the count is exact.
    """
    clean = clean_readings(spark, data_dir)
    q = F.percentile_approx("value_base", [0.5, 0.9, 0.99], accuracy)
    out = clean.groupBy("station", "variable").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return out.select("station", "variable", "readings", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_stations_per_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting stations per country (HyperLogLog++)."""
    readings = valid_readings(feed_messages(spark, data_dir)).select("station")
    located = readings.join(_stations(spark, data_dir).where(F.col("country").isNotNull()), on="station")
    return located.groupBy("country").agg(
        F.approx_count_distinct("station", rsd).cast("double").alias("stations_estimate"))


def approx_top_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stations that sent the most readings.

    Counting per station is a map-side combined aggregation whose output has
    one row per station, so the counts are exact at the cost of a sketch.
    """
    readings = dedup_feed_readings(spark, data_dir)
    counts = readings.groupBy("station").agg(F.count(F.lit(1)).cast("double").alias("readings_estimate"))
    return top_k(counts, "station", "readings_estimate", k).select("rank", "station", "readings_estimate")


def feed_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level JSON field occurs, and how often it is JSON null."""
    feed = feed_messages(spark, data_dir)
    objects = parsed_payloads(feed).where(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"))
    fields = objects.select(F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    per_field = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.is_variant_null("value")).alias("null_values"))
    # The denominator is one number: count it once and use it as a literal.
    total = objects.count()
    share = F.col("messages") / F.lit(total) if total else F.lit(None).cast("double")
    return per_field.select("field", "messages", "null_values", share.alias("share"))


def write_partitioned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write converted readings partitioned by day and variable, then rewrite one day.

    The second write uses dynamic partition overwrite: only the partitions
    present in the written rows are replaced.  The readings are converted once and
    stored; rebalancing gives each partition few files, and a large one several tasks.
    """
    path, converted = scratch_path(spark, "readings_by_day"), scratch_path(spark, "converted_readings")
    standardize_reading_units(spark, data_dir).withColumn("day", utc_day(F.col("observed_at"))).write.parquet(converted)
    rows = spark.read.parquet(converted)
    rows.hint("rebalance", "day", "variable").write.mode("overwrite").partitionBy("day", "variable").parquet(path)
    first_day = rows.agg(F.min("day")).first()[0]
    if first_day is not None:
        (rows.where(F.col("day") == F.lit(first_day)).hint("rebalance", "day", "variable").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "variable").parquet(path))
    back = spark.read.parquet(path)
    return back.select("reading_id", "station", "observed_at", "variable", "qc", "value_base", "base_unit", "day")
