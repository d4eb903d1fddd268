"""Emission-fact reports against their SQL statements."""

import pytest

from pyspark.sql import functions as F

from thermocline.plans.facts import history, jobs, units
from thermocline.plans.facts import statements as sql
from tests.compare import assert_same_rows

REPORTS = [
    "resolve_country_labels",
    "dedup_emission_records",
    "standardize_emission_units",
    "emissions_by_sector",
    "sector_share_by_year",
    "star_schema_facts",
    "consensus_emissions",
    "regional_rollup",
    "country_rank_per_year",
    "cumulative_emissions",
    "emission_share_of_world",
    "year_over_year_emission_change",
    "top_emitters_per_continent",
    "forecast_emission_trend",
    "orphan_country_labels",
    "provider_quality_report",
    "revision_changes",
    "null_profile",
    "verify_written_table",
    "upsert_emission_records",
]


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql(spark, data_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck, getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["dedup_emission_records", "regional_rollup", "provider_quality_report",
                                  "revision_changes", "verify_written_table"])
def test_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_odd, getattr(sql, name.upper() + "_SQL"))


def test_wide_panel_round_trips_country_rows(spark, data_dir, duck):
    wide = jobs.wide_emission_panel(spark, data_dir)
    codes = [c for c in wide.columns if c != "year"]
    long = wide.unpivot(["year"], codes, "code", "total_mtco2").where("total_mtco2 IS NOT NULL")
    assert_same_rows(long.select("code", "year", "total_mtco2"), duck, sql.COUNTRY_ROWS)


def test_upsert_resumes_a_stopped_merge(spark, data_dir, duck, tmp_path):
    from pyspark.sql import functions as F

    from thermocline.sources.tables import load_table

    facts = load_table(spark, data_dir, "emission_facts")
    codes = load_table(spark, data_dir, "country_codes")
    root = str(tmp_path / "lake")
    months = sorted(r[0] for r in facts.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())
    # A first run that only saw the first half of the deliveries.
    early = facts.where(F.date_format("loaded_at", "yyyy-MM") <= months[len(months) // 2])
    jobs.upsert_monthly_deliveries(spark, early, codes, root)
    # A stop after staging the next month but before replacing its partitions.
    nxt = months[len(months) // 2 + 1]
    delivery = facts.where(F.date_format("loaded_at", "yyyy-MM") == nxt)
    known = (nxt, *delivery.agg(F.count(F.lit(1)), F.unix_micros(F.max("loaded_at"))).first())
    keyed = jobs.keyed_facts(delivery, codes)
    staged = jobs.latest_per_key(keyed).select(*(jobs.KEY + [c for c in jobs.FACT_COLUMNS
                                                            if c not in ("dataset_id", "year")]))
    stored = spark.read.parquet(f"{root}/silver/emission_records")
    jobs.merge_delivery(stored.select(*staged.columns), staged).write.mode("overwrite").parquet(
        f"{root}/silver/_staging_emission_records/{'-'.join(map(str, known))}")
    jobs.log_delivery_state(spark, f"{root}/silver/emission_records_merge_log", known, "staged")
    final = jobs.upsert_monthly_deliveries(spark, facts, codes, root).select(*jobs.FACT_COLUMNS)
    assert_same_rows(final, duck, sql.DEDUP_EMISSION_RECORDS_SQL)
    again = jobs.upsert_monthly_deliveries(spark, facts, codes, root).select(*jobs.FACT_COLUMNS)
    assert_same_rows(again, duck, sql.DEDUP_EMISSION_RECORDS_SQL)


def test_upsert_takes_the_rest_of_an_unfinished_month(spark, data_dir, duck, tmp_path):
    from thermocline.sources.tables import load_table

    facts, codes = (load_table(spark, data_dir, name) for name in ("emission_facts", "country_codes"))
    root = str(tmp_path / "lake")
    jobs.upsert_monthly_deliveries(spark, facts.where("dayofmonth(loaded_at) <= 14"), codes, root)
    final = jobs.upsert_monthly_deliveries(spark, facts, codes, root).select(*jobs.FACT_COLUMNS)
    assert_same_rows(final, duck, sql.DEDUP_EMISSION_RECORDS_SQL)


def test_new_deliveries_are_split_in_one_pass(spark, tmp_path):
    codes = spark.createDataFrame([(1, "AAA", "Aland")], "country_id bigint, code string, name string")
    facts = made_up_facts(spark, [(1, "Aland", 2000, 1.0, 1, "2020-01-05"), (2, "Aland", 2000, 2.0, 2, "2020-02-05"), (3, "Aland", 2001, 3.0, 1, "2020-03-05")])
    for _ in range(2):  # the second run has nothing new to split
        rows = jobs.upsert_monthly_deliveries(spark, facts, codes, str(tmp_path)).collect()
        assert sorted(r.record_id for r in rows) == [2, 3]
        assert len(list(tmp_path.glob("silver/_staging_emission_records/deliveries-*"))) == 1


def test_record_history_matches_sql(spark, data_dir, odd_dir, duck, duck_odd):
    for folder, con in ((data_dir, duck), (odd_dir, duck_odd)):
        rows = history.emission_record_history(spark, folder)
        assert_same_rows(rows, con, sql.EMISSION_RECORD_HISTORY_SQL)
        current = rows.where("valid_to is null").select("record_id")
        assert sorted(current.collect()) == sorted(jobs.dedup_emission_records(spark, folder).select("record_id").collect())


def test_country_dimension_has_one_row_per_code(spark):
    rows = [(3, "OTT", "Second", "A", False), (2, "OTT", "First", "B", False), (1, "OTT", "Sum", None, True), (4, "XXX", "World", None, True)]
    codes = spark.createDataFrame(rows, "country_id bigint, code string, name string, continent string, is_aggregate boolean").withColumn("sub_region", F.lit("s"))
    assert {(r.code, r.name) for r in jobs.country_dimension(codes).collect()} == {("OTT", "First"), ("XXX", "World")}


def made_up_facts(spark, rows):
    """Rows of id, label, year, value, revision and load date; everything else is the same."""
    full = [(i, "d", "p", label, year, "Power", "CO2", value, "MtCO2", revision, f"{day} 12:00:00") for i, label, year, value, revision, day in rows]
    schema = "record_id bigint, dataset_id string, provider string, country_label string, year int, sector string, gas string, value double, unit string, revision int, loaded_at string"
    return spark.createDataFrame(full, schema).withColumn("loaded_at", F.col("loaded_at").cast("timestamp")).withColumn("notes", F.lit(None).cast("string"))


def test_totals_follow_deliveries_and_resume_after_a_stop(spark, tmp_path, monkeypatch):
    codes = spark.createDataFrame([(1, "AAA", "Aland", "C", "s", False), (2, "BBB", "Bland", "C", "s", False)],
                                  "country_id bigint, code string, name string, continent string, sub_region string, is_aggregate boolean")
    units = spark.createDataFrame([("MtCO2", "co2_mass", "MtCO2", 1.0, 0.0)], "unit string, quantity string, base_unit string, scale double, offset double")
    facts = made_up_facts(spark, [
        (1, "Aland", 2000, 1.0, 1, "2020-01-05"), (2, "Bland", 2000, 2.0, 1, "2020-01-06"), (3, "Aland", 2001, 3.0, 1, "2020-01-07"),
        (4, "Aland", 2000, 5.0, 2, "2020-02-01"), (5, "Aland", 2001, float("nan"), 2, "2020-03-01"), (6, "Bland", 2000, 9.0, 0, "2020-03-02")])
    real, calls = history.log_delivery_state, []

    def stops(*args):
        calls.append(args[-1])
        if len(calls) == 4:
            raise RuntimeError("stopped")
        real(*args)

    monkeypatch.setattr(history, "log_delivery_state", stops)
    with pytest.raises(RuntimeError):
        history.refresh_totals_by_delivery(spark, facts, codes, units, str(tmp_path))
    for _ in range(2):  # the second run has nothing left to do
        rows = history.refresh_totals_by_delivery(spark, facts, codes, units, str(tmp_path)).collect()
        assert {(r.code, r.year, r.total_mtco2, r.facts, str(r.refreshed_month)) for r in rows} == {
            ("AAA", 2000, 5.0, 1, "2020-02-01"), ("BBB", 2000, 2.0, 1, "2020-01-01")}
    assert len(calls) == 7


def test_totals_take_merged_records_as_they_are(spark):
    codes = spark.createDataFrame([(1, "AAA", "Aland", "C", "s", False)], "country_id bigint, code string, name string, continent string, sub_region string, is_aggregate boolean")
    units = spark.createDataFrame([("MtCO2", "co2_mass", "MtCO2", 1.0, 0.0)], "unit string, quantity string, base_unit string, scale double, offset double")
    records = jobs.deduplicated(made_up_facts(spark, [(1, "Aland", 2000, 1.0, 1, "2020-01-05")]), codes).localCheckpoint()
    stored = spark.createDataFrame([], history.TOTALS)
    totals = history.refreshed_totals(records, stored, history.touched_pairs(records, "2020-01", codes), "2020-01", codes, units)
    assert [(r.code, r.year, r.total_mtco2, r.facts) for r in totals.collect()] == [("AAA", 2000, 1.0, 1)]
    # They hold one row per emission key, so no revisions are compared again.
    assert "max(struct(" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_recovered_units_match_sql(spark, data_dir, odd_dir, duck, duck_odd):
    for folder, con in ((data_dir, duck), (odd_dir, duck_odd)):
        assert_same_rows(units.recover_unknown_units(spark, folder), con, sql.RECOVER_UNKNOWN_UNITS_SQL)
