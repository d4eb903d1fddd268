"""Operators and jobs on small built inputs with known answers.

All sample rows here are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from thermocline.operators.clean import drop_all_zero_rows, fill_nulls, sanitized_names
from thermocline.operators.quality import null_counts
from thermocline.operators.reshape import row_total
from thermocline.plans.feed.jobs import classify_messages
from thermocline.plans.panels.jobs import (
    country_totals,
    country_totals_long,
    emission_values,
    line_values,
    panel_headers,
    refine_wide,
    refined_totals,
    run_ingest,
    run_refine,
    wide_emissions,
)
from thermocline.plans.series.jobs import anomaly_records, observed, yearly_means, zero_filled

# Made-up wide panel file.
PANEL = """Invented yearly totals
,Northland,"Isle, East",Côte-Sud
2001,10,2.5,
2002,12,n/a,4
2003,0,0,0
2004,,,
2005,5,-5,0
2006,8,4,4
,1,1,1
Footnote,,,"""

# Made-up monthly series file.
SERIES = """# Title: Invented monthly series
# Units: Kelvin
# Base Period: 1971-1990
# Missing: -999
Date,Anomaly
200101,-0.50
200102,2.00
200103,-999
200201,1.00
200202,
200203,1.00
200204,-999.00"""


def lines_df(spark, text, path):
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(text.split("\n"))],
        "file_path string, line_no int, line string")


def test_panel_ingest_names_and_rows(spark):
    lines = lines_df(spark, PANEL, "a.csv")
    names = panel_headers(lines).first()["names"]
    assert names == ["Year", "Northland", "Isle__East", "Côte_Sud"]
    values = emission_values(lines)
    assert values.select("line_no").distinct().count() == 7
    assert values.where("Year = 'Footnote'").count() == 3


def test_panel_refine_and_totals(spark):
    lines = lines_df(spark, PANEL, "a.csv")
    per_line = line_values(lines)
    totals = {r.Year: r.Total_Emissions for r in refined_totals(per_line).collect()}
    assert totals == {"2001": 12.5, "2002": 16.0, "2005": 0.0, "2006": 16.0}
    countries = {r.Country: r.Total_Emissions for r in country_totals_long(per_line, panel_headers(lines)).collect()}
    assert countries == {"Northland": 35.0, "Côte_Sud": 8.0, "Isle__East": 1.5}
    assert sum(countries.values()) == sum(totals.values()) == 44.5


def test_wide_refine_matches_long_refine(spark):
    lines = lines_df(spark, PANEL, "a.csv")
    per_line = line_values(lines)
    wide = wide_emissions(per_line, ["Northland", "Isle__East", "Côte_Sud"])
    refined = {r.Year: r.Total_Emissions for r in refine_wide(wide).collect()}
    assert refined == {r.Year: r.Total_Emissions for r in refined_totals(per_line).collect()}


def test_country_totals_keep_exact_names(spark, tmp_path):
    # Made-up files: names that differ by case alone, and a country named like the line total.
    lines = lines_df(spark, "x\n,World,Total_Emissions\n2001,7,100", "a.csv").union(lines_df(spark, "x\n,world\n2001,5", "b.csv"))
    run_ingest(spark, lines, str(tmp_path))
    gold = run_refine(spark, str(tmp_path))
    assert {r.source_file: r.Total_Emissions for r in gold.collect()} == {"a.csv": 107.0, "b.csv": 5.0}
    wide = {r.Country: r.Total_Emissions for r in country_totals(gold).collect()}
    assert wide == {"World": 7.0, "world": 5.0, "Total_Emissions": 100.0}
    assert wide == {r.Country: r.Total_Emissions for r in country_totals_long(line_values(lines), panel_headers(lines)).collect()}


def test_panels_without_countries_refine_to_nothing(spark, tmp_path):
    run_ingest(spark, lines_df(spark, "x\nYear\n2001", "a.csv"), str(tmp_path))
    gold = run_refine(spark, str(tmp_path))
    assert (gold.count(), country_totals(gold).count()) == (0, 0)


def test_header_collisions_and_blanks(spark):
    lines = lines_df(spark, 'x\n,A.B,a-b,,Year,"a_b"\n1,1,2,3,4,5', "b.csv")
    names = panel_headers(lines).first()["names"]
    assert names == ["Year", "A_B", "a_b_2", "_c3", "Year_2", "a_b_3"]
    assert sanitized_names(["", "A.B", "a-b", " ", "year"], first="Year") == ["Year", "A_B", "a_b_2", "_c3", "year_2"]


def test_sanitizing_twice_changes_nothing(spark):
    lines = lines_df(spark, PANEL, "a.csv")
    names = panel_headers(lines).first()["names"]
    again = lines_df(spark, "p\n," + ",".join(names[1:]) + "\n1,1,1,1", "c.csv")
    assert panel_headers(again).first()["names"] == names


def test_series_ingest_keeps_first_record_and_codes(spark):
    recs = anomaly_records(lines_df(spark, SERIES, "s.csv"))
    assert recs.count() == 7
    profile = null_counts(recs.select("Temperature_Anomaly", "Year", "Month")).first()
    assert (profile.Temperature_Anomaly, profile.Year, profile.Month) == (3, 0, 0)
    filled = zero_filled(recs).agg(F.avg("Temperature_Anomaly")).first()[0]
    assert filled == pytest.approx(0.5)
    kept = observed(recs).agg(F.avg("Temperature_Anomaly")).first()[0]
    assert kept == pytest.approx(0.875)
    yearly = {r.Year: r.mean_anomaly for r in yearly_means(recs).collect()}
    assert yearly == {2001: pytest.approx(0.75), 2002: pytest.approx(1.0)}


def test_series_month_13_and_bad_dates(spark):
    recs = anomaly_records(lines_df(spark, "Date,Anomaly\n200113,0.5\n19x001, 1.25 \n2001", "t.csv")).collect()
    assert [(r.Year, r.Month, r.Temperature_Anomaly) for r in recs] == [(2001, 13, 0.5), (None, 1, 1.25), (2001, None, None)]


def test_thousand_measure_columns(spark):
    cols = [f"c{i}" for i in range(1000)]
    df = spark.createDataFrame([tuple([1.0] * 1000), tuple([0.0] * 1000)], ",".join(f"{c} double" for c in cols))
    out = row_total(drop_all_zero_rows(df, cols), cols, "total").select("total").collect()
    assert [r.total for r in out] == [1000.0]
    with pytest.raises(ValueError):
        row_total(df, [], "total")


def test_fill_and_nan(spark):
    df = spark.createDataFrame([(float("nan"), None, "x")], "a double, b double, s string")
    assert null_counts(df).first().asDict() == {"a": 0, "b": 1, "s": 0}
    assert tuple(fill_nulls(df, 0.0).first()) == (0.0, 0.0, "x")


def test_message_reasons(spark):
    ts = dt.datetime(2024, 1, 1)
    # Made-up payloads covering each rejection reason.
    payloads = [
        (None, "empty"), ("   ", "empty"), ('{"reading_id": 1, "station"', "malformed"), ("[1, 2]", "malformed"),
        ('{"reading_id": 2, "observed_at": "2024-01-01T00:00:00Z", "variable": "air_temp", "value": 1, "unit": "degC"}',
         "missing_field"),
        ('{"reading_id": 3, "station": "ws-1", "observed_at": "2024-01-01T00:00:00Z", "variable": "air_temp", '
         '"value": null, "unit": "degC"}', "missing_field"),
        ('{"reading_id": 4, "station": "ws-1", "observed_at": "2024-01-01T00:00:00Z", "variable": "air_temp", '
         '"value": "abc", "unit": "degC"}', "bad_value"),
        ('{"reading_id": "5", "station": "ws-1", "observed_at": "2024-01-01T00:00:00Z", "variable": "air_temp", '
         '"value": 1, "unit": "degC"}', "bad_value"),
        ('{"reading_id": 6, "station": "ws-1", "observed_at": "01/01/2024", "variable": "air_temp", '
         '"value": 1, "unit": "degC"}', "bad_timestamp"),
        ('{"reading_id": 7, "station": " ws-1 ", "observed_at": "2024-01-01 05:00:00", "variable": "air_temp", '
         '"value": " 1.5 ", "unit": "degC", "qc": "ok"}', None),
    ]
    feed = spark.createDataFrame([(0, i, p, ts) for i, (p, _) in enumerate(payloads)],
                                 "partition int, msg_offset bigint, payload string, broker_ts timestamp")
    got = {r.msg_offset: r for r in classify_messages(feed).collect()}
    assert [got[i].reason for i in range(len(payloads))] == [r for _, r in payloads]
    valid = got[len(payloads) - 1]
    assert (valid.station, valid.value, valid.observed_at) == ("WS-1", 1.5, dt.datetime(2024, 1, 1, 5))


def test_read_csv_skips_lines_per_file(spark, tmp_path):
    from thermocline.sources.formats import read_csv

    for i in range(2):
        (tmp_path / f"s{i}.csv").write_text(SERIES + "\n", encoding="utf-8")
    rows = read_csv(spark, str(tmp_path), skip=4)
    assert rows.columns == ["Date", "Anomaly"]
    assert rows.count() == 14
    assert dict(rows.dtypes) == {"Date": "int", "Anomaly": "double"}
    # Skipping one line too many turns the first record into the header.
    assert read_csv(spark, str(tmp_path), skip=5).count() == 12


def test_cluster_sessions_need_a_shared_folder():
    from thermocline.session import private_folder

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        private_folder("yarn")


def test_read_csv_comment_lines(spark, tmp_path):
    from thermocline.sources.formats import read_csv

    (tmp_path / "c.csv").write_text(SERIES + "\n", encoding="utf-8")
    assert read_csv(spark, str(tmp_path / "c.csv"), comment="#").count() == 7


def test_standardize_units_with_and_without_offset(spark):
    from thermocline.operators.clean import standardize_units

    factors = spark.createDataFrame([("degF", 5 / 9, -160 / 9), ("degC", 1.0, 0.0)], "unit string, scale double, offset double")
    df = spark.createDataFrame([(212.0, "degF"), (9.0, "degF"), (1.0, "mystery")], "v double, u string")
    absolute = [r.value_base for r in standardize_units(df, "v", "u", factors).orderBy("v").collect()]
    assert absolute[0] is None and absolute[1] == pytest.approx(-12.7777777) and absolute[2] == pytest.approx(100.0)
    diff = [r.value_base for r in standardize_units(df, "v", "u", factors, with_offset=False).orderBy("v").collect()]
    assert diff[1] == pytest.approx(5.0)


def test_copy_detection_is_exact(spark):
    from thermocline.plans.series.jobs import exact_copies

    # Made-up files: b copies a exactly; c has the same lines in another order.
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), ("b", 2, "y"), ("c", 1, "y"), ("c", 2, "x")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    pairs = spark.createDataFrame([("b", "a"), ("c", "a")], "source_file string, candidate string")
    assert [tuple(r) for r in exact_copies(lines, pairs).collect()] == [("b", "a")]
