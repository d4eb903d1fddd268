"""End to end: two folders of raw CSV files in, the seven layer tables out.

The file contents are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from thermocline import stages
from thermocline.sources.layers import read_table
from tests.test_units import PANEL, SERIES


@pytest.fixture()
def landed(tmp_path):
    em = tmp_path / "emissions"
    an = tmp_path / "anomalies"
    em.mkdir()
    an.mkdir()
    (em / "panel one.csv").write_text(PANEL + "\n", encoding="utf-8")
    (an / "series.csv").write_text(SERIES + "\n", encoding="utf-8")
    return str(em), str(an), str(tmp_path / "lake")


def test_seven_tables(spark, landed):
    em, an, root = landed
    counts = stages.run(spark, em, an, root)
    assert counts == {
        "silver/emissions": 7, "silver/temperature_anomalies": 7,
        "gold/emissions_transformed": 4, "gold/temperature_anomalies_transformed": 7,
        "gold/analysis_emissions": 4, "gold/analysis_temperature_anomalies": 7,
        "gold/total_emissions_by_country": 3,
    }
    silver = read_table(spark, root, "silver", "emissions")
    assert silver.columns == ["source_file", "line_no", "Year", "Côte_Sud", "Isle__East", "Northland"]
    assert silver.select("source_file").distinct().first()[0] == "panel one.csv"
    totals = {r.Country: (r.Total_Emissions, r.rank) for r in
              read_table(spark, root, "gold", "total_emissions_by_country").collect()}
    assert totals == {"Northland": (35.0, 1), "Côte_Sud": (8.0, 2), "Isle__East": (1.5, 3)}


def test_summary_rows(spark, landed):
    em, an, _ = landed
    emissions = stages.refine_emissions(stages.ingest_emissions(spark, em))
    anomalies = stages.refine_anomalies(stages.ingest_anomalies(spark, an))
    rows = {r.Metric: (r.Year, r.Value) for r in stages.summary_report(emissions, anomalies).collect()}
    assert rows["average_emissions"] == (None, pytest.approx(11.125))
    assert rows["max_emissions"] == ("2002", 16.0)
    assert rows["min_emissions"] == ("2005", 0.0)
    assert rows["average_anomaly"] == (None, pytest.approx(0.5))
    assert rows["max_anomaly"] == ("2001", 2.0)
    assert rows["min_anomaly"] == ("2001", -0.5)


def test_empty_input_gives_null_average_and_no_extremes(spark):
    empty_e = spark.createDataFrame([], "source_file string, Year string, Total_Emissions double")
    empty_a = spark.createDataFrame([], "source_file string, Year int, Temperature_Anomaly double")
    rows = stages.summary_report(empty_e, empty_a).collect()
    assert sorted((r.Metric, r.Value) for r in rows) == [("average_anomaly", None), ("average_emissions", None)]


def test_trend_points_and_forecast(spark, landed):
    em, _, _ = landed
    refined = stages.refine_emissions(stages.ingest_emissions(spark, em))
    assert [tuple(r) for r in stages.emissions_trend(refined).collect()] == [
        (2001, 12.5), (2002, 16.0), (2005, 0.0), (2006, 16.0)]
    line = spark.createDataFrame([("a", y, 2.0 * y + 1) for y in range(2000, 2010)], "k string, year int, v double")
    out = stages.forecast_trend(line, ["k"], "year", "v", 2).orderBy("year").collect()
    assert [(r.year, r.predicted_v) for r in out] == [(2010, pytest.approx(4021.0)), (2011, pytest.approx(4023.0))]
    assert out[0].slope == pytest.approx(2.0)


def test_crlf_files_parse_like_lf_files(spark, tmp_path):
    em, an = tmp_path / "em", tmp_path / "an"
    em.mkdir()
    an.mkdir()
    (em / "p.csv").write_bytes((PANEL.replace("\n", "\r\n") + "\r\n").encode("utf-8"))
    (an / "s.csv").write_bytes((SERIES.replace("\n", "\r\n") + "\r\n").encode("utf-8"))
    wide = stages.ingest_emissions(spark, str(em))
    assert wide.columns == ["source_file", "line_no", "Year", "Côte_Sud", "Isle__East", "Northland"]
    totals = {r.Year: r.Total_Emissions for r in stages.refine_emissions(wide).collect()}
    assert totals == {"2001": 12.5, "2002": 16.0, "2005": 0.0, "2006": 16.0}
    recs = stages.ingest_anomalies(spark, str(an))
    assert recs.count() == 7 and recs.where("Temperature_Anomaly IS NULL").count() == 3


def test_degenerate_files(spark, tmp_path):
    em, an = tmp_path / "em", tmp_path / "an"
    em.mkdir()
    an.mkdir()
    # Made-up files: header only, no measure columns, metadata only, empty.
    (em / "header_only.csv").write_text("preamble\n,A,B\n", encoding="utf-8")
    (em / "no_measures.csv").write_text("preamble\n\n1990\n1991\n", encoding="utf-8")
    (em / "one_line.csv").write_text("preamble\n,A\n2000,5\n", encoding="utf-8")
    (em / "empty.csv").write_text("", encoding="utf-8")
    (an / "meta_only.csv").write_text("# Title: T\n# Units: Kelvin\nDate,Anomaly\n", encoding="utf-8")
    (an / "empty.csv").write_text("", encoding="utf-8")
    wide = stages.ingest_emissions(spark, str(em))
    assert [(r.source_file, r.Year, r.A) for r in wide.where(F.col("source_file") == "one_line.csv").collect()] == [
        ("one_line.csv", "2000", 5.0)]
    refined = stages.refine_emissions(wide).collect()
    assert [(r.Year, r.Total_Emissions) for r in refined] == [("2000", 5.0)]
    assert stages.ingest_anomalies(spark, str(an)).count() == 0
