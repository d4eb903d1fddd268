"""Properties: idempotent cleaning, consistent totals, partition-count independence."""

import datetime as dt
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermocline.operators.clean import drop_all_zero_rows, fill_nulls, sanitized_names
from thermocline.operators.reshape import column_totals, row_total
from thermocline.plans.panels.jobs import country_totals_long, line_values, panel_headers, refined_totals
from thermocline.plans.series.jobs import anomaly_records, yearly_means

NAME_CHARS = string.ascii_letters + string.digits + " .-_,&()éÔ"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=NAME_CHARS, max_size=8), min_size=1, max_size=12))
def test_sanitizing_is_idempotent_and_unique(names):
    once = sanitized_names([""] + names, first="Year")
    assert sanitized_names(once, first="Year") == once
    assert len({n.lower() for n in once}) == len(once)


values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32),
                   st.integers(-5, 5).map(float))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, values, values), min_size=1, max_size=12))
def test_fill_and_drop_are_idempotent_and_totals_agree(spark, rows):
    cols = ["a", "b", "c"]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    once = drop_all_zero_rows(fill_nulls(df, 0.0), cols)
    twice = drop_all_zero_rows(fill_nulls(once, 0.0), cols)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    by_row = row_total(once, cols, "t").agg(F.sum("t")).first()[0] or 0.0
    by_col = sum(v or 0.0 for v in column_totals(once, cols).first())
    assert abs(by_row - by_col) <= 1e-6 * max(1.0, abs(by_row))


def test_panel_results_do_not_depend_on_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/panel_lines.parquet")
    def run(df):
        per_line = line_values(df)
        totals = sorted((r.Country, round(r.Total_Emissions, 6)) for r in
                        country_totals_long(per_line, panel_headers(df)).collect())
        refined = sorted((r.source_file, r.line_no, round(r.Total_Emissions, 6)) for r in
                         refined_totals(per_line).collect())
        return totals, refined
    assert run(lines) == run(lines.repartition(13)) == run(lines.coalesce(1))


def test_row_and_column_totals_of_panels_agree(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/panel_lines.parquet")
    per_line = line_values(lines)
    rows = refined_totals(per_line).agg(F.sum("Total_Emissions")).first()[0]
    cols = country_totals_long(per_line, panel_headers(lines)).agg(F.sum("Total_Emissions")).first()[0]
    assert abs(rows - cols) <= 1e-9 * abs(rows)


def test_series_results_do_not_depend_on_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/series_lines.parquet")
    def run(df):
        return sorted((r.source_file, r.Year, round(r.mean_anomaly, 9), r.months)
                      for r in yearly_means(anomaly_records(df)).collect())
    assert run(lines) == run(lines.repartition(11, "line_no"))


CELL_CHARS = string.ascii_letters + string.digits + ' ,"-.éÖ&()'


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(alphabet=CELL_CHARS, max_size=6), min_size=1, max_size=6), min_size=1, max_size=20))
def test_csv_cells_round_trip_python_csv_writer(spark, rows):
    import csv
    import io

    from thermocline.functions.text import csv_cells

    lines = []
    for cells in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(cells)
        lines.append((buf.getvalue(), cells))
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.cells) for r in df.select("i", csv_cells(F.col("line")).alias("cells")).collect()}
    for i, (_, cells) in enumerate(lines):
        assert got[i] == cells
