"""Physical plan shapes that matter at scale."""

from thermocline.plans.facts import jobs as facts
from thermocline.plans.feed import jobs as feed
from thermocline.plans.panels import jobs as panels
from thermocline.plans.series import jobs as series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, data_dir):
    for df in (panels.ingest_emission_panels(spark, data_dir), series.rolling_12_month_anomaly(spark, data_dir),
               facts.regional_rollup(spark, data_dir), feed.station_reporting_gaps(spark, data_dir)):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p and "ExistingRDD" not in p


def test_wide_lines_are_not_broadcast(spark, data_dir):
    p = plan(panels.ingest_emission_panels(spark, data_dir))
    assert "SortMergeJoin" in p and "BroadcastHashJoin" not in p


def test_top_k_is_take_ordered(spark, data_dir):
    assert "TakeOrderedAndProject" in plan(panels.top_emitters(spark, data_dir))


def test_latest_per_key_aggregates_map_side(spark, data_dir):
    p = plan(facts.dedup_emission_records(spark, data_dir))
    assert "partial_max" in p and "Window" not in p


def test_first_copy_aggregates_map_side(spark, data_dir):
    p = plan(feed.dedup_feed_readings(spark, data_dir))
    assert "partial_min" in p and "Window" not in p


def test_feed_scan_reads_needed_columns_only(spark, data_dir):
    p = plan(feed.dedup_feed_readings(spark, data_dir))
    assert "msg_key" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_emission_reports_leave_free_text_in_the_table(spark, data_dir):
    for report in (facts.regional_rollup, facts.emissions_by_sector, facts.forecast_emission_trend):
        scans = [x.split("\n")[0] for x in plan(report(spark, data_dir)).split("ReadSchema:")[1:]]
        assert any("record_id" in x for x in scans)
        assert not any(name in x for x in scans for name in ("notes", "gas", "provider"))


def test_header_scan_pushes_line_filter(spark, data_dir):
    p = plan(panels.sanitize_panel_headers(spark, data_dir))
    assert "EqualTo(line_no,2)" in p


def test_rolling_window_uses_aggregation_not_window(spark, data_dir):
    p = plan(series.rolling_12_month_anomaly(spark, data_dir))
    assert "Window" not in p
