"""Feed reports against their SQL statements."""

import pytest

from thermocline.plans.feed import activity, grid, jobs, neighbours
from thermocline.plans.feed import statements as sql
from tests.compare import assert_same_rows

REPORTS = [
    "read_json_feed",
    "quarantine_bad_feed_messages",
    "dedup_feed_readings",
    "standardize_reading_units",
    "implausible_readings",
    "station_hourly_means",
    "station_daily_stats",
    "station_reporting_gaps",
    "late_reading_report",
    "feed_partition_report",
    "country_daily_temperature",
    "station_daily_anomaly",
    "station_temperature_trend",
    "feed_field_presence",
    "write_partitioned_readings",
]


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql(spark, data_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck, getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["read_json_feed", "quarantine_bad_feed_messages", "dedup_feed_readings",
                                  "feed_partition_report", "station_reporting_gaps"])
def test_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_odd, getattr(sql, name.upper() + "_SQL"))


def test_neighbour_check_matches_sql(spark, data_dir, odd_dir, duck, duck_odd):
    for folder, con in ((data_dir, duck), (odd_dir, duck_odd)):
        assert_same_rows(neighbours.station_neighbour_check(spark, folder), con, sql.STATION_NEIGHBOUR_CHECK_SQL)


def test_grid_matches_sql(spark, data_dir, odd_dir, duck, duck_odd):
    for folder, con in ((data_dir, duck), (odd_dir, duck_odd)):
        assert_same_rows(grid.gridded_daily_temperature(spark, folder), con, sql.GRIDDED_DAILY_TEMPERATURE_SQL)


def test_cells_at_edges_and_poles(spark):
    places = [(90.0, 180.0), (-90.0, -180.0), (5.0, 0.0), (-0.1, 179.9), (float("nan"), 1.0), (1.0, None), (91.0, 0.0)]
    rows = grid.with_cells(spark.createDataFrame(places, "latitude double, longitude double")).collect()
    assert [(r.south_lat, r.west_lon) for r in rows] == [(85, -180), (-90, -180), (5, 0), (-5, 175)]


def test_station_counts_come_near_exact_ones(spark, data_dir, odd_dir, duck, duck_odd):
    for folder, con in ((data_dir, duck), (odd_dir, duck_odd)):
        exact = {r[:4]: r[4] for r in con.sql(sql.ACTIVE_STATIONS_SQL).fetchall()}
        found = {tuple(r)[:4]: r[4] for r in activity.active_station_rollup(spark, folder).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
