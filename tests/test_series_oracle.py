"""Anomaly-series reports against their SQL statements."""

import pytest

from thermocline.plans.series import jobs
from thermocline.plans.series import statements as sql
from tests.compare import assert_same_rows

REPORTS = [
    "ingest_anomaly_series",
    "refine_anomalies",
    "anomaly_trend",
    "drop_missing_anomalies",
    "yearly_mean_anomaly",
    "decade_trend",
    "monthly_climatology",
    "warmest_month_per_year",
    "rolling_12_month_anomaly",
    "record_warm_years",
    "extreme_anomaly_months",
    "standardize_anomaly_units",
    "forecast_anomaly_trend",
    "series_coverage_report",
    "warm_month_streaks",
    "harmonize_anomaly_series",
]


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql(spark, data_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck, getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["ingest_anomaly_series", "rolling_12_month_anomaly", "series_coverage_report"])
def test_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_odd, getattr(sql, name.upper() + "_SQL"))
