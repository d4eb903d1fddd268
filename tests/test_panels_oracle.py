"""Panel reports against their SQL statements, on regular and odd tables."""

import pytest

from thermocline.plans.panels import jobs
from thermocline.plans.panels import statements as sql
from tests.compare import assert_same_rows

REPORTS = [
    "sanitize_panel_headers",
    "ingest_emission_panels",
    "refine_emissions",
    "publish_country_totals",
    "top_emitters",
    "emissions_trend",
    "panel_quality_scorecard",
    "interpolate_emission_gaps",
]


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql(spark, data_dir, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck, getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["ingest_emission_panels", "refine_emissions", "publish_country_totals"])
def test_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_odd, getattr(sql, name.upper() + "_SQL"))


def test_repeated_years_go_before_lines_are_split_by_country(spark, data_dir):
    plan = jobs.interpolate_emission_gaps(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert keys and not any("Country" in k for k in keys)
