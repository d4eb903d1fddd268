"""Panel values in MtCO2 and their reconciliation with the fact totals."""

import pytest

from thermocline.plans.panels import reconcile
from thermocline.plans.panels import statements as sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["panel_emissions_mtco2", "panel_fact_reconciliation"])
def test_matches_sql(spark, data_dir, duck, name):
    assert_same_rows(getattr(reconcile, name)(spark, data_dir), duck, getattr(sql, name.upper() + "_SQL"))


def test_every_panel_file_names_a_unit(spark, data_dir):
    from thermocline.sources.tables import load_table

    lines = load_table(spark, data_dir, "panel_lines")
    units = reconcile.preamble_units(lines, load_table(spark, data_dir, "unit_factors"))
    assert units.count() == lines.select("file_path").distinct().count()
