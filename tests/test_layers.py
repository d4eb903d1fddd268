"""The layered refresh: seven tables, whole replacement, and reruns."""

from pyspark.sql import functions as F

from thermocline.plans.layers import jobs
from thermocline.plans.layers.statements import LAYERED_REFRESH_SQL, SILVER_NULL_PROFILES_SQL
from thermocline.plans.panels.jobs import refine_wide
from thermocline.sources.layers import read_table
from thermocline.sources.tables import load_table
from tests.compare import assert_same_rows


def test_counts_match_sql(spark, data_dir, duck):
    assert_same_rows(jobs.layered_refresh(spark, data_dir), duck, LAYERED_REFRESH_SQL)


def test_null_profiles_match_sql(spark, data_dir, duck):
    assert_same_rows(jobs.silver_null_profiles(spark, data_dir).select("table_name", "column_name", "rows", "nulls"), duck, SILVER_NULL_PROFILES_SQL)


def stored_rows(spark, root):
    """All rows of every table; sums may differ in their last digits."""
    return {f"{layer}/{name}": sorted((tuple(f"{x:.9g}" if isinstance(x, float) else x for x in row)
                                       for row in read_table(spark, root, layer, name).collect()), key=str)
            for layer, name in jobs.LAYER_TABLES}


def test_rerun_after_partial_run_gives_same_tables(spark, data_dir, tmp_path):
    root = str(tmp_path / "lake")
    panels = load_table(spark, data_dir, "panel_lines")
    series = load_table(spark, data_dir, "series_lines")
    jobs.refresh(spark, panels, series, root)
    first = stored_rows(spark, root)
    # A stopped run: only the first stage ran again, on fewer files.
    from thermocline.plans.panels.jobs import run_ingest
    partial = panels.where(F.col("file_path") < F.lit(sorted(r[0] for r in panels.select("file_path").distinct().collect())[1]))
    run_ingest(spark, partial, root)
    jobs.refresh(spark, panels, series, root)
    assert stored_rows(spark, root) == first


def test_refine_has_no_shuffle(spark, data_dir, tmp_path):
    root = str(tmp_path / "lake2")
    from thermocline.plans.panels.jobs import run_ingest
    run_ingest(spark, load_table(spark, data_dir, "panel_lines"), root)
    plan = refine_wide(read_table(spark, root, "silver", "emissions"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
