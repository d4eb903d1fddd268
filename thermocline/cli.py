"""Run one report from the command line and write (or show) its rows.

    python -m thermocline.cli list
    python -m thermocline.cli run top_emitters --data /path/to/tables [--out /path/out] [--show 20]
"""

from __future__ import annotations

import argparse
import importlib

from thermocline.session import build_session

# Report name -> module that defines it (the function has the report's name).
REPORT_MODULES = {
    "thermocline.plans.panels.jobs": [
        "ingest_emission_panels", "refine_emissions", "publish_country_totals", "top_emitters",
        "emissions_trend", "sanitize_panel_headers", "panel_quality_scorecard"],
    "thermocline.plans.panels.reconcile": ["panel_emissions_mtco2", "panel_fact_reconciliation"],
    "thermocline.plans.series.jobs": [
        "ingest_anomaly_series", "refine_anomalies", "anomaly_trend", "drop_missing_anomalies",
        "yearly_mean_anomaly", "decade_trend", "monthly_climatology", "warmest_month_per_year",
        "rolling_12_month_anomaly", "record_warm_years", "extreme_anomaly_months", "standardize_anomaly_units",
        "forecast_anomaly_trend", "series_coverage_report", "harmonize_anomaly_series"],
    "thermocline.plans.series.model": ["train_anomaly_regressor", "anomaly_model_report"],
    "thermocline.plans.facts.jobs": [
        "resolve_country_labels", "dedup_emission_records", "standardize_emission_units", "emissions_by_sector",
        "sector_share_by_year", "star_schema_facts", "regional_rollup", "country_rank_per_year",
        "cumulative_emissions", "emission_share_of_world", "year_over_year_emission_change",
        "top_emitters_per_continent", "forecast_emission_trend", "orphan_country_labels",
        "provider_quality_report", "revision_changes", "null_profile", "verify_written_table",
        "wide_emission_panel", "upsert_emission_records"],
    "thermocline.plans.series.breaks": ["anomaly_trend_breaks"],
    "thermocline.plans.series.seasonal": ["forecast_monthly_anomaly"],
    "thermocline.plans.facts.suggestions": ["suggest_country_codes"],
    "thermocline.plans.facts.units": ["recover_unknown_units"],
    "thermocline.plans.facts.history": ["emission_record_history", "incremental_gold_totals"],
    "thermocline.plans.disasters.jobs": [
        "standardize_event_dates", "dedup_disaster_events", "disaster_occurrence_map",
        "disaster_impact_by_type_year"],
    "thermocline.plans.feed.jobs": [
        "read_json_feed", "quarantine_bad_feed_messages", "dedup_feed_readings", "standardize_reading_units",
        "implausible_readings", "station_hourly_means", "station_daily_stats", "station_reporting_gaps",
        "late_reading_report", "feed_partition_report", "country_daily_temperature", "station_daily_anomaly",
        "station_temperature_trend", "approx_reading_quantiles", "approx_distinct_stations_per_country",
        "approx_top_stations", "feed_field_presence", "write_partitioned_readings"],
    "thermocline.plans.disasters.episodes": ["disaster_episodes"],
    "thermocline.plans.feed.neighbours": ["station_neighbour_check"],
    "thermocline.plans.feed.grid": ["gridded_daily_temperature"],
    "thermocline.plans.feed.activity": ["active_station_rollup"],
    "thermocline.plans.crossdomain.jobs": [
        "join_emissions_anomaly", "emissions_anomaly_correlation", "disaster_vs_anomaly_by_country",
        "country_coverage_matrix", "summary_report", "climate_fact_table"],
    "thermocline.plans.layers.jobs": ["layered_refresh"],
    "thermocline.plans.layers.release": ["publish_dashboard_release"],
}


def report(name: str):
    for module, names in REPORT_MODULES.items():
        if name in names:
            return getattr(importlib.import_module(module), name)
    raise SystemExit(f"unknown report {name!r}; see `list`")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="thermocline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("report")
    run.add_argument("--data", required=True, help="folder with one Parquet dataset per source table")
    run.add_argument("--out", help="write the report here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for names in REPORT_MODULES.values():
            for name in names:
                print(name)
        return
    spark = build_session(args.master)
    df = report(args.report)(spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
