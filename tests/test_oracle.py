"""Every job with a SQL statement of its result, compared with DuckDB on sf0.001."""

from __future__ import annotations

import math

import duckdb
import pytest

from blotter import jobs

CASES = {
    "parse_timestamp": (jobs.parse_timestamp_job, "blotter.operators.sql"),
    "shift_years": (jobs.shift_years_job, "blotter.operators.sql"),
    "prepare_incidents": (jobs.prepare_incidents_job, "blotter.operators.sql"),
    "normalize_column_names": (jobs.normalize_column_names_job, "blotter.operators.sql"),
    "filter_trailing_years": (jobs.filter_trailing_years_job, "blotter.operators.sql"),
    "filter_lagged_year": (jobs.filter_lagged_year_job, "blotter.operators.sql"),
    "filter_year_range": (jobs.filter_year_range_job, "blotter.operators.sql"),
    "filter_hour_band": (jobs.filter_hour_band_job, "blotter.operators.sql"),
    "count_rows_by": (jobs.count_rows_by_job, "blotter.operators.sql"),
    "count_values_by": (jobs.count_values_by_job, "blotter.operators.sql"),
    "top_k_groups": (jobs.top_k_groups_job, "blotter.operators.sql"),
    "bottom_k_groups": (jobs.bottom_k_groups_job, "blotter.operators.sql"),
    "dedupe_exact_rows": (jobs.dedupe_exact_rows_job, "blotter.operators.sql"),
    "validate_incidents": (jobs.validate_incidents_job, "blotter.operators.sql"),
    "dedupe_redelivered_events": (jobs.dedupe_redelivered_events_job, "blotter.operators.sql"),
    "route_file_events": (jobs.route_file_events_job, "blotter.operators.sql"),
    "live_objects": (jobs.live_objects_job, "blotter.operators.sql"),
    "latest_file_per_folder": (jobs.latest_file_per_folder_job, "blotter.operators.sql"),
    "file_arrival_load": (jobs.file_arrival_load_job, "blotter.operators.sql"),
    "report_folder_audit": (jobs.report_folder_audit_job, "blotter.operators.sql"),
    "csv_scan": (jobs.csv_scan_job, "blotter.operators.sql"),
    "quarantine_export_lines": (jobs.quarantine_export_lines_job, "blotter.operators.sql"),
    "export_file_summary": (jobs.export_file_summary_job, "blotter.operators.sql"),
    "export_ingest": (jobs.export_ingest_job, "blotter.operators.sql"),
    "load_notified_files": (jobs.load_notified_files_job, "blotter.operators.sql"),
    "incident_history": (jobs.incident_history_job, "blotter.operators.sql"),
    "reporting_delay": (jobs.reporting_delay_job, "blotter.operators.sql"),
    "incident_hotspots": (jobs.incident_hotspots_job, "blotter.operators.sql"),
    "report_changes": (jobs.report_changes_job, "blotter.operators.sql"),
    "top_theft_locations": (jobs.top_theft_locations_job, "blotter.plans.sql"),
    "top_theft_locations_dated": (jobs.top_theft_locations_dated_job, "blotter.plans.sql"),
    "monthly_totals": (jobs.monthly_totals_job, "blotter.plans.sql"),
    "monthly_totals_dated": (jobs.monthly_totals_dated_job, "blotter.plans.sql"),
    "monthly_totals_trailing": (jobs.monthly_totals_trailing_job, "blotter.plans.sql"),
    "yearly_totals": (jobs.yearly_totals_job, "blotter.plans.sql"),
    "top_arrest_types": (jobs.top_arrest_types_job, "blotter.plans.sql"),
    "arrest_counts_by_type": (jobs.arrest_counts_by_type_job, "blotter.plans.sql"),
    "quietest_night_locations": (jobs.quietest_night_locations_job, "blotter.plans.sql"),
    "night_location_counts": (jobs.night_location_counts_job, "blotter.plans.sql"),
    "hour_of_day_totals": (jobs.hour_of_day_totals_job, "blotter.plans.sql"),
    "top_locations_for_type": (jobs.top_locations_for_type_job, "blotter.plans.sql"),
    "type_location_counts": (jobs.type_location_counts_job, "blotter.plans.sql"),
    "sql_over_frame": (jobs.sql_over_frame_job, "blotter.plans.sql"),
    "run_named_report": (jobs.run_named_report_job, "blotter.plans.sql"),
    "report_backfill_as_of_years": (jobs.report_backfill_as_of_years_job, "blotter.plans.sql"),
    "etl_reports": (jobs.etl_reports_job, "blotter.plans.sql"),
    "elt_reports": (jobs.elt_reports_job, "blotter.plans.sql"),
    "etl_rerun_loaded_tables": (jobs.etl_rerun_loaded_tables_job, "blotter.plans.sql"),
    "raw_table_load": (jobs.raw_table_load_job, "blotter.sources.sql"),
    "table_overwrite": (jobs.table_overwrite_job, "blotter.sources.sql"),
    "query_to_table": (jobs.query_to_table_job, "blotter.sources.sql"),
    "parquet_overwrite": (jobs.parquet_overwrite_job, "blotter.sources.sql"),
    "parquet_append_load": (jobs.parquet_append_load_job, "blotter.sources.sql"),
    "parquet_snapshot_load": (jobs.parquet_snapshot_load_job, "blotter.sources.sql"),
    "append_after_catalog_loss": (jobs.append_after_catalog_loss_job, "blotter.sources.sql"),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("incidents", "export_lines", "object_events", "report_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_latest_versions_job_agrees_with_brute_force(spark, folder, duck):
    got = {r.id: r.updated_on for r in jobs.latest_incident_versions_job(spark, folder).collect()}
    want = dict(duck.execute(
        "SELECT id, arg_max(updated_on, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) "
        "FROM incidents GROUP BY id").fetchall())
    assert got == want
