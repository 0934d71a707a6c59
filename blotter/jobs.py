"""Published jobs: one function per job, taking a session and a data folder.

Each function reads the input tables it needs from ``data_dir`` (Parquet
files named after the tables), runs the job over all of their rows and
returns the resulting DataFrame without collecting it.  Jobs that stand for
"now" take an ``as_of_year``; without one they read today's date once.  Jobs that write
folders, tables or checkpoints do so below the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_incident_time
from blotter.functions.filters import (hour_band, lagged_year, may_be_in_hour_band,
                                      raw_year_between, trailing_years, year_range)
from blotter.operators import (analysis, areas, counts, events, export_lines, nearby, quality, spellings,
                               trends)
from blotter.operators.prepare import normalize_column_names, prepare_incidents, shift_years
from blotter.plans import arrivals, backfill, ingest, pipelines, reports, restated, sql_reports
from blotter.session import new_database, new_work_dir
from blotter.sources import sinks
from blotter.sources.readers import (read_export_lines, read_incidents, read_object_events,
                                     read_table)
from blotter.streaming import file_loads

# The offence type the per-type location report is published for.
FEATURED_TYPE = "BATTERY"


SHIFT = 3


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_incidents(read_incidents(spark, data_dir), SHIFT)


def _prepared_years(spark: SparkSession, data_dir: str, lo: int, hi: int) -> DataFrame:
    """Prepared rows whose prepared year lies in ``lo..hi``, filtered at the scan."""
    raw = read_incidents(spark, data_dir).where(raw_year_between(lo, hi, SHIFT))
    return prepare_incidents(raw, SHIFT)


def _trailing(spark: SparkSession, data_dir: str, year: int, n: int = 3) -> DataFrame:
    return _prepared_years(spark, data_dir, year - n, year)


def _lagged(spark: SparkSession, data_dir: str, year: int, n: int = 5) -> DataFrame:
    return _prepared_years(spark, data_dir, year - n, year - n)


# -- preparation ---------------------------------------------------------------

def parse_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's date text beside its parsed timestamp."""
    df = read_incidents(spark, data_dir)
    return df.select("id", F.col("date").alias("date_text"),
                     parse_incident_time("date").alias("date"))


def shift_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's date and year moved three years later."""
    return shift_years(read_incidents(spark, data_dir), 3).select("id", "date", "year")


def normalize_column_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident columns, their positions and underscore names."""
    df = read_incidents(spark, data_dir)
    renamed = normalize_column_names(df).columns
    rows = [(i + 1, old, new) for i, (old, new) in enumerate(zip(df.columns, renamed))]
    return spark.createDataFrame(rows, "position int, name string, normalized string")


def prepare_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incident rows made report-ready."""
    return _prepared(spark, data_dir)


# -- filters -------------------------------------------------------------------

def filter_trailing_years_job(spark: SparkSession, data_dir: str,
                              as_of_year: int | None = None) -> DataFrame:
    """Rows of prepared years ``Y-3..Y``."""
    year = as_of_year or reports.current_year()
    return (_prepared_years(spark, data_dir, year - 3, year)
            .where(trailing_years("year", year, 3)).select("id", "year", "date"))


def filter_lagged_year_job(spark: SparkSession, data_dir: str,
                           as_of_year: int | None = None) -> DataFrame:
    """Rows of prepared year ``Y-5``."""
    year = as_of_year or reports.current_year()
    return (_prepared_years(spark, data_dir, year - 5, year - 5)
            .where(lagged_year("year", year, 5)).select("id", "year", "date"))


def filter_year_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of prepared years 2016..2019."""
    return (_prepared_years(spark, data_dir, 2016, 2019)
            .where(year_range("year", 2016, 2019)).select("id", "year", "date"))


def filter_hour_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose prepared time is 22:00:00 through 04:59:59."""
    return (_night_candidates(spark, data_dir).where(hour_band("date", 22, 4))
            .select("id", "year", "date"))


# -- grouped counts ------------------------------------------------------------

def count_rows_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per location."""
    return counts.count_rows_by(read_incidents(spark, data_dir), "location_description")


def count_values_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL offence types per location."""
    return counts.count_values_by(read_incidents(spark, data_dir), "location_description",
                                  "primary_type")


def top_k_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 offence types with most rows."""
    return counts.top_k_groups(read_incidents(spark, data_dir), "primary_type", 10)


def bottom_k_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 locations with fewest rows."""
    return counts.bottom_k_groups(read_incidents(spark, data_dir), "location_description", 15)


# -- reports -------------------------------------------------------------------

def top_theft_locations_job(spark: SparkSession, data_dir: str,
                            as_of_year: int | None = None) -> DataFrame:
    """Top theft locations, every row counted (extract-transform-load form)."""
    year = as_of_year or reports.current_year()
    return reports.top_theft_locations(_trailing(spark, data_dir, year), year)


def top_theft_locations_dated_job(spark: SparkSession, data_dir: str,
                                  as_of_year: int | None = None) -> DataFrame:
    """Top theft locations among rows with a usable date (raw-table form)."""
    year = as_of_year or reports.current_year()
    return reports.top_theft_locations(_trailing(spark, data_dir, year), year,
                                       require_date=True)


def monthly_totals_job(spark: SparkSession, data_dir: str,
                       as_of_year: int | None = None) -> DataFrame:
    """Monthly totals of prepared year ``Y-5``, no date as the NULL month."""
    year = as_of_year or reports.current_year()
    return reports.monthly_totals(_lagged(spark, data_dir, year), year)


def monthly_totals_dated_job(spark: SparkSession, data_dir: str,
                             as_of_year: int | None = None) -> DataFrame:
    """Monthly totals of prepared year ``Y-5`` among rows with a date."""
    year = as_of_year or reports.current_year()
    return reports.monthly_totals(_lagged(spark, data_dir, year), year,
                                  require_date=True)


def monthly_totals_trailing_job(spark: SparkSession, data_dir: str,
                                as_of_year: int | None = None) -> DataFrame:
    """Monthly totals pooled over prepared years ``Y-5..Y``."""
    year = as_of_year or reports.current_year()
    return reports.monthly_totals(_trailing(spark, data_dir, year, 5), year,
                                  trailing=True)


def yearly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per prepared year."""
    return reports.yearly_totals(_prepared(spark, data_dir))


def top_arrest_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 offence types with most arrests in prepared years 2016..2019."""
    return reports.top_arrest_types(_prepared_years(spark, data_dir, 2016, 2019))


def arrest_counts_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests per offence type in prepared years 2016..2019."""
    return reports.arrest_counts_by_type(_prepared_years(spark, data_dir, 2016, 2019))


def _night_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows that may fall in the night band, pre-checked on the raw text."""
    raw = read_incidents(spark, data_dir)
    return prepare_incidents(raw.where(may_be_in_hour_band("date", 22, 4)))


def quietest_night_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 locations with fewest night-time incidents."""
    return reports.quietest_night_locations(_night_candidates(spark, data_dir))


def night_location_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-time incidents per location."""
    return reports.night_location_counts(_night_candidates(spark, data_dir))


def hour_of_day_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour of the prepared date."""
    return reports.hour_of_day_totals(_prepared(spark, data_dir))


def top_locations_for_type_job(spark: SparkSession, data_dir: str,
                               as_of_year: int | None = None) -> DataFrame:
    """The 10 leading locations of the featured offence type."""
    year = as_of_year or reports.current_year()
    return reports.top_locations_for_type(_trailing(spark, data_dir, year), FEATURED_TYPE,
                                          year)


# -- SQL, named reports and backfills -----------------------------------------

def sql_over_frame_job(spark: SparkSession, data_dir: str,
                       as_of_year: int | None = None) -> DataFrame:
    """The theft-locations report as SQL over the prepared frame."""
    year = as_of_year or reports.current_year()
    return sql_reports.sql_over_frame(spark, _prepared(spark, data_dir), year)


def run_named_report_job(spark: SparkSession, data_dir: str,
                         name: str = "top_theft_locations",
                         require_date: bool = False, as_of_year: int | None = None) -> DataFrame:
    """One report chosen by name; the name is checked before any data is read."""
    year = as_of_year or reports.current_year()
    reports.check_report_name(name)
    return reports.run_named_report(_prepared(spark, data_dir), name, year,
                                    require_date)


def report_backfill_as_of_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two clock-dependent reports for every as-of year 2004..2027."""
    return backfill.report_backfill(_prepared(spark, data_dir), 2004, 2027)


# -- sinks and pipelines -------------------------------------------------------

def _workspace(spark: SparkSession, label: str) -> tuple[str, str]:
    work = new_work_dir(spark, label)
    return work, new_database(spark, label, f"{work}/db")


def etl_reports_job(spark: SparkSession, data_dir: str,
                    as_of_year: int | None = None) -> DataFrame:
    """Run the extract-transform-load job once; the loaded tables as report rows."""
    year = as_of_year or reports.current_year()
    work, db = _workspace(spark, "etl")
    return pipelines.run_etl(spark, read_incidents(spark, data_dir), f"{work}/reports", db,
                             year, table_dir=f"{work}/tables")


def elt_reports_job(spark: SparkSession, data_dir: str,
                    as_of_year: int | None = None) -> DataFrame:
    """Run the extract-load-transform job once; the report tables as report rows."""
    year = as_of_year or reports.current_year()
    work, db = _workspace(spark, "elt")
    return pipelines.run_elt(spark, read_incidents(spark, data_dir), f"{db}.crime_data",
                             f"{work}/raw/crime_data", db, f"{work}/tables",
                             year)


def etl_rerun_loaded_tables_job(spark: SparkSession, data_dir: str,
                                as_of_year: int | None = None) -> DataFrame:
    """Run the extract-transform-load job twice; each loaded row with its copy count."""
    year = as_of_year or reports.current_year()
    work, db = _workspace(spark, "etl-rerun")
    for _ in range(2):
        loaded = pipelines.run_etl(spark, read_incidents(spark, data_dir), f"{work}/reports",
                                   db, year, table_dir=f"{work}/tables")
    return (loaded.groupBy("report", "group_key", "n")
            .agg(F.count(F.lit(1)).alias("copies")))


def raw_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared rows to the year-partitioned raw table; read it back."""
    work, db = _workspace(spark, "raw")
    prepared = _prepared(spark, data_dir)
    sinks.write_raw_table(prepared, f"{db}.crime_data", f"{work}/crime_data")
    return sinks.read_raw_table(spark, f"{db}.crime_data", prepared.columns)


def table_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw table twice; rows per stored year partition."""
    work, db = _workspace(spark, "overwrite")
    prepared = _prepared(spark, data_dir)
    for _ in range(2):
        sinks.write_raw_table(prepared, f"{db}.crime_data", f"{work}/crime_data")
    return (spark.table(f"{db}.crime_data").groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows")))


def query_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly report from the raw table into a table, twice; read it back."""
    work, db = _workspace(spark, "query")
    sinks.write_raw_table(_prepared(spark, data_dir), f"{db}.crime_data", f"{work}/crime_data")
    for _ in range(2):
        sinks.query_to_table(spark, reports.yearly_totals(spark.table(f"{db}.crime_data")),
                             f"{db}.yearly_totals", f"{work}/yearly_totals")
    return spark.table(f"{db}.yearly_totals")


def _yearly_folder(spark: SparkSession, data_dir: str, work: str) -> str:
    folder = f"{work}/reports/yearly_totals"
    sinks.write_report_folder(reports.yearly_totals(_prepared(spark, data_dir)), folder)
    return folder


def parquet_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly report to a folder twice in replace mode; read it back."""
    work, _ = _workspace(spark, "folder")
    for _ in range(2):
        folder = _yearly_folder(spark, data_dir, work)
    return spark.read.parquet(folder).orderBy("year")


def parquet_append_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly report folder into a new table twice by appending."""
    work, db = _workspace(spark, "append")
    folder = _yearly_folder(spark, data_dir, work)
    for _ in range(2):
        sinks.load_report_folder(spark, folder, f"{db}.yearly_totals",
                                 f"{work}/tables/yearly_totals", mode="append")
    return spark.table(f"{db}.yearly_totals")


def parquet_snapshot_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the yearly report folder twice, then load it in replace mode."""
    work, db = _workspace(spark, "snapshot")
    folder = _yearly_folder(spark, data_dir, work)
    for mode in ("append", "append", "overwrite"):
        sinks.load_report_folder(spark, folder, f"{db}.yearly_totals",
                                 f"{work}/tables/yearly_totals", mode=mode)
    return spark.table(f"{db}.yearly_totals")


def append_after_catalog_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a report folder, lose the table's catalog entry, append again."""
    work, db = _workspace(spark, "catalog-loss")
    folder = _yearly_folder(spark, data_dir, work)
    table, path = f"{db}.yearly_totals", f"{work}/tables/yearly_totals"
    sinks.load_report_folder(spark, folder, table, path, mode="append")
    # A fresh session knows nothing of the table; its files stay at ``path``.
    spark.sql(f"DROP TABLE {table}")
    sinks.load_report_folder(spark, folder, table, path, mode="append")
    return spark.table(table)


# -- landing-store notifications -----------------------------------------------

def dedupe_redelivered_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notification."""
    return events.distinct_events(read_object_events(spark, data_dir))


def route_file_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every notification: load and where, or why not."""
    return events.route_file_events(read_object_events(spark, data_dir))


def live_objects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects present once all notifications are applied."""
    return events.live_objects(read_object_events(spark, data_dir))


def latest_file_per_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest present report file of every folder."""
    return events.latest_file_per_folder(read_object_events(spark, data_dir))


def file_arrival_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed report file version to load, with its destination table."""
    return events.file_loads(read_object_events(spark, data_dir))


def load_notified_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the announced report files into their folders' tables; all tables read back."""
    work = new_work_dir(spark, "arrivals")
    arrivals.load_notified_files(events.file_loads(read_object_events(spark, data_dir)),
                                 read_table(spark, data_dir, "report_rows"), work)
    return arrivals.read_loaded(spark, work).select(
        "destination", "bucket", "name", "generation", "row_number", "group_key", "n")


def load_missed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report files that were never announced; how many rows each brought."""
    return arrivals.load_missed_files(read_object_events(spark, data_dir), read_table(spark, data_dir, "report_rows"),
                                      new_work_dir(spark, "missed"))


# -- data quality --------------------------------------------------------------

def dedupe_exact_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows without verbatim repeats."""
    return quality.dedupe_exact_rows(read_incidents(spark, data_dir))


def latest_incident_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest exported version of every incident."""
    return quality.latest_versions(read_incidents(spark, data_dir))


def validate_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incidents into a clean and a quarantine table; the quarantine read back."""
    work, db = _workspace(spark, "validate")
    incidents = read_incidents(spark, data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [
            pool.submit(sinks.write_table, quality.clean_rows(incidents),
                        f"{db}.incidents_clean", f"{work}/incidents_clean"),
            pool.submit(sinks.write_table, quality.quarantined_rows(incidents),
                        f"{db}.incidents_quarantine", f"{work}/incidents_quarantine"),
        ]
    for w in writes:
        w.result()
    return spark.table(f"{db}.incidents_quarantine").select("id", "updated_on", "reasons")


# -- export files --------------------------------------------------------------

def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export lines read by header name, every field as text."""
    return export_lines.csv_scan(read_export_lines(spark, data_dir))


def quarantine_export_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot be read as incident records, with reasons."""
    return export_lines.quarantined_lines(
        export_lines.classify_lines(read_export_lines(spark, data_dir)))


def export_file_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed export file: lines by outcome and the header's width."""
    return export_lines.export_file_summary(read_export_lines(spark, data_dir))


def export_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that appear, vanish or change type between export dates."""
    return export_lines.export_schema_drift(read_export_lines(spark, data_dir))


def export_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed export files; the accepted rows read back."""
    work, lines = new_work_dir(spark, "ingest"), read_export_lines(spark, data_dir)
    ingest.ingest_export_lines(lines, work)
    rows = ingest.read_incident_rows(spark, work)
    return export_lines.typed_rows(export_lines.classify_lines(lines)) if rows is None else rows


# -- streams over report folders -------------------------------------------------

def stream_report_tables_job(spark: SparkSession, data_dir: str,
                             as_of_year: int | None = None) -> DataFrame:
    """Publish the report folders, then stream each folder into its table, twice.

    The second run restarts every stream from its checkpoint and adds nothing.
    """
    year = as_of_year or reports.current_year()
    work, db = _workspace(spark, "stream-reports")
    etl_db = new_database(spark, "etl", f"{work}/etl-db")
    pipelines.run_etl(spark, read_incidents(spark, data_dir), f"{work}/reports", etl_db,
                      year, table_dir=f"{work}/etl-tables")
    for _ in range(2):
        file_loads.load_folders(spark, f"{work}/reports", db, f"{work}/tables",
                                f"{work}/checkpoints")
    return pipelines.read_report_tables(spark, db)


def stream_route_by_folder_job(spark: SparkSession, data_dir: str,
                               as_of_year: int | None = None) -> DataFrame:
    """Land two report folders with different schemas; stream each into its table."""
    year = as_of_year or reports.current_year()
    work, db = _workspace(spark, "route-folders")
    prepared = _prepared(spark, data_dir)
    landing = f"{work}/landing"
    sinks.write_report_folder(reports.yearly_totals(prepared), f"{landing}/yearly_totals")
    sinks.write_report_folder(reports.top_theft_locations(prepared, year),
                              f"{landing}/top_theft_locations")
    folders = file_loads.load_folders(spark, landing, db, f"{work}/tables",
                                      f"{work}/checkpoints")
    parts = []
    for name in folders:
        _, key, count = reports.REPORTS[name]
        spark.catalog.refreshTable(f"{db}.{name}")
        parts.append(spark.table(f"{db}.{name}").select(
            F.lit(name).alias("report"), F.col(key).cast("string").alias("group_key"),
            F.col(count).alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_folder_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live files and markers per landing folder."""
    return events.report_folder_audit(read_object_events(spark, data_dir))


def type_location_counts_job(spark: SparkSession, data_dir: str,
                             as_of_year: int | None = None) -> DataFrame:
    """Incidents per offence type and location over the trailing four years."""
    year = as_of_year or reports.current_year()
    return reports.type_location_counts(_trailing(spark, data_dir, year), year)


# -- analysis ------------------------------------------------------------------

def incident_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every incident, when it was current and what it corrected."""
    return analysis.incident_history(read_incidents(spark, data_dir))


def reporting_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each year's incidents were after how many months."""
    return analysis.reporting_delay(read_incidents(spark, data_dir))


def incident_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where incidents concentrate significantly."""
    return analysis.incident_hotspots(read_incidents(spark, data_dir))


def report_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each published report from one run to the next."""
    return analysis.report_changes(read_object_events(spark, data_dir),
                                   read_table(spark, data_dir, "report_rows"))


def incident_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of incidents of one type that follow each other closely in place and time."""
    return nearby.incident_series(read_incidents(spark, data_dir))


def near_repeat_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a burglary makes another one nearby more likely in the following weeks."""
    return nearby.near_repeats(read_incidents(spark, data_dir), "BURGLARY")


def duplicate_case_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that were probably entered twice under different ids."""
    return nearby.duplicate_records(read_incidents(spark, data_dir))


def count_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which the level of an offence type shifted in a district."""
    return trends.count_change_points(read_incidents(spark, data_dir))


def yearly_totals_nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final totals of years still being reported, and how good past forecasts were."""
    return trends.yearly_totals_nowcast(read_incidents(spark, data_dir), SHIFT)


def restated_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports as they should have stood at the end of every month."""
    return restated.restated_reports(read_incidents(spark, data_dir), SHIFT)


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of offence types and locations that split one group of the reports."""
    return spellings.spelling_variants(read_incidents(spark, data_dir), ["primary_type", "location_description"])


def anonymous_incident_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A map for publication in which every area has at least 20 incidents."""
    return areas.anonymous_map(read_incidents(spark, data_dir))
