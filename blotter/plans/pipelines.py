"""The two report jobs: extract-transform-load and extract-load-transform.

Both publish the same five reports (``blotter.plans.reports.REPORTS``):

* **ETL** prepares the export, writes each report to its own folder (one
  Parquet file and a ``_SUCCESS`` marker, replacing the folder) and then
  loads each folder into a table named after the report, *appending*, as a
  file-arrival loader does.  Rerunning it therefore adds a second copy of
  every report row to the tables.
* **ELT** stores every prepared row in a raw table partitioned by year,
  replacing it, then builds the five report tables from the raw table,
  replacing each.  Its reports drop rows without a usable date.

Instead of five scans of the input (one per report), both jobs compute the
counts of all five reports in a single pass: every row yields at most one
(report, key, contribution) entry per report -- an array exploded inside
the scan's generated code -- and one hash aggregation with a map-side
partial step reduces them to (report, key) counts.  The counts are
tiny and are checkpointed to the shared checkpoint folder, which cuts the
lineage so a lost executor never forces a rescan; ranking and writing then
work from that.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.filters import hour_band, lagged_year, trailing_years, year_range
from blotter.operators.counts import bottom_k, top_k
from blotter.operators.prepare import prepare_incidents
from blotter.plans.reports import REPORTS, THEFT
from blotter.session import checkpointed
from blotter.sources import sinks

def report_counts(prepared: DataFrame, as_of_year: int, require_date: bool = False) -> DataFrame:
    """Full (unranked) counts of all five reports in one pass.

    ``require_date`` drops rows without a prepared date from the theft and
    monthly reports, as the raw-table job does; the night report needs a
    date anyway and the yearly and arrest reports never look at it.

    -> ``report string, group_key string, n bigint``: one row per report and
    group present.  ``n`` sums each row's contribution (1, or 0 where a
    report counts a non-NULL column and the row's value is NULL).
    """
    dated = F.col("date").isNotNull() if require_date else F.lit(True)
    location = F.col("location_description")
    ptype = F.col("primary_type")
    one = F.lit(1)
    has_type = F.when(ptype.isNotNull(), 1).otherwise(0)

    def entry(name: str, member, key, value):
        member = F.coalesce(member, F.lit(False))
        return F.when(member, F.struct(F.lit(name).alias("report"),
                                       key.cast("string").alias("group_key"),
                                       value.alias("v")))

    entries = F.array(
        entry("top_theft_locations",
              dated & (ptype == F.lit(THEFT)) & trailing_years("year", as_of_year, 3),
              location, one),
        entry("monthly_totals", dated & lagged_year("year", as_of_year, 5),
              F.month("date"), has_type),
        entry("yearly_totals", F.col("year").isNotNull(), F.col("year"), one),
        entry("top_arrest_types",
              F.col("arrest").try_cast("boolean") & year_range("year", 2016, 2019),
              ptype, has_type),
        entry("quietest_night_locations", dated & hour_band("date", 22, 4), location, one),
    )
    exploded = (prepared.select(F.explode(entries).alias("e"))
                .where(F.col("e").isNotNull())
                .select("e.report", "e.group_key", "e.v"))
    return exploded.groupBy("report", "group_key").agg(F.sum("v").cast("bigint").alias("n"))


def _each_report(action: Callable[[str], None]) -> None:
    """Run ``action`` for every report at once.

    Each action is a small job over the checkpointed counts; submitting them
    from separate threads lets the scheduler run them side by side instead
    of paying each job's latency in turn.  Errors are raised after all
    actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        futures = [pool.submit(action, name) for name in REPORTS]
    for f in futures:
        f.result()


def finished_report(counts: DataFrame, name: str) -> DataFrame:
    """One report, ranked and typed as published, from ``report_counts`` rows."""
    _, key, count = REPORTS[name]
    rows = counts.where(F.col("report") == F.lit(name))
    if name in ("monthly_totals", "yearly_totals"):
        typed = rows.select(F.col("group_key").cast("int").alias(key), F.col("n").alias(count))
        return typed.orderBy(F.col(key).asc_nulls_first())
    typed = rows.select(F.col("group_key").alias(key), F.col("n").alias(count))
    if name == "top_theft_locations":
        return top_k(typed, key, count, 10)
    if name == "top_arrest_types":
        return top_k(typed, key, count, 15)
    return bottom_k(typed, key, count, 15)


def read_report_tables(spark: SparkSession, database: str) -> DataFrame:
    """The five report tables of a database as ``(report, group_key, n)`` rows."""
    parts = []
    for name, (_, key, count) in REPORTS.items():
        spark.catalog.refreshTable(f"{database}.{name}")
        t = spark.table(f"{database}.{name}")
        parts.append(t.select(F.lit(name).alias("report"),
                              F.col(key).cast("string").alias("group_key"),
                              F.col(count).cast("bigint").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_etl(spark: SparkSession, incidents: DataFrame, out_dir: str, database: str,
            as_of_year: int, table_dir: str | None = None, years: int = 3) -> DataFrame:
    """Publish the five reports as folders under ``out_dir``, then load them.

    Each folder ``out_dir/<report>`` is replaced; each table
    ``database.<report>`` (stored under ``table_dir``) is appended to.
    Returns the loaded tables as ``(report, group_key, n)`` rows.
    """
    table_dir = table_dir or f"{out_dir.rstrip('/')}-tables"
    counts = checkpointed(report_counts(prepare_incidents(incidents, years), as_of_year))

    def publish(name: str) -> None:
        sinks.write_report_folder(finished_report(counts, name), f"{out_dir}/{name}")
        sinks.load_report_folder(spark, f"{out_dir}/{name}", f"{database}.{name}",
                                 f"{table_dir}/{name}", mode="append")

    _each_report(publish)
    return read_report_tables(spark, database)


def run_elt(spark: SparkSession, incidents: DataFrame, raw_table: str, raw_path: str,
            database: str, table_dir: str, as_of_year: int, years: int = 3) -> DataFrame:
    """Store the prepared rows as the raw table, then build the report tables.

    Returns the five report tables as ``(report, group_key, n)`` rows.
    """
    prepared = prepare_incidents(incidents, years)
    sinks.write_raw_table(prepared, raw_table, raw_path)
    raw = spark.table(raw_table)
    counts = checkpointed(report_counts(raw, as_of_year, require_date=True))
    _each_report(lambda name: sinks.query_to_table(
        spark, finished_report(counts, name), f"{database}.{name}", f"{table_dir}/{name}"))
    return read_report_tables(spark, database)
