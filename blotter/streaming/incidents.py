"""Streaming incident jobs: ingest, running reports, validation, current state.

* ``ingest_incidents`` prepares each arriving row and appends it to the raw
  table through the exactly-once file sink.
* ``running_report`` keeps one report current: a stateful streaming
  aggregation holds the counts per key in the checkpointed state store, and
  every micro-batch republishes the ranked report from the complete counts,
  replacing the result table.  Replaying a batch after a failure rewrites
  the same result, so a restart never loses or double-counts rows.  Counts
  are kept per year where a report's window depends on the as-of year, so
  a run with a new as-of year publishes the new window from the same state.
* ``validate_stream`` routes clean rows and flagged rows (with reasons) to
  two tables, each through its own exactly-once file sink.
* ``latest_versions_stream`` merges every micro-batch into a current-state
  table by id; merging is idempotent, so replays change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.filters import lagged_year, trailing_years
from blotter.operators import quality
from blotter.operators.counts import bottom_k, top_k
from blotter.operators.prepare import prepare_incidents
from blotter.plans import reports
from blotter.sources import sinks
from blotter.streaming.common import run_until_caught_up


def ingest_incidents(stream: DataFrame, table: str, table_path: str, checkpoint: str,
                     years: int = 3) -> None:
    """Append every arriving incident row, prepared, to the raw table.

    The table is partitioned by the prepared year, like the batch raw table,
    so report year windows read only their partitions.
    """
    prepared = prepare_incidents(stream, years)
    query = (prepared.writeStream.format("parquet").partitionBy("year")
             .option("path", table_path)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).toTable(table))
    query.awaitTermination()


def running_report(spark: SparkSession, counts: DataFrame,
                   finish: Callable[[DataFrame], DataFrame], table: str, table_path: str,
                   checkpoint: str) -> None:
    """Keep ``table`` equal to ``finish(all counts so far)``.

    ``counts`` is a streaming aggregation; its complete result is small (one
    row per key) and each micro-batch stores it next to the report (as
    ``<table>_counts``) before ranking it into ``table``.  Once the stream has
    caught up, the report is published again from the stored counts, so a
    changed ``finish`` -- a new as-of year -- takes effect even when no new
    rows arrived.
    """
    counts_table, counts_path = f"{table}_counts", f"{table_path}_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sinks.write_table(batch, counts_table, counts_path, mode="overwrite")
        session.catalog.refreshTable(counts_table)
        sinks.write_table(finish(session.table(counts_table)), table, table_path,
                          mode="overwrite")

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish),
                        checkpoint)
    sinks.register_existing(spark, counts_table, counts_path)
    if spark.catalog.tableExists(counts_table):
        spark.catalog.refreshTable(counts_table)
        sinks.write_table(finish(spark.table(counts_table)), table, table_path,
                          mode="overwrite")


def _by_year_and(key: Column, name: str, value: Column | None = None):
    """A streaming count per (year, key), summed over a year window later."""
    def counts(df: DataFrame) -> DataFrame:
        agg = F.count(F.lit(1)) if value is None else F.count(value)
        return df.groupBy(F.col("year"), key).agg(agg.alias(name))
    return counts


def _window_sum(counts: DataFrame, window: Column, key: str, name: str) -> DataFrame:
    return (counts.where(window).groupBy(key)
            .agg(F.sum(name).cast("bigint").alias(name)))


def report_plan(name: str, as_of_year: int):
    """The streaming count and the publishing step of one report.

    Clock-dependent reports keep their running counts per (year, key) and
    apply the year window when they publish, so the state does not depend on
    the as-of year and stays bounded by years times keys.
    """
    reports.check_report_name(name)
    if name == "yearly_totals":
        return (reports.yearly_counts, lambda c: c.orderBy("year"))
    if name == "monthly_totals":
        count = _by_year_and(F.month("date").alias("month"), "total_crimes", F.col("primary_type"))
        return (count, lambda c: _window_sum(c, lagged_year("year", as_of_year, 5), "month",
                                             "total_crimes")
                .orderBy(F.col("month").asc_nulls_first()))
    if name == "top_theft_locations":
        count = _by_year_and(F.col("location_description"), "count")
        return (lambda df: count(df.where(F.col("primary_type") == F.lit(reports.THEFT))),
                lambda c: top_k(_window_sum(c, trailing_years("year", as_of_year, 3),
                                            "location_description", "count"),
                                "location_description", "count", 10))
    if name == "top_arrest_types":
        return (reports.arrest_counts_by_type,
                lambda c: top_k(c, "primary_type", "arrest_count", 15))
    return (reports.night_location_counts,
            lambda c: bottom_k(c, "location_description", "location_count", 15))


def stream_report(spark: SparkSession, stream: DataFrame, name: str, as_of_year: int,
                  table: str, table_path: str, checkpoint: str, years: int = 3) -> None:
    """Keep report ``name`` current in ``table`` while raw incidents stream in."""
    count_fn, finish = report_plan(name, as_of_year)
    running_report(spark, count_fn(prepare_incidents(stream, years)), finish, table,
                   table_path, checkpoint)


def validate_stream(stream: DataFrame, clean_table: str, clean_path: str,
                    quarantine_table: str, quarantine_path: str, checkpoint_root: str) -> None:
    """Append clean rows and flagged rows (with ``reasons``) to their tables."""
    clean, bad = quality.clean_rows(stream), quality.quarantined_rows(stream)
    for df, table, path, cp in ((clean, clean_table, clean_path, "clean"),
                                (bad, quarantine_table, quarantine_path, "quarantine")):
        query = (df.writeStream.format("parquet").option("path", path)
                 .option("checkpointLocation", f"{checkpoint_root}/{cp}")
                 .trigger(availableNow=True).toTable(table))
        query.awaitTermination()


def latest_versions_stream(spark: SparkSession, stream: DataFrame, table: str,
                           table_path: str, checkpoint: str, key: str = "id") -> None:
    """Merge each micro-batch into a current-state table, newest version per id."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_latest(batch.sparkSession, batch, table, table_path, key)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)


def stream_hour_of_day_totals(spark: SparkSession, stream: DataFrame, table: str,
                              table_path: str, checkpoint: str, years: int = 3) -> None:
    """Keep rows per hour of the prepared date current (no date: the NULL hour)."""
    def finish(counts: DataFrame) -> DataFrame:
        return counts.orderBy(F.col("hour").asc_nulls_first())

    running_report(spark, reports.hour_of_day_counts(prepare_incidents(stream, years)), finish,
                   table, table_path, checkpoint)
