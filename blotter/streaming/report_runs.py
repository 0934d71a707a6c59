"""Follow report runs through the landing store's notifications: how long they took, and which never ended.

A run first writes ``<folder>/_temporary/.../<file>``, commits it as ``<folder>/<file>`` and ends with the marker
``<folder>/_SUCCESS``.  Notifications come late, twice and in any order, so no age is safe to forget.  The stream
therefore keeps them in Parquet files rather than in its state, a folder for each batch, which a
repeated batch replaces.  Durations and unfinished runs are read from there and are exact at any time.

Each batch also raises alerts for files whose marker is overdue by the latest notification's time, and
withdraws alerts whose marker turns out to have come in time.  It looks only at files from the earliest time that its
notifications can bear on.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.events import FINALIZE, VERSION, folder_of, is_report_file, segments
from blotter.streaming.common import run_until_caught_up

LONGEST_RUN = timedelta(hours=24)
MARKER_DUE = timedelta(hours=1)
_RUN = ["bucket", "folder", "file"]


def _at(time: datetime) -> Column:
    return F.lit(str(time)).cast("timestamp_ntz")


def _is_marker() -> Column:
    return (F.size(segments()) == 2) & (F.element_at(segments(), -1) == "_SUCCESS")


def _is_attempt() -> Column:
    between = F.slice(segments(), F.lit(2), F.greatest(F.size(segments()) - 2, F.lit(0)))
    return F.array_contains(between, "_temporary")


def _with_parts(events: DataFrame) -> DataFrame:
    return events.withColumns({"folder": folder_of(), "file": F.element_at(segments(), -1)})


def committed_files(events: DataFrame) -> DataFrame:
    """``bucket, name, generation, committed_at, folder, file`` of every report file, by its earliest notification."""
    files = events.where((F.col("event_type") == FINALIZE) & is_report_file())
    return _with_parts(files.groupBy(*VERSION).agg(F.min("object_time").alias("committed_at")))


def run_durations(events: DataFrame) -> DataFrame:
    """Each committed file with the time since its earliest attempt, at most a day before.

    Returns (bucket, folder, name, generation, started_at, committed_at, seconds).  Files without an attempt have no row.
    """
    attempts = _with_parts(events.where((F.col("event_type") == FINALIZE) & _is_attempt()))
    attempts = attempts.select(*_RUN, "object_time").distinct()
    in_time = F.col("object_time").between(F.col("committed_at") - LONGEST_RUN, F.col("committed_at"))
    first = (committed_files(events).join(attempts, _RUN).where(in_time)
             .groupBy("bucket", "folder", "name", "generation", "committed_at").agg(F.min("object_time").alias("started_at")))
    seconds = F.timestamp_diff("MICROSECOND", "started_at", "committed_at") / F.lit(1e6)
    return first.select("bucket", "folder", "name", "generation", "started_at", "committed_at", seconds.alias("seconds"))


def incomplete_runs(events: DataFrame) -> DataFrame:
    """Committed files whose ``_SUCCESS`` marker wasn't announced within an hour: (bucket, folder, name, generation, committed_at).

    A marker serves files committed up to its own time and at most an hour before its announcement.  Files and markers
    meet by the hour, so a busy folder is spread over many tasks.
    """
    def hour(time: Column) -> Column:
        return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time) / 3600)

    earliest = F.col("event_time") - MARKER_DUE
    markers = (_with_parts(events.where((F.col("event_type") == FINALIZE) & _is_marker()))
               .select("bucket", "folder", earliest.alias("serves_from"), F.col("object_time").alias("serves_to")).distinct()
               .where("serves_from <= serves_to"))
    markers = markers.withColumn("hour", F.explode(F.sequence(hour(F.col("serves_from")), hour(F.col("serves_to")))))
    files = committed_files(events).withColumn("hour", hour(F.col("committed_at")))
    served = [*(F.col(f"f.{c}") == F.col(f"m.{c}") for c in ("bucket", "folder", "hour")),
              F.col("f.committed_at").between(F.col("m.serves_from"), F.col("m.serves_to"))]
    return files.alias("f").join(markers.alias("m"), served, "left_anti").select(
        "bucket", "folder", "name", "generation", "committed_at")


def read_notifications(spark: SparkSession, root: str) -> DataFrame:
    """The notifications about report runs that the stream has stored below ``root``."""
    return spark.read.parquet(f"{root}/notifications")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert as it was raised or withdrawn: ``batch, action, bucket, folder, name, generation, committed_at``."""
    return spark.read.parquet(f"{root}/alerts")


def _standing(alerts: DataFrame) -> DataFrame:
    """The alerts raised last and not withdrawn since."""
    columns = ["bucket", "folder", "name", "generation", "committed_at"]
    return alerts.groupBy(*columns).agg(F.max_by("action", "batch").alias("action")).where("action = 'raised'").select(*columns)


def follow_report_runs(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Store new notifications about report runs below ``root`` and raise or withdraw alerts for overdue markers."""
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        about_runs = (F.col("event_type") == FINALIZE) & (is_report_file() | _is_marker() | _is_attempt())
        (batch.where(about_runs).select("event_type", *VERSION, "object_time", "event_time").distinct()
         .write.mode("overwrite").parquet(f"{root}/notifications/batch={batch_id}"))
        stored = read_notifications(spark, root).where(F.col("batch") <= batch_id)
        is_new = F.col("batch") == batch_id
        bears_on = F.least("object_time", F.col("event_time") - MARKER_DUE)
        now, before, since = stored.agg(F.max("event_time"), F.max(F.when(~is_new, F.col("event_time"))),
                                        F.min(F.when(is_new, bears_on))).first()
        if since is None:
            return
        start = _at(min(since, before - MARKER_DUE) if before else since)
        overdue = incomplete_runs(stored.where(F.col("object_time") >= start)).where(
            F.col("committed_at") + MARKER_DUE < _at(now))
        changes = overdue.withColumn("action", F.lit("raised"))
        if batch_id and before:
            alerts = read_alerts(spark, root).where((F.col("batch") < batch_id) & (F.col("committed_at") >= start))
            standing = _standing(alerts)
            key = standing.columns
            changes = changes.join(standing, key, "left_anti").unionByName(
                standing.join(overdue, key, "left_anti").withColumn("action", F.lit("withdrawn")))
        changes.write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(take), checkpoint)
