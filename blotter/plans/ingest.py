"""Batch ingestion of landed export files, each file once.

A run classifies the lines of files that no completed run has covered and stores the result once,
partitioned by whether a line was accepted.  The raw incident rows and the quarantine are two views
of what is stored.  A run that stops anywhere adds nothing and is safe to repeat (see
``blotter.sources.runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import export_lines as xl
from blotter.sources import runs


def ingest_export_lines(lines: DataFrame, root: str) -> None:
    """Ingest the files in ``lines`` that aren't stored below ``root`` yet."""
    lines = runs.not_covered(lines, root, ["file_name"])
    if lines.isEmpty():
        return
    rejected = F.col("reason").isNotNull()
    classified = xl.classify_lines(lines).withColumn("rejected", rejected.cast("int")).select(
        "file_name", "line_number", F.when(rejected, F.col("line")).alias("line"), "kind", "reason",
        "rejected", *xl.EXPORT_COLUMNS)
    runs.add_run(classified, root, ["file_name"], partition_by="rejected")


def read_incident_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The typed rows of all accepted lines; None before the first run."""
    stored = runs.read_runs(spark, root)
    return None if stored is None else xl.typed_rows(stored.where("rejected = 0"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """The rejected lines with their reasons; None before the first run."""
    stored = runs.read_runs(spark, root)
    return None if stored is None else xl.quarantined_lines(stored.where("rejected = 1"))
