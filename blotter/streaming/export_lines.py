"""Ingest export-file lines as they land, typed by their file's header.

Lines of one file may arrive over several micro-batches, and a file's
header line may arrive before or after its data lines.  Each micro-batch
``b``:

1. stores the headers it carries in a header table, partitioned by batch id;
2. takes its own lines and those batch ``b - 1`` left waiting, and classifies
   the ones whose file header is known by ``b``, so every line is handled
   exactly once.  Lines still without a header are left waiting in partition
   ``b``; the next batch reads that partition only, so handled lines are
   never read again;
3. writes accepted rows to the raw incident table and rejected lines to the
   quarantine, again in partition ``batch_id = b``.

Every write replaces only partition ``b``, so a replayed batch rewrites the
same rows and a restart neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import export_lines as xl
from blotter.sources import sinks
from blotter.streaming.common import run_until_caught_up


def ingest_lines_stream(spark: SparkSession, stream: DataFrame, database: str, root: str,
                        checkpoint: str, raw: str = "incidents_raw",
                        quarantine: str = "export_quarantine") -> None:
    """Keep ``database.<raw>`` and ``database.<quarantine>`` fed from landing lines."""
    pending, heads = f"{database}.export_pending_lines", f"{database}.export_headers"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        b = F.lit(batch_id).cast("long")
        lines = batch.select("file_name", "line_number", "line").persist()
        try:
            ingest(session, lines, b)
        finally:
            lines.unpersist()

    def ingest(session: SparkSession, lines: DataFrame, b: Column) -> None:
        new_heads = xl.file_headers(lines).withColumn("batch_id", b)
        sinks.replace_partitions(new_heads, heads, f"{root}/export_headers", ["batch_id"])
        session.catalog.refreshTable(heads)
        known = session.table(heads).where(F.col("batch_id") <= b).dropDuplicates(["file_name"])
        todo, waiting_path = lines, f"{root}/export_pending_lines"
        sinks.register_existing(session, pending, waiting_path)
        if session.catalog.tableExists(pending):
            session.catalog.refreshTable(pending)
            todo = lines.unionByName(session.table(pending).where(F.col("batch_id") == b - 1)
                                     .drop("batch_id"))
        waiting = todo.join(known.select("file_name"), "file_name", "left_anti")
        sinks.replace_partitions(waiting.withColumn("batch_id", b), pending, waiting_path,
                                 ["batch_id"])
        # Kept, so that each line is split and tested once for both tables and their filters.
        classified = xl.classify_lines(todo, known).select(
            "file_name", "line_number", "line", "kind", "reason", *xl.EXPORT_COLUMNS).persist()
        try:
            sinks.replace_partitions(xl.typed_rows(classified).withColumn("batch_id", b),
                                     f"{database}.{raw}", f"{root}/{raw}", ["batch_id"])
            sinks.replace_partitions(xl.quarantined_lines(classified).withColumn("batch_id", b),
                                     f"{database}.{quarantine}", f"{root}/{quarantine}",
                                     ["batch_id"])
        finally:
            classified.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def read_ingested(spark: SparkSession, database: str, raw: str = "incidents_raw") -> DataFrame:
    """The accepted rows ingested so far, without the batch id."""
    spark.catalog.refreshTable(f"{database}.{raw}")
    return spark.table(f"{database}.{raw}").drop("batch_id")
