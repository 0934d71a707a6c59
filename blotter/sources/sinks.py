"""Parquet folders and catalog tables as report and raw-data destinations.

* ``write_report_folder`` replaces a folder with one Parquet file and a
  ``_SUCCESS`` marker.  Reports are small aggregates, so ``coalesce(1)`` only
  narrows the last stage; the scan and aggregation upstream stay parallel.
* ``write_table`` / ``query_to_table`` replace a catalog table stored at an
  explicit location, optionally partitioned (the raw incident table is
  partitioned by year so year windows prune whole partitions).
* ``load_report_folder`` appends (or snapshots) a report folder into a table
  using the files' own schema.  If the table's catalog entry is missing but
  its location already holds data -- a fresh session, a lost metastore -- the
  location is registered first, so appending never replaces older rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter.functions.names import normalized_names


def write_report_folder(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one Parquet data file and a ``_SUCCESS`` marker."""
    df.coalesce(1).write.mode("overwrite").parquet(path)


def _clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks:
    a partition value holding a third of all rows (a hot year) is split
    across several tasks, small ones are packed together, and no task
    writes a small file for every partition value.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet", cluster: bool = False) -> None:
    """Write ``df`` as catalog table ``table`` stored at ``path``.

    ``cluster`` groups rows by the partition columns first (see ``_clustered``).
    """
    if partition_by and cluster:
        df = _clustered(df, partition_by)
    writer = df.write.mode(mode).format(fmt).option("path", path)
    # Replacing a table replaces all of it, whatever the session's overwrite mode.
    writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_raw_table(df: DataFrame, table: str, path: str) -> None:
    """Replace the raw incident table: every row, names normalised, partitioned by year.

    A NULL year is written to its own partition.
    """
    df = df.toDF(*normalized_names(df.columns))
    write_table(df, table, path, partition_by=["year"], cluster=True)


def replace_partitions(df: DataFrame, table: str, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``table`` that ``df`` holds rows for.

    Writing the same rows again leaves the table as it was, which makes this
    the idempotent append used by micro-batches (partitioned by batch id).
    """
    register_existing(spark=df.sparkSession, table=table, path=path)
    if not df.sparkSession.catalog.tableExists(table):
        write_table(df, table, path, partition_by=partition_by, mode="overwrite")
        return
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    df.sparkSession.catalog.recoverPartitions(table)
    df.sparkSession.catalog.refreshTable(table)


def read_raw_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read the raw table back, with its columns in their original order."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def query_to_table(spark: SparkSession, query: DataFrame | str, table: str, path: str,
                   args: dict | None = None) -> None:
    """Run a query (a frame or SQL text) and replace ``table`` with its result."""
    df = spark.sql(query, args=args) if isinstance(query, str) else query
    write_table(df, table, path, mode="overwrite")


def _has_data(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` holds readable data files (markers and hidden files aside)."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


def register_existing(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> bool:
    """Register ``path``, with all its partitions, if the table is unknown but data is there."""
    if spark.catalog.tableExists(table) or not _has_data(spark, path, fmt):
        return False
    spark.catalog.createTable(table, path=path, source=fmt)
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    return True


def load_report_folder(spark: SparkSession, folder: str, table: str, path: str,
                       mode: str = "append") -> None:
    """Load a report folder's Parquet files into ``table`` (stored at ``path``).

    ``mode="append"`` creates the table on first load and adds rows after;
    ``mode="overwrite"`` replaces the table so it mirrors the latest report.
    Markers (``_SUCCESS``) and ``_temporary`` attempts are never read.
    """
    df = spark.read.parquet(folder)
    if mode == "append":
        register_existing(spark, table, path)
        if spark.catalog.tableExists(table):
            df.write.mode("append").format("parquet").saveAsTable(table)
            return
    write_table(df, table, path, mode=mode)


def merge_latest(spark: SparkSession, updates: DataFrame, table: str, path: str,
                 key: str = "id") -> None:
    """Add a batch of row versions to ``table``; ``read_merged`` gives each key's latest.

    A merge appends the batch and neither reads nor rewrites stored rows, so its cost is
    the batch's own and a stop at any point leaves them as they were.  Merging a
    batch again, or batches in another order, changes nothing that is read.
    """
    from blotter.operators.quality import latest_versions

    register_existing(spark, table, path)
    write_table(latest_versions(updates, key), table, path, mode="append")


def read_merged(spark: SparkSession, table: str, key: str = "id") -> DataFrame:
    """The latest version of every key merged into ``table``."""
    from blotter.operators.quality import latest_versions

    spark.catalog.refreshTable(table)
    return latest_versions(spark.table(table), key)


def compact_merged(spark: SparkSession, table: str, new_path: str, key: str = "id") -> None:
    """Move ``table`` to ``new_path``, keeping only latest versions, to make reading cheaper.

    The table points at its old files until the new ones are complete, and those files
    stay where they are.  No batch may be merged meanwhile.
    """
    read_merged(spark, table, key).write.mode("errorifexists").parquet(new_path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(table)
