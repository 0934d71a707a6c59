"""Load report files into tables as they land, each file once.

The landing store holds one folder per report; each report run replaces the
folder's part file with a new one (a new name) next to a ``_SUCCESS``
marker.  A file stream over a folder picks up every new data file once --
its checkpoint remembers the files already read -- and appends it to the
table named after the folder.  Markers and ``_temporary`` attempt files are
never read.  A replaced report is a new file and so is appended again, which
is what an appending loader does; use ``load_report_folder(mode="overwrite")``
for a latest-only table.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blotter.streaming.common import file_stream


def load_new_files(spark: SparkSession, folder: str, table: str, table_path: str,
                   checkpoint: str, schema=None) -> None:
    """Append every Parquet file new to ``checkpoint`` from ``folder`` to ``table``.

    The schema is taken from the folder's committed files unless given.
    """
    schema = schema or spark.read.parquet(folder).schema
    stream = file_stream(spark, folder, schema)
    writer = stream.writeStream.format("parquet").option("path", table_path)
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).toTable(table))
    query.awaitTermination()


def report_folders(spark: SparkSession, root: str) -> list[str]:
    """First-level folders of a landing root that hold data files.

    The listing is a ``binaryFile`` read of paths only (file contents are
    never loaded); hidden and marker files, ``_temporary`` included, are
    skipped by the file index.  Only the folder names reach the Spark driver.
    """
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(base).select("path"))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _literal(base.split("://")[-1]) + "/", "")
    folders = (files.select(F.substring_index(rel, "/", 1).alias("folder"))
               .where(F.instr(rel, "/") > 0).distinct())
    return sorted(r.folder for r in folders.collect())


def _literal(text: str) -> str:
    """``text`` as a regular expression matching itself."""
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def folder_table(folder: str) -> str:
    """The table a folder is loaded into: its own name, where catalogs allow that.

    Catalogs take letters without accents, digits and underscores, and don't tell upper from lower case.  In other names
    the rest becomes underscores, and a checksum keeps the tables of similar folders apart.
    """
    if re.fullmatch("[a-z0-9_]{1,128}", folder):
        return folder
    plain = re.sub("[^a-z0-9_]", "_", folder.lower())[:100]
    return f"{plain}_{zlib.crc32(folder.encode()):08x}"


def load_folders(spark: SparkSession, root: str, database: str, table_root: str,
                 checkpoint_root: str, folders: list[str] | None = None) -> list[str]:
    """One stream per first-level folder into the table that ``folder_table`` names.

    Each folder keeps its own schema and checkpoint.  Returns the folders.
    """
    folders = folders if folders is not None else report_folders(spark, root)
    for name in folders:
        table, path = folder_table(name), re.sub(r"([\[\]{}*?\\])", r"\\\1", name)  # no wildcards
        load_new_files(spark, f"{root}/{path}", f"{database}.{table}", f"{table_root}/{table}",
                       f"{checkpoint_root}/{table}")
    return folders


__all__ = ["folder_table", "load_folders", "load_new_files", "report_folders"]
