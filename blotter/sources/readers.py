"""Readers for the incident inputs.

Parquet tables are read lazily so that Catalyst prunes columns and pushes
filters into the scan.  The CSV reader mirrors how incident exports are
usually loaded (header names, optional type inference) and exposes the CSV
options that matter for real exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The typed incident export rows of a data folder."""
    return read_table(spark, folder, "incidents")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export text, one row per physical line."""
    return read_table(spark, folder, "export_lines")


def read_object_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-store notifications, one row per delivery."""
    return read_table(spark, folder, "object_events")


def read_incident_csv(spark: SparkSession, path: str, infer_schema: bool = True,
                      **options: str) -> DataFrame:
    """Read incident CSV files with a header line.

    ``infer_schema=True`` matches the usual export load (an extra pass over
    the files); ``False`` keeps every field as text, which is one pass and
    keeps codes such as ``0820`` intact.  Extra keyword arguments are CSV
    options, for example ``escape='"'`` for doubled quotes.
    """
    reader = spark.read.option("header", True).option("inferSchema", infer_schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)
