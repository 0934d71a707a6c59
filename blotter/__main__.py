"""Command-line entry points for the two publishing jobs.

    spark-submit --py-files blotter.zip blotter/__main__.py etl \\
        --input s3://b/exports/ --format csv --out s3://b/reports --database crime
    python -m blotter elt --input /data/incidents.parquet --raw-table crime_raw.crime_data \\
        --raw-path /warehouse/raw --database crime --table-dir /warehouse/reports

The as-of year defaults to the current year and is read once per run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import pipelines, reports
from blotter.sources.readers import read_incident_csv


def _read(spark: SparkSession, path: str, fmt: str, infer_schema: bool) -> DataFrame:
    if fmt == "csv":
        return read_incident_csv(spark, path, infer_schema=infer_schema, escape='"')
    return spark.read.format(fmt).load(path)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("etl", "elt"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="incident export files or table folder")
        s.add_argument("--format", default="csv", help="csv (default), parquet, ...")
        s.add_argument("--no-infer-schema", action="store_true",
                       help="read CSV fields as text (one pass, codes keep leading zeros)")
        s.add_argument("--database", required=True, help="catalog database for the tables")
        s.add_argument("--as-of-year", type=int, default=None)
    sub.choices["etl"].add_argument("--out", required=True, help="folder for report folders")
    sub.choices["etl"].add_argument("--table-dir", default=None, help="where tables are stored")
    sub.choices["elt"].add_argument("--raw-table", required=True)
    sub.choices["elt"].add_argument("--raw-path", required=True)
    sub.choices["elt"].add_argument("--table-dir", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Run one job; returns the published report rows (report, group_key, n)."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"blotter-{args.job}").getOrCreate()
    year = args.as_of_year or reports.current_year()
    databases = {args.database}
    if args.job == "elt" and "." in args.raw_table:
        databases.add(args.raw_table.rpartition(".")[0])
    for database in databases:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    incidents = _read(spark, args.input, args.format, not args.no_infer_schema)
    if args.job == "etl":
        return pipelines.run_etl(spark, incidents, args.out, args.database, year,
                                 table_dir=args.table_dir)
    return pipelines.run_elt(spark, incidents, args.raw_table, args.raw_path, args.database,
                             args.table_dir, year)


if __name__ == "__main__":
    main(sys.argv[1:]).show(100, truncate=False)
