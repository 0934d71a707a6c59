"""Incident-report analytics on Spark.

The library turns incident exports (police blotter style records) into a small
set of published reports and keeps the tables behind them current:

* ``functions``  -- column expressions: date parsing, year windows, hour bands.
* ``operators``  -- DataFrame -> DataFrame building blocks: preparation,
  grouped counts, top/bottom-k, de-duplication, validation, export-line
  parsing and landing-store notification routing.
* ``plans``      -- the five reports, the report registry, the
  extract-transform-load and extract-load-transform jobs and backfills.
* ``sources``    -- readers for exports and tables, and the Parquet/table sinks.
* ``streaming``  -- Structured Streaming versions of the loads and reports.
* ``jobs``       -- one function per published job, taking a session and the
  folder that holds the input tables.
"""

__version__ = "0.1.0"
