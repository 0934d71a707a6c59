"""Readers for incident exports and tables, and the Parquet/table sinks."""
