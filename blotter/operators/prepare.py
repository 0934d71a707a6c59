"""Preparation of raw incident rows for the reports.

Preparation parses the ``date`` text, moves dates and years a fixed number of
years forward (the reports expect a three-year shift) and normalises column
names.  Every row and every column is kept; each step is one projection, so
Catalyst collapses them and prunes whatever a report does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_incident_time, shift_timestamp, shift_year
from blotter.functions.names import normalized_names

DEFAULT_SHIFT_YEARS = 3


def _find(df: DataFrame, name: str) -> str:
    """The frame's own spelling of a column, matched case-insensitively."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name!r} not found among {df.columns}")


def parse_timestamp(df: DataFrame, column: str = "date") -> DataFrame:
    """Replace the date text column with its parsed ``TIMESTAMP_NTZ`` value."""
    c = _find(df, column)
    return df.withColumn(c, parse_incident_time(F.col(c)))


def shift_years(df: DataFrame, years: int = DEFAULT_SHIFT_YEARS,
                date_column: str = "date", year_column: str = "year",
                parse: bool = True) -> DataFrame:
    """Parse (optionally) and shift ``date`` and ``year`` by ``years``.

    ``date`` moves by calendar years with the time kept; ``year`` is cast to
    int and increased.  The two are never reconciled with each other.
    """
    d, y = _find(df, date_column), _find(df, year_column)
    date = parse_incident_time(F.col(d)) if parse else F.col(d)
    return df.withColumns({d: shift_timestamp(date, years), y: shift_year(F.col(y), years)})


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores; fail on collisions."""
    return df.toDF(*normalized_names(df.columns))


def prepare_incidents(df: DataFrame, years: int = DEFAULT_SHIFT_YEARS) -> DataFrame:
    """Report-ready rows: underscore names, parsed and shifted date and year."""
    return shift_years(normalize_column_names(df), years)
