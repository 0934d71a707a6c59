"""The five published incident reports and the name -> report registry.

Every report takes *prepared* incidents (see
``blotter.operators.prepare.prepare_incidents``): underscore column names,
``date`` parsed and shifted, ``year`` shifted.  Year windows therefore see
the shifted year, as the published reports always have.

``as_of_year`` stands for "now"; callers resolve it once per run (see
``current_year``) so every report of a run agrees, and tests pin it.

``require_date`` selects the raw-table variant of a report, which first
drops rows whose prepared date is NULL.  The extract-transform-load job runs
with it off, the extract-load-transform job with it on.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.filters import hour_band, lagged_year, trailing_years, year_range
from blotter.operators.counts import bottom_k, count_rows_by, count_values_by, top_k

THEFT = "THEFT"


def current_year() -> int:
    """The calendar year of today, read once by the caller of a run."""
    return datetime.date.today().year


def _dated(df: DataFrame, require_date: bool) -> DataFrame:
    return df.where(F.col("date").isNotNull()) if require_date else df


def locations_for_type(df: DataFrame, primary_type: str, as_of_year: int,
                       years_back: int = 3, require_date: bool = False) -> DataFrame:
    """Rows of one offence type in the trailing years, counted per location."""
    rows = _dated(df, require_date).where(
        (F.col("primary_type") == F.lit(primary_type))
        & trailing_years("year", as_of_year, years_back)
    )
    return count_rows_by(rows, "location_description", "count")


def type_location_counts(df: DataFrame, as_of_year: int, years_back: int = 3) -> DataFrame:
    """Incidents per (offence type, location) in years ``Y-3..Y``; NULLs are groups.

    The cross-tab behind every per-type location report: one aggregation
    with a map-side partial step, however hot a type or location is.
    -> ``primary_type string, location_description string, n bigint``.
    """
    rows = df.where(trailing_years("year", as_of_year, years_back))
    return rows.groupBy("primary_type", "location_description").agg(
        F.count(F.lit(1)).alias("n"))


def top_locations_for_type(df: DataFrame, primary_type: str, as_of_year: int,
                           k: int = 10, years_back: int = 3,
                           require_date: bool = False) -> DataFrame:
    """The k locations with most incidents of a type over the trailing years."""
    counts = locations_for_type(df, primary_type, as_of_year, years_back, require_date)
    return top_k(counts, "location_description", "count", k)


def top_theft_locations(df: DataFrame, as_of_year: int, require_date: bool = False,
                        k: int = 10) -> DataFrame:
    """The 10 locations with most thefts in years ``Y-3..Y``.

    -> ``location_description string, count bigint``, count descending.
    """
    return top_locations_for_type(df, THEFT, as_of_year, k, 3, require_date)


def monthly_totals(df: DataFrame, as_of_year: int, require_date: bool = False,
                   lag: int = 5, trailing: bool = False) -> DataFrame:
    """Non-NULL offence types per calendar month of year ``Y-lag``.

    With ``trailing`` the years ``Y-lag..Y`` are pooled instead of the single
    year.  Rows without a date form the NULL month unless ``require_date``.
    -> ``month int, total_crimes bigint``, month ascending, NULL first.
    """
    counts = monthly_counts(df, as_of_year, require_date, lag, trailing)
    return counts.orderBy(F.col("month").asc_nulls_first())


def monthly_counts(df: DataFrame, as_of_year: int, require_date: bool = False,
                   lag: int = 5, trailing: bool = False) -> DataFrame:
    """The unordered counts behind ``monthly_totals``."""
    window = (trailing_years("year", as_of_year, lag) if trailing
              else lagged_year("year", as_of_year, lag))
    rows = _dated(df, require_date).where(window)
    return count_values_by(rows, F.month("date").alias("month"), "primary_type",
                           "total_crimes")


def yearly_totals(df: DataFrame) -> DataFrame:
    """Rows per non-NULL year. -> ``year int, total_crimes bigint``, year ascending."""
    return yearly_counts(df).orderBy("year")


def yearly_counts(df: DataFrame) -> DataFrame:
    """The unordered counts behind ``yearly_totals``."""
    return count_rows_by(df.where(F.col("year").isNotNull()), "year", "total_crimes")


def arrest_counts_by_type(df: DataFrame, lo: int = 2016, hi: int = 2019,
                          require_date: bool = False) -> DataFrame:
    """Arrests per offence type in years ``lo..hi``; the NULL type counts 0."""
    rows = _dated(df, require_date).where(
        F.col("arrest").try_cast("boolean") & year_range("year", lo, hi)
    )
    return count_values_by(rows, "primary_type", "primary_type", "arrest_count")


def top_arrest_types(df: DataFrame, as_of_year: int | None = None,
                     require_date: bool = False, k: int = 15,
                     lo: int = 2016, hi: int = 2019) -> DataFrame:
    """The 15 offence types with most arrests in years 2016..2019.

    ``as_of_year`` plays no part; it is accepted so that all reports share a
    signature.  -> ``primary_type string, arrest_count bigint``.
    """
    return top_k(arrest_counts_by_type(df, lo, hi, require_date),
                 "primary_type", "arrest_count", k)


def night_location_counts(df: DataFrame, start: int = 22, end: int = 4) -> DataFrame:
    """Incidents per location between ``start`` and ``end`` o'clock inclusive."""
    rows = df.where(hour_band("date", start, end))
    return count_rows_by(rows, "location_description", "location_count")


def quietest_night_locations(df: DataFrame, as_of_year: int | None = None,
                             require_date: bool = False, k: int = 15,
                             start: int = 22, end: int = 4) -> DataFrame:
    """The 15 locations with fewest incidents from 22:00 to 04:59:59.

    Only locations with at least one night incident can appear.  The hour
    test already drops rows without a date, so ``require_date`` changes
    nothing.  -> ``location_description string, location_count bigint``.
    """
    return bottom_k(night_location_counts(_dated(df, require_date), start, end),
                    "location_description", "location_count", k)


def hour_of_day_totals(df: DataFrame) -> DataFrame:
    """Rows per hour of the prepared date; no date forms the NULL hour."""
    return hour_of_day_counts(df).orderBy(F.col("hour").asc_nulls_first())


def hour_of_day_counts(df: DataFrame) -> DataFrame:
    """The unordered counts behind ``hour_of_day_totals``."""
    return count_rows_by(df, F.hour("date").alias("hour"), "n")


def _yearly(df: DataFrame, as_of_year: int | None = None,
            require_date: bool = False) -> DataFrame:
    return yearly_totals(_dated(df, require_date))


Report = Callable[..., DataFrame]

# Published report name -> (report function, key column, count column).
REPORTS: dict[str, tuple[Report, str, str]] = {
    "top_theft_locations": (top_theft_locations, "location_description", "count"),
    "monthly_totals": (monthly_totals, "month", "total_crimes"),
    "yearly_totals": (_yearly, "year", "total_crimes"),
    "top_arrest_types": (top_arrest_types, "primary_type", "arrest_count"),
    "quietest_night_locations": (quietest_night_locations, "location_description",
                                 "location_count"),
}


def check_report_name(name: str) -> None:
    """Fail on an unknown report name, before any data is read."""
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; known: {sorted(REPORTS)}")


def run_report(df: DataFrame, name: str, as_of_year: int,
               require_date: bool = False) -> DataFrame:
    """Run one report by name, in its own column layout."""
    check_report_name(name)
    fn, _, _ = REPORTS[name]
    return fn(df, as_of_year=as_of_year, require_date=require_date)


def as_report_rows(report: DataFrame, name: str) -> DataFrame:
    """Re-shape one report to ``report string, group_key string, n bigint``."""
    _, key, count = REPORTS[name]
    return report.select(
        F.lit(name).alias("report"),
        F.col(key).cast("string").alias("group_key"),
        F.col(count).cast("bigint").alias("n"),
    )


def run_named_report(df: DataFrame, name: str, as_of_year: int,
                     require_date: bool = False) -> DataFrame:
    """One report chosen by name, as ``(report, group_key, n)`` rows."""
    check_report_name(name)
    return as_report_rows(run_report(df, name, as_of_year, require_date), name)


def all_report_rows(df: DataFrame, as_of_year: int, require_date: bool = False) -> DataFrame:
    """The five reports as one ``(report, group_key, n)`` frame."""
    parts = [run_named_report(df, name, as_of_year, require_date) for name in REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
