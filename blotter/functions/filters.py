"""Year windows and hour bands, as predicates over prepared incidents.

Each function returns a ``Column`` so callers combine them with ``&``/``|``
and Catalyst can push them as far down as the plan allows.  Comparisons use
SQL three-valued logic: a row whose predicate is NULL (no year, no date) is
dropped by ``where``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trailing_years(year: Column | str, as_of_year: int, n: int = 3) -> Column:
    """``as_of_year - n <= year <= as_of_year``: n + 1 calendar years."""
    return _col(year).between(as_of_year - n, as_of_year)


def lagged_year(year: Column | str, as_of_year: int, n: int = 5) -> Column:
    """Exactly one year, ``as_of_year - n``."""
    return _col(year) == F.lit(as_of_year - n)


def year_range(year: Column | str, lo: int = 2016, hi: int = 2019) -> Column:
    """``lo <= year <= hi``, both ends inclusive."""
    return _col(year).between(lo, hi)


def hour_band(ts: Column | str, start: int = 22, end: int = 4) -> Column:
    """Hour of day in ``start..end`` inclusive, wrapping past midnight.

    With ``start <= end`` the band is one range; otherwise it wraps past
    midnight (``hour >= start OR hour <= end``), so 22..4 keeps 22:00:00 to
    04:59:59.  Both cases are one test on the hours elapsed since ``start``,
    so the hour -- and the date parse behind it -- is evaluated once per row.
    """
    if not (0 <= start <= 23 and 0 <= end <= 23):
        raise ValueError("hours must lie in 0..23")
    span = (end - start) % 24
    return F.pmod(F.hour(_col(ts)) - F.lit(start), F.lit(24)) <= F.lit(span)


def may_be_in_hour_band(text: Column | str, start: int = 22, end: int = 4) -> Column:
    """A cheap pre-check on raw incident time text for ``hour_band``.

    Reads the hour and AM/PM straight from the text with string slicing and
    keeps every row whose text could parse to an hour in the band (and rows
    it cannot read, which the full test then decides).  It never drops a row
    that ``hour_band`` on the parsed, shifted date would keep -- a calendar
    shift never changes the time of day -- so applying it before parsing
    only saves work.
    """
    text = _col(text)
    clock = F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    hour12 = F.substring_index(clock, ":", 1).try_cast("int")
    pm = F.upper(F.substring_index(text, " ", -1)) == F.lit("PM")
    hour24 = (hour12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    span = (end - start) % 24
    in_band = F.pmod(hour24 - F.lit(start), F.lit(24)) <= F.lit(span)
    return F.coalesce(in_band, F.lit(True))


def raw_year_between(lo: int, hi: int, shift: int, year: Column | str = "year") -> Column:
    """The raw-row form of ``lo <= year + shift <= hi``.

    Preparation adds a fixed number of years, so a window on the prepared
    year is the same window on the raw column moved back by the shift.
    Stated on the raw column it reaches the Parquet scan (row-group
    statistics, partition pruning), which the shifted expression cannot.
    An integer column needs no cast, so the comparison stays pushable.
    """
    return _col(year).try_cast("int").between(lo - shift, hi - shift)
