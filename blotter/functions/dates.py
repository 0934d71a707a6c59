"""Incident time text -> timestamps, and the calendar shift the reports use.

Export times are local wall-clock text such as ``06/13/2001 02:32:31 PM`` with
no zone.  They are parsed into ``TIMESTAMP_NTZ`` so that no session time zone
ever moves them: a time that falls in a daylight-saving gap stays as written.

Parsing is done with built-in expressions only (one regular expression
check, string slicing and ``try_make_timestamp_ntz``), so it stays inside whole-stage
codegen and never raises under ANSI mode: anything that is not a real
calendar time in the expected layout becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year hour:minute:second AM|PM with one or two digits per field
# (month 1-12, day 1-31, hour 1-12, minute and second 0-59), a four-digit
# year, single spaces, AM/PM in any case, nothing before or after.  Whether
# the day exists in its month is left to ``try_make_timestamp_ntz``.
INCIDENT_TIME_PATTERN = (r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12]\d|3[01])/\d{4} "
                         r"(0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AaPp][Mm]\z")

# The export's own zero-padded layout, used for the always-present
# ``updated_on`` column: MM/dd/yyyy hh:mm:ss AM|PM.
PADDED_TIME_PATTERN = (r"^(0[1-9]|1[0-2])/(0[1-9]|[12]\d|3[01])/\d{4} "
                       r"(0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nth(text: Column, sep: str, n: int) -> Column:
    """The n-th (1-based) ``sep``-separated piece of ``text``."""
    return F.substring_index(F.substring_index(text, sep, n), sep, -1)


def _parse(text: Column, pattern: str) -> Column:
    # One regular expression validates the layout and every field's range;
    # the fields are then cut out with plain string functions, which stay
    # cheap even where a filter repeats the expression.
    rest = F.substring_index(text, "/", -1)            # yyyy h:m:s AM
    clock = _nth(rest, " ", 2)                          # h:m:s

    def num(c: Column) -> Column:
        return c.try_cast("int")

    hour12 = num(F.substring_index(clock, ":", 1))
    pm = F.upper(F.substring_index(text, " ", -1)) == F.lit("PM")
    hour24 = (hour12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(
        num(F.substring_index(rest, " ", 1)),
        num(F.substring_index(text, "/", 1)),
        num(_nth(text, "/", 2)),
        hour24,
        num(_nth(clock, ":", 2)),
        num(F.substring_index(clock, ":", -1)),
    ))


def parse_incident_time(text: Column | str) -> Column:
    """Parse 12-hour month-first text (unpadded fields allowed) to TIMESTAMP_NTZ.

    Trailing text, other layouts (ISO included), hour 0 or 13+, impossible
    dates such as 30 February, blanks and junk all give NULL.
    """
    return _parse(_as_column(text), INCIDENT_TIME_PATTERN)


def parse_incident_time_padded(text: Column | str) -> Column:
    """Parse the strict zero-padded ``MM/dd/yyyy hh:mm:ss AM|PM`` layout."""
    return _parse(_as_column(text), PADDED_TIME_PATTERN)


def shift_timestamp(ts: Column | str, years: int) -> Column:
    """Move a timestamp ``years`` calendar years later, keeping the time of day.

    29 February becomes 28 February in a non-leap target year.
    """
    ts = _as_column(ts)
    if years == 0:
        return ts
    return ts + F.make_ym_interval(F.lit(years), F.lit(0))


def shift_year(year: Column | str, years: int) -> Column:
    """Cast a year column to int and add ``years``; NULL and junk stay NULL."""
    return F.try_add(_as_column(year).try_cast("int"), F.lit(years))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only white space."""
    c = _as_column(c)
    return c.isNull() | c.rlike(r"^\s*\z")
