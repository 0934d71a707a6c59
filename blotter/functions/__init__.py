"""Column expressions shared by the operators and reports."""

from blotter.functions.dates import (
    is_blank,
    parse_incident_time,
    parse_incident_time_padded,
    shift_timestamp,
    shift_year,
)
from blotter.functions.filters import (hour_band, lagged_year, may_be_in_hour_band,
                                      raw_year_between, trailing_years, year_range)
from blotter.functions.names import normalize_name, normalized_names

__all__ = [
    "hour_band",
    "is_blank",
    "lagged_year",
    "may_be_in_hour_band",
    "normalize_name",
    "normalized_names",
    "parse_incident_time",
    "parse_incident_time_padded",
    "raw_year_between",
    "shift_timestamp",
    "shift_year",
    "trailing_years",
    "year_range",
]
