"""Row-level data quality for incident exports: repeats, versions, validation.

* ``dedupe_exact_rows`` drops verbatim repeats (every column equal, NULL
  equal to NULL) and keeps every distinct version of an incident.
* ``latest_versions`` keeps one row per id, the one exported last.  It is a
  single ``max_by`` aggregation keyed by id, so even an id with a huge number
  of versions is reduced inside each task before the shuffle; no window sorts
  an id's rows in one place.
* ``incident_reasons`` lists why a row cannot feed the reports; rows with no
  reason are clean, the others go to quarantine with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import is_blank, parse_incident_time

# Quarantine reasons, each tested on the raw (unshifted) export row.
DATE_MISSING = "date_missing"
DATE_INVALID = "date_invalid"
YEAR_MISSING = "year_missing"
YEAR_MISMATCH = "year_mismatch"
TYPE_MISSING = "type_missing"
LOCATION_MISSING = "location_missing"
ARREST_MISSING = "arrest_missing"


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; values unchanged."""
    return df.dropDuplicates()


def export_time(updated_on: Column | str = "updated_on") -> Column:
    """The export time of a row version, parsed from its text."""
    return parse_incident_time(updated_on)


def latest_versions(df: DataFrame, key: str = "id",
                    version: Column | None = None) -> DataFrame:
    """The latest version of each ``key`` by export time; columns unchanged.

    Distinct rows sharing an id's latest time are ordered by their values,
    so the choice among them is deterministic and merging the same rows
    again never changes the result.
    """
    version = export_time() if version is None else version
    cols = df.columns
    ranked = F.struct(version.alias("version"), F.struct(*[F.col(c) for c in cols]).alias("row"))
    return (df.groupBy(key).agg(F.max(ranked).alias("latest"))
            .select(*[F.col(f"latest.row.{c}").alias(c) for c in cols]))


def incident_reasons(date: str = "date", year: str = "year", primary_type: str = "primary_type",
                     location: str = "location_description", arrest: str = "arrest") -> Column:
    """The sorted, distinct reasons a raw incident row fails validation."""
    parsed = parse_incident_time(date)
    checks = [
        (is_blank(date), DATE_MISSING),
        (~is_blank(date) & parsed.isNull(), DATE_INVALID),
        (F.col(year).isNull(), YEAR_MISSING),
        (F.col(year).isNotNull() & parsed.isNotNull() & (F.col(year) != F.year(parsed)),
         YEAR_MISMATCH),
        (is_blank(primary_type), TYPE_MISSING),
        (is_blank(location), LOCATION_MISSING),
        (F.col(arrest).isNull(), ARREST_MISSING),
    ]
    flags = F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks])
    return F.array_sort(F.array_compact(flags))


def is_clean(date: str = "date", year: str = "year", primary_type: str = "primary_type",
             location: str = "location_description", arrest: str = "arrest") -> Column:
    """Whether a row has none of the ``incident_reasons``, told by parsing its date only once.

    Filters evaluate a repeated expression each time.
    """
    same_year = F.year(parse_incident_time(date)) == F.col(year)  # null unless both are there
    return F.coalesce(F.col(arrest).isNotNull() & same_year & ~is_blank(primary_type) & ~is_blank(location), F.lit(False))


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``; an empty array means the row is clean."""
    return df.withColumn("reasons", incident_reasons())


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows with no reason, unchanged."""
    return df.where(is_clean())


def quarantined_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one reason, unchanged, plus ``reasons``."""
    return with_reasons(df.where(~is_clean()))
