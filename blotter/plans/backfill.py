"""Recompute the clock-dependent reports for a range of as-of years.

Two reports depend on "now": the trailing-years theft locations and the
monthly totals of year ``Y-5``.  Rebuilding their past tables one as-of year
at a time would scan the input once per year.  Instead each row is expanded
to the as-of years it counts for -- a row of year ``y`` is a theft of years
``Y = y..y+3`` and belongs to the monthly report of ``Y = y+5`` -- and one
aggregation per report counts every (as-of year, key) at once.  The ten largest
locations per as-of year are then picked from the aggregated counts (one
row per as-of year and location, not per incident) by a two-step top-k per
group, so no task ever ranks all locations of a year at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import top_k_per_group
from blotter.plans.reports import THEFT


def report_backfill(prepared: DataFrame, first_year: int = 2004, last_year: int = 2027,
                    k: int = 10, years_back: int = 3, lag: int = 5) -> DataFrame:
    """``as_of_year int, report string, group_key string, n bigint`` per year and group."""
    year = F.col("year")
    prepared = prepared.where(year.between(first_year - max(years_back, lag), last_year))
    theft_years = F.when(
        F.col("primary_type") == F.lit(THEFT),
        F.filter(F.sequence(year, F.try_add(year, F.lit(years_back))),
                 lambda y: y.between(first_year, last_year)),
    )
    thefts = (prepared.select(F.explode(theft_years).alias("as_of_year"), "location_description")
              .groupBy("as_of_year", "location_description")
              .agg(F.count(F.lit(1)).alias("n")))
    order = [F.col("n").desc(), F.col("location_description").asc_nulls_last()]
    top = (top_k_per_group(thefts, ["as_of_year"], order, k, salt_of="location_description")
           .select(F.col("as_of_year").cast("int"), F.lit("top_theft_locations").alias("report"),
                   F.col("location_description").alias("group_key"), "n"))
    monthly = (prepared.where((year + F.lit(lag)).between(first_year, last_year))
               .groupBy((year + F.lit(lag)).cast("int").alias("as_of_year"),
                        F.month("date").alias("month"))
               .agg(F.count("primary_type").alias("n"))
               .select("as_of_year", F.lit("monthly_totals").alias("report"),
                       F.col("month").cast("string").alias("group_key"), "n"))
    return top.unionByName(monthly)
