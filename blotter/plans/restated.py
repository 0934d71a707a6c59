"""The five reports as they should have stood at the end of every month.

A version of an incident counts from the month of its export until the month of the next one, and a report
takes it only in some of these months.  Each version therefore adds one where its span in a report begins and takes it away
where the span ends; running sums over the months give every month's counts without repeating a row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.filters import hour_band, year_range
from blotter.operators.counts import top_k_per_group
from blotter.operators.prepare import prepare_incidents
from blotter.operators.quality import export_time
from blotter.plans.reports import THEFT
from blotter.session import checkpointed


def _month(time: Column) -> Column:
    """Months since the year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def monthly_versions(incidents: DataFrame) -> DataFrame:
    """The version of each incident known at the end of each month in which it was exported.

    ``known_from`` and ``known_to`` are the first and last month in which it was the latest; ``known_to`` is null while it
    still is.  Of distinct rows of one time the largest counts, columns compared in order.
    """
    columns = [F.col(f"`{c}`") for c in incidents.columns]
    latest = (incidents.select("id", export_time().alias("time"), F.struct(*columns).alias("row"))
              .groupBy("id", _month(F.col("time")).alias("known_from")).agg(F.max(F.struct("time", "row")).alias("v")))
    following = F.lead("known_from").over(Window.partitionBy("id").orderBy("known_from"))
    return latest.withColumn("known_to", following - 1).select("v.row.*", "known_from", "known_to")


def restated_reports(incidents: DataFrame, years: int = 3) -> DataFrame:
    """(as_of_month, report, group_key, n) for every month from the first export to the last."""
    last = incidents.agg(_month(F.max(export_time()))).first()[0]
    versions = monthly_versions(incidents)
    rows = prepare_incidents(versions, years).withColumn("known_to", F.coalesce("known_to", F.lit(last)))
    year, kind, place = F.col("year"), F.col("primary_type"), F.col("location_description")
    one, has_type = F.lit(1), kind.isNotNull().cast("int")

    def entry(report: str, member: Column, key: Column, n: Column, years_from: int | None = None, years_to: int = 0) -> Column:
        """A row's part in a report, for as-of years from ``year + years_from`` to ``year + years_to`` if given."""
        begin, end = F.col("known_from"), F.col("known_to")
        if years_from is not None:
            begin = F.greatest(begin, (year.cast("long") + years_from) * 12)
            end = F.least(end, (year.cast("long") + years_to) * 12 + 11)
            member = member & year.isNotNull()
        return F.when(member & (begin <= end), F.struct(
            F.lit(report).alias("report"), key.cast("string").alias("key"), n.alias("n"),
            begin.cast("long").alias("begin"), (end + 1).cast("long").alias("end")))

    entries = F.array_compact(F.array(
        entry("top_theft_locations", kind == THEFT, place, one, 0, 3),
        entry("monthly_totals", F.lit(True), F.month("date"), has_type, 5, 5),
        entry("yearly_totals", year.isNotNull(), year, one),
        entry("top_arrest_types", F.col("arrest").try_cast("boolean") & year_range("year", 2016, 2019), kind, has_type),
        entry("quietest_night_locations", hour_band("date", 22, 4), place, one)))
    steps = (rows.select(F.explode(entries).alias("e")).select("e.*")
             .select("report", "key", F.explode(F.array(
                 F.struct(F.col("begin").alias("month"), F.lit(1).alias("rows"), F.col("n")),
                 F.struct(F.col("end").alias("month"), F.lit(-1).alias("rows"), (-F.col("n")).alias("n")))).alias("s"))
             .groupBy("report", "key", "s.month").agg(F.sum("s.rows").alias("rows"), F.sum("s.n").alias("n")))
    steps = checkpointed(steps)  # a row for each group and month in which its count changed
    by_month = Window.partitionBy("report", "key").orderBy("month")
    spans = steps.select("report", "key", "month", F.lead("month").over(by_month).alias("next"),
                         F.sum("rows").over(by_month).alias("rows"), F.sum("n").over(by_month).alias("n"))
    counts = (spans.where("rows > 0").withColumn("month", F.explode(F.sequence("month", F.col("next") - 1)))
              .select("report", "month", "key", "n"))

    def first(report: str, k: int, order: Column) -> DataFrame:
        return top_k_per_group(counts.where(F.col("report") == report), ["report", "month"],
                               [order, F.col("key").asc_nulls_last()], k, salt_of="key")

    kept = (counts.where(F.col("report").isin("monthly_totals", "yearly_totals"))
            .unionByName(first("top_theft_locations", 10, F.col("n").desc()))
            .unionByName(first("top_arrest_types", 15, F.col("n").desc()))
            .unionByName(first("quietest_night_locations", 15, F.col("n").asc())))
    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return kept.select(month.alias("as_of_month"), "report", F.col("key").alias("group_key"), "n")
