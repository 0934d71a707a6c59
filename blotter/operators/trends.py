"""How incident counts move: shifts of level, and what years still being reported will come to."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_incident_time
from blotter.operators.quality import export_time


def best_cuts(counts: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that runs of even level fit best, each cut costing ``penalty``.

    The best cutting up to a month extends the best one up to some earlier month.
    """
    sums, n = np.concatenate([[0], np.cumsum(counts)]).astype(float), len(counts)
    best, last = np.zeros(n + 1), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    for end in range(1, n + 1):
        total = sums[end] - sums[:end]
        level = np.where(total > 0, total, 1) / np.arange(end, 0, -1)
        costs = best[:end] + penalty - 2 * total * np.log(level)
        last[end] = np.argmin(costs)
        best[end] = costs[last[end]]
    cuts, end = [], last[n]
    while end:
        cuts.append(int(end))
        end = last[end]
    return cuts[::-1]


def count_change_points(incidents: DataFrame, weight: float = 3.0) -> DataFrame:
    """Months in which the number of incidents of a type in a district changed its level.

    Only monthly counts reach the search, one row for each month of a series.
    Returns (district, primary_type, month, mean_before, mean_after).
    """
    month = F.trunc(parse_incident_time("date").cast("date"), "month")
    rows = incidents.select("district", "primary_type", month.alias("month"), "id").filter(
        "district is not null and primary_type is not null and month is not null")
    counts = rows.distinct().groupBy("district", "primary_type", "month").agg(F.count("id").alias("n"))
    number = F.year("month") * 12 + F.month("month") - 1
    first, last = rows.agg(F.min(number), F.max(number)).first()

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        months = np.zeros(last - first + 1)
        months[series["number"] - first] = series["n"]
        edges = [0, *best_cuts(months, weight * np.log(len(months))), len(months)]
        means = [months[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"district": series["district"].iloc[0], "primary_type": series["primary_type"].iloc[0],
                             "number": [first + e for e in edges[1:-1]], "mean_before": means[:-1], "mean_after": means[1:]})

    found = counts.withColumn("number", number).groupBy("district", "primary_type").applyInPandas(
        cut, "district int, primary_type string, number int, mean_before double, mean_after double")
    begin = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return found.select("district", "primary_type", begin.alias("month"), "mean_before", "mean_after")


def yearly_totals_nowcast(incidents: DataFrame, years: int = 3) -> DataFrame:
    """What each year's total will come to, as forecast at the end of each year in which rows were exported.

    A total grows from one year's end to the next by the factor that earlier years have grown by at the same age.
    After the first count, tables have a row for each year and age at most.
    Returns (export_year, year, reported, expected, reported_now).
    """
    rows = incidents.filter("year is not null").select("id", "year", F.year(export_time()).alias("export"))
    forecasts = rows.select(F.col("export").alias("k")).distinct()
    latest = forecasts.agg(F.max("k").alias("latest"))
    new = (rows.groupBy("id", "year").agg(F.greatest(F.min("export"), "year").alias("export"))
           .groupBy("year", "export").agg(F.count("*").alias("n")))
    ends = new.groupBy("year").agg(F.min("export").alias("first")).join(F.broadcast(latest), F.col("first") <= F.col("latest"))
    ends = ends.select("year", F.explode(F.sequence("first", "latest")).alias("export"))
    so_far = Window.partitionBy("year").orderBy("export")
    known = (ends.join(new, ["year", "export"], "left").withColumn("c", F.sum(F.coalesce("n", F.lit(0))).over(so_far))
             .withColumn("age", F.col("export") - F.col("year"))
             .withColumn("grown", F.lead("c").over(so_far)))
    # A year without incidents at some age has no row there; its first ones still count as growth.
    from_none = (known.groupBy("year").agg(F.min(F.struct("age", "c", "export")).alias("first")).filter("first.age > 0")
                 .select((F.col("first.age") - 1).alias("age"), F.lit(0).cast("long").alias("c"),
                         F.col("first.c").alias("grown"), (F.col("first.export") - 1).alias("export")))
    steps = known.filter("grown is not null").select("age", "c", "grown", "export").union(from_none)
    factors = (steps.join(forecasts, F.col("export") < F.col("k")).groupBy("k", "age")
               .agg(F.sum("grown").alias("grown"), F.sum("c").alias("c"))
               .select("k", "age", F.when(F.col("c") > 0, F.col("grown") / F.col("c")).otherwise(1.0).alias("factor")))
    made = known.join(forecasts, F.col("export") == F.col("k")).select("k", "year", "age", F.col("c").alias("reported"))
    later = factors.withColumnRenamed("age", "later")
    expected = (made.join(later, "k", "left").groupBy("k", "year", "reported")
                .agg(F.product(F.when(F.col("later") >= F.col("age"), F.col("factor")).otherwise(1.0)).alias("growth")))
    now = known.join(F.broadcast(latest), F.col("export") == F.col("latest")).select("year", F.col("c").alias("reported_now"))
    return expected.join(now, "year").select(
        F.col("k").alias("export_year"), (F.col("year") + years).alias("year"), "reported",
        (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("expected"), "reported_now")
