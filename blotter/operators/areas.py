"""A map of incidents for publication, whose areas are as small as they can be while each holds enough incidents.

Areas are cut in two, along one latitude or one longitude, for as long as both parts hold ``least`` incidents.  Large areas
are cut near their median in one job for all of them; once an area is small enough for a task, its best
cuts are searched exactly.  An incident that was moved stands at several places and counts in each area with one of them;
all others at one place are a single point with a weight, so that a busy address costs as much as a quiet one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.places import has_position
from blotter.session import checkpointed

BOUNDS = ["south", "north", "west", "east"]


def find_cut(values: np.ndarray, ids: np.ndarray, moved: np.ndarray, weights: np.ndarray, least: int) -> float | None:
    """The value nearest the middle with ``least`` incidents below it and as many from it on; None if there is none.

    An incident is below a value if its lowest place is, and not below it if its highest place isn't.
    """
    names, at = np.unique(ids[moved], return_inverse=True)
    low, high = np.full(len(names), np.inf), np.full(len(names), -np.inf)
    np.minimum.at(low, at, values[moved])
    np.maximum.at(high, at, values[moved])
    counts = np.concatenate([weights[~moved], np.ones(len(names), dtype=np.int64)])

    def reached(ends: np.ndarray, order: np.ndarray, n: float) -> float:
        return ends[order][np.searchsorted(np.cumsum(counts[order]), n)]

    if counts.sum() < least:
        return None
    low, high = (np.concatenate([values[~moved], ends]) for ends in (low, high))
    rising = np.argsort(low)
    after, until = reached(low, rising, least), reached(high, np.argsort(-high), least)
    possible = values[(values > after) & (values <= until)]
    middle = reached(low, rising, counts.sum() / 2)
    return float(possible[np.argmin(np.abs(possible - middle))]) if len(possible) else None


def _cut_exactly(points: pd.DataFrame, least: int) -> pd.DataFrame:
    """All areas within one, from its points."""
    axes = [points[c].to_numpy() for c in ("latitude", "longitude")]
    ids, moved, weights = (points[c].to_numpy() for c in ("id", "moved", "n"))
    waiting, done = [(np.arange(len(points)), points[BOUNDS].iloc[0].tolist())], []
    while waiting:
        rows, bounds = waiting.pop()
        cuts = [find_cut(axis[rows], ids[rows], moved[rows], weights[rows], least) for axis in axes]
        sides = [bounds[1] - bounds[0], bounds[3] - bounds[2]]
        open_ = [a for a in (0, 1) if cuts[a] is not None]
        if not open_:
            n = weights[rows][~moved[rows]].sum() + len(np.unique(ids[rows][moved[rows]]))
            done += [(*bounds, n)] if n >= least else []
            continue
        axis = max(open_, key=lambda a: sides[a])
        below = axes[axis][rows] < cuts[axis]
        for part, edge in ((below, 2 * axis + 1), (~below, 2 * axis)):
            waiting.append((rows[part], [cuts[axis] if i == edge else b for i, b in enumerate(bounds)]))
    return pd.DataFrame(done, columns=[*BOUNDS, "incidents"])


def _cut_large(points: DataFrame, least: int, task_rows: int) -> DataFrame | None:
    """Points with the bounds of large areas halved; None if no area is both large and fit for it.

    Large areas are few, at most one for every ``task_rows`` points, so they are sent to the points.  Moving the points
    to their area instead would bring all points of an area, at first the whole table, to one task.  Any cut near the
    middle will do: one that is off by a hundredth of the points is found from far smaller summaries than an exact one.
    """
    middles = (points.groupBy(*BOUNDS).agg(F.count("*").alias("rows"), *[
        F.percentile_approx(c, 0.5, 100).alias(f"{c}_cut") for c in ("latitude", "longitude")]).where(F.col("rows") > task_rows))

    def held(side: Column) -> Column:
        lone = F.coalesce(F.sum(F.when(side & ~F.col("moved"), F.col("n"))), F.lit(0))
        return lone + F.count_distinct(F.when(side & F.col("moved"), F.col("id")))

    smaller = [F.least(held(F.col(c) < F.col(f"{c}_cut")), held(F.col(c) >= F.col(f"{c}_cut"))).alias(f"{c}_side")
               for c in ("latitude", "longitude")]
    cuts = (points.join(F.broadcast(middles), BOUNDS).groupBy(*BOUNDS, "latitude_cut", "longitude_cut").agg(*smaller)
            .where(F.greatest("latitude_side", "longitude_side") >= least)
            .withColumn("by_latitude", F.col("latitude_side") >= F.col("longitude_side"))
            .drop("latitude_side", "longitude_side"))
    cuts = checkpointed(cuts)
    if cuts.isEmpty():
        return None
    new = {}
    for c, low, high, chosen in (("latitude", "south", "north", F.col("by_latitude")),
                                 ("longitude", "west", "east", ~F.col("by_latitude"))):
        new[low] = F.when(chosen & (F.col(c) >= F.col(f"{c}_cut")), F.col(f"{c}_cut")).otherwise(F.col(low))
        new[high] = F.when(chosen & (F.col(c) < F.col(f"{c}_cut")), F.col(f"{c}_cut")).otherwise(F.col(high))
    return checkpointed(points.join(F.broadcast(cuts), BOUNDS, "left").withColumns(new).select(*points.columns))


def anonymous_map(incidents: DataFrame, least: int = 20, task_rows: int = 50_000) -> DataFrame:
    """Areas that hold every position, each with ``least`` incidents or more: (south, north, west, east, incidents).

    An area reaches from its south and west edges up to, but not including, its north and east edges.  Rows without a
    position take no part, and repeated rows change nothing.  With fewer incidents than ``least`` there is no area.
    """
    places = incidents.where(has_position()).select("id", "latitude", "longitude").distinct()
    spot = F.struct("latitude", "longitude")
    ids = places.groupBy("id").agg((F.min(spot) != F.max(spot)).alias("moved"))
    # Under id 0, all incidents at a place that never moved become one point.
    points = (places.join(ids, "id").withColumn("id", F.when(F.col("moved"), F.col("id")).otherwise(0))
              .groupBy("id", "latitude", "longitude", "moved").agg(F.count("*").alias("n")))
    points = checkpointed(points)
    ends = points.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).first()
    if ends[0] is not None:
        ends = [ends[0], float(np.nextafter(ends[1], np.inf)), ends[2], float(np.nextafter(ends[3], np.inf))]
    points = points.withColumns({b: F.lit(end).cast("double") for b, end in zip(BOUNDS, ends)})
    while (finer := _cut_large(points, least, task_rows)) is not None:
        points = finer
    return points.groupBy(*BOUNDS).applyInPandas(
        lambda area: _cut_exactly(area, least), "south double, north double, west double, east double, incidents long")
