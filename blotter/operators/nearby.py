"""Incidents that are close in place and time: series, near repeats and double entries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_incident_time
from blotter.functions.places import EARTH_M, cell, has_position, metres, place, with_cells_in_reach
from blotter.operators.components import components
from blotter.session import new_work_dir

SPREAD = 1024  # parts in which incidents are numbered
PERIOD = 26  # spans of time that are searched together
PAIRS = 1 << 20  # compared at once
CROWD = 10_000  # incidents whose dates are dealt out together


def _seconds(time: str) -> Column:
    """A local time as seconds, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that nothing before it runs twice."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _followers(time: np.ndarray, window: int, first: np.ndarray, begin: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in the ascending ``time``, at most ``window`` apart, a bounded number at once.

    The earlier one is among the rows marked ``first``, the later one not before the place ``begin``.
    """
    after = np.maximum(np.arange(1, len(time) + 1), begin)
    width = np.where(first, np.maximum(np.searchsorted(time, time + window, side="right") - after, 0), 0)
    total = np.cumsum(width)
    for rows in np.split(np.arange(len(time)), np.searchsorted(total, np.arange(PAIRS, total[-1] + 1, PAIRS))):
        one = np.repeat(rows, width[rows])
        if len(one):
            yield one, np.arange(len(one)) + np.repeat(after[rows] - np.cumsum(width[rows]) + width[rows], width[rows])


def _apart(places: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres."""
    straight = np.sqrt(sum((axis[one] - axis[two]) ** 2 for axis in places))
    return np.arcsin(np.minimum(straight / (2 * EARTH_M), 1.0)) * (2 * EARTH_M)


def _joined(label: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows; ``label`` is the first row of each row's group."""
    while len(one):
        a, b = label[one], label[two]
        apart = a != b
        one, two, a, b = one[apart], two[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def incident_series(incidents: DataFrame, reach: float = 400, days: int = 14) -> DataFrame:
    """Series of incidents of one type, each within ``reach`` metres and ``days`` days of another.

    Incidents at one place in one span of ``days`` days are all linked, so only their first and last times are compared
    with other places.  Near incidents are read in the order of time and joined to groups at once, so links are never
    stored, however many there are; only groups that share an incident are left to be linked.
    Returns (id, primary_type, series_id, series_size).
    """
    span = days * 86_400
    rows = (incidents.filter(has_position()).select("id", "primary_type", "latitude", "longitude",
                                                    parse_incident_time("date").alias("time"))
            .filter("time is not null and primary_type is not null").withColumn("at", _seconds("time"))
            .withColumn("span", F.floor(F.col("at") / span)))
    spot = ["primary_type", "latitude", "longitude", "span"]
    spots = rows.groupBy(*spot).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("id").alias("low"),
                                    F.max("id").alias("high"))
    same = rows.join(spots.filter("low < high").select(*spot, "low"), spot).select("primary_type", "id", "low")

    # Each incident is compared in its own cell and period; neighbouring ones show it to their incidents.
    times = spots.select("primary_type", F.col("low").alias("id"), place().alias("place"),
                         F.explode(F.array_distinct(F.array("first", "last"))).alias("at"))
    periods = [F.floor((F.col("at") - d) / (PERIOD * span)) for d in (0, span)]
    near = (with_cells_in_reach(times, "place", reach, "cell").withColumn("period", F.explode(F.array_distinct(F.array(*periods))))
            .select("primary_type", F.xxhash64("cell", "period").alias("area"), "at", "id", "place.*",
                    ((F.col("cell") == cell("place", reach)) & (F.col("period") == periods[0])).alias("home")))
    order = ["primary_type", "area", "at", "id"]

    def join_near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recent = None
        for batch in batches:
            begin = 0 if recent is None else len(recent)
            batch = pd.concat([recent, batch], ignore_index=True) if begin else batch
            if not len(batch):
                continue
            kind, area, at, number = (batch[c].to_numpy() for c in order)
            group = np.cumsum(np.append(False, (area[1:] != area[:-1]) | (kind[1:] != kind[:-1])))
            time = group * (at.max() - at.min() + span + 1) + at - at.min()
            places, label = [batch[c].to_numpy() for c in "xyz"], np.arange(len(batch))
            for one, two in _followers(time, span, batch["home"].to_numpy(), begin):
                close = _apart(places, one, two) <= reach
                label = _joined(label, one[close], two[close])
            low = number.copy()
            np.minimum.at(low, label, number)
            linked = np.bincount(label, minlength=len(label))[label] > 1
            yield pd.DataFrame({"primary_type": kind[linked], "id": number[linked], "low": low[label][linked]})
            recent = batch[time >= time[-1] - span]

    joined = near.repartition("primary_type", "area").sortWithinPartitions(*order).mapInPandas(
        join_near, "primary_type string, id long, low long")
    members = _stored(same.union(joined).groupBy("primary_type", "id").agg(F.collect_set("low").alias("groups"))
                      .withColumn("low", F.array_min("groups")), "incident-groups")
    node = F.struct("primary_type", F.col("low").alias("id"))
    links = (members.filter("size(groups) > 1").withColumn("group", F.explode("groups"))
             .select(F.struct("primary_type", F.col("group").alias("id")).alias("a"), node.alias("b")))
    found = components(links).select("node.primary_type", F.col("node.id").alias("low"), F.col("component.id").alias("first"))
    series = (members.join(found, ["primary_type", "low"], "left")
              .select("id", "primary_type", F.coalesce("first", "low").alias("series_id")))
    sizes = series.groupBy("primary_type", "series_id").agg(F.count("*").alias("series_size")).filter("series_size > 1")
    return series.join(sizes, ["primary_type", "series_id"]).select("id", "primary_type", "series_id", "series_size")


def _shuffled(index: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where a seeded permutation of 0 to ``total`` - 1 puts each index.

    Halves of the bits are mixed in turn, which can be undone and so maps no two indexes alike; results beyond the
    range are mixed again.
    """
    half = np.uint64(max(1, (int(total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    waiting = np.arange(len(out))
    while len(waiting):
        left, right = out[waiting] >> half, out[waiting] & mask
        for turn in range(5):
            mixed = (right + np.uint64(seed * 5 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[waiting] = left << half | right
        waiting = waiting[out[waiting] >= total]
    return out.astype(np.int64)


def near_repeats(incidents: DataFrame, offence: str, band_m: int = 100, band_days: int = 7, bands: int = 4,
                 draws: int = 99) -> DataFrame:
    """Whether incidents of one type are followed by others nearby more often than by chance.

    Pairs are counted by distance and delay, once with the real dates and ``draws`` times with the dates dealt out
    anew.  The incidents of a cell are put in the order of the dates they are dealt, so only those that
    follow each other in time are compared.  What leaves a task are counts; crowded areas share out their draws.
    Returns (distance_m, delay_days, pairs, expected, p_value) for every combination of bands.
    """
    spark, reach = incidents.sparkSession, band_m * bands
    rows = (incidents.filter((F.col("primary_type") == offence) & has_position())
            .select("id", parse_incident_time("date").alias("date"), "latitude", "longitude").filter("date is not null")
            .groupBy("id").agg(F.min(F.struct("date", "latitude", "longitude")).alias("row")).select("id", "row.*")
            .withColumn("day", F.datediff(F.to_date("date"), F.lit("1970-01-01").cast("date")))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD))))
    rows = _stored(rows, "dated-incidents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.count("*").alias("n")).select(  # SPREAD rows at most
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("part").orderBy("id")) - 1
    spots = rows.withColumn("number", number).join(parts, "part").select(
        (F.col("before") + F.col("number")).alias("number"), "day", place().alias("place"))
    calendar = rows.groupBy("day").agg(F.count("*").alias("n")).orderBy("day").toPandas()  # a row for each date
    days, ends = calendar["day"].to_numpy(), np.cumsum(calendar["n"].to_numpy(dtype=np.int64))
    areas = 1 + int(calendar["n"].sum()) // CROWD
    near = with_cells_in_reach(spots, "place", reach, "cell").select(
        F.pmod(F.xxhash64("cell"), F.lit(areas)).alias("area"), "cell", "number", "day", "place.*",
        (F.col("cell") == cell("place", reach)).alias("home"))
    shares = near.groupBy("area").agg((F.least(F.floor(F.count("*") / (4 * CROWD)), F.lit(draws)) + 1).alias("shares"))
    dealt = (near.join(shares, "area").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
             .select("area", "shares", "share", F.col("cell.x").alias("i"), F.col("cell.y").alias("j"), F.col("cell.z").alias("k"),
                     "number", "day", "x", "y", "z", "home"))

    def count(area: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((draws + 1, bands + 1, bands + 1), dtype=np.int64)
        area = area.sort_values("number")
        number, real, home = (area[c].to_numpy() for c in ("number", "day", "home"))
        places, group = [area[c].to_numpy() for c in "xyz"], area.groupby(["i", "j", "k"]).ngroup().to_numpy()
        group = group * (int(days[-1]) - int(days[0]) + band_days * bands + 1)
        for draw in range(area["share"].iloc[0], draws + 1, area["shares"].iloc[0]):
            day = days[np.searchsorted(ends, _shuffled(number, ends[-1], draw), side="right")] if draw else real
            day = group + day
            order = np.argsort(day, kind="stable")
            day, moved = day[order], [axis[order] for axis in places]
            for one, two in _followers(day, band_days * bands, home[order]):
                metres = _apart(moved, one, two)
                close = metres <= reach
                distance = np.maximum(np.ceil(metres[close] / band_m), 1).astype(np.int64)
                delay = np.maximum(-(-(day[two[close]] - day[one[close]]) // band_days), 1)
                counts[draw] += np.bincount(distance * (bands + 1) + delay, minlength=counts[0].size).reshape(counts[0].shape)
        draw, distance, delay = np.nonzero(counts)
        return pd.DataFrame({"draw": draw, "distance": distance, "delay": delay, "n": counts[draw, distance, delay]})

    counted = (dealt.groupBy("area", "share").applyInPandas(count, "draw int, distance int, delay int, n long")
               .groupBy("draw", "distance", "delay").agg(F.sum("n").alias("n")))
    every = (spark.range(draws + 1).select(F.col("id").cast("int").alias("draw"))
             .withColumn("distance", F.explode(F.sequence(F.lit(1), F.lit(bands))))
             .withColumn("delay", F.explode(F.sequence(F.lit(1), F.lit(bands)))))
    full = every.join(counted, ["draw", "distance", "delay"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    real = F.max(F.when(F.col("draw") == 0, F.col("n")))
    by_band = full.groupBy("distance", "delay").agg(
        real.alias("pairs"), F.avg(F.when(F.col("draw") > 0, F.col("n"))).alias("expected"),
        F.collect_list(F.when(F.col("draw") > 0, F.col("n"))).alias("drawn"))
    as_many = F.size(F.filter("drawn", lambda n: n >= F.col("pairs")))
    return by_band.select((F.col("distance") * band_m).alias("distance_m"), (F.col("delay") * band_days).alias("delay_days"),
                          "pairs", "expected", ((as_many + 1) / F.lit(draws + 1)).alias("p_value"))


def duplicate_records(incidents: DataFrame, reach: float = 100, seconds: int = 3600) -> DataFrame:
    """Pairs of ids that probably name one incident: (id_a, id_b, signs).

    Signs are an equal case number, an equal offence code, times within ``seconds`` and the same place: positions within
    ``reach`` metres, or block names that differ by at most one character.  Three of the four are needed, so rows meet
    under keys of two or three signs.  Names one change apart agree in their first or in their last half.  Only row
    numbers are stored under the many keys; the rows themselves are fetched for those that meet.
    """
    position = F.when(has_position(), place())
    spark = incidents.sparkSession
    path = new_work_dir(spark, "incident-signs")
    signed = (incidents.select("id", "case_number", "iucr", "block", parse_incident_time("date").alias("time"),
                               position.alias("place")).withColumn("at", _seconds("time")).drop("time").distinct()
              .filter("id is not null").withColumn("row", F.monotonically_increasing_id()))
    signed.write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema(signed.schema).parquet(path)
    shared = rows.groupBy("case_number").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    same_case = rows.join(shared.select("case_number"), "case_number")
    size = F.length("block")
    halves = F.array_distinct(F.flatten(F.array(*[
        F.array(F.concat(F.lit("<"), F.left("block", half)), F.concat(F.lit(">"), F.right("block", half)))
        for half in (F.floor(size / 2).cast("int"), F.floor(F.greatest(size - 1, F.lit(0)) / 2).cast("int"))])))

    def keyed(side: str) -> DataFrame:
        """The numbers of rows under their keys; one side also takes the neighbouring spans of time and cells."""
        near, none = side == "b", F.array().cast("array<string>")
        spans = F.array_distinct(F.array(*[F.floor((F.col("at") + d) / (4 * seconds)) for d in ((-seconds, seconds) if near else (0,))]))
        steps = [F.floor((F.col(f"place.{c}") + d) / (4 * reach)) for c in "xyz" for d in ((-reach - 1, reach + 1) if near else (0, 0))]
        cells = F.flatten(F.flatten(F.transform(F.sequence(*steps[:2]), lambda x: F.transform(
            F.sequence(*steps[2:4]), lambda y: F.transform(F.sequence(*steps[4:]), lambda z: F.concat_ws(" ", x, y, z))))))
        places = F.concat(F.coalesce(cells, none), F.coalesce(halves, none))
        by_time = F.when(F.col("at").isNotNull(), spans)
        by_case = F.concat(
            F.coalesce(F.transform(by_time, lambda h: F.xxhash64(F.lit(1), "case_number", "iucr", h)), F.array().cast("array<bigint>")),
            F.transform(places, lambda p: F.xxhash64(F.lit(2), "case_number", p)))
        by_code = F.flatten(F.transform(by_time, lambda h: F.transform(places, lambda p: F.xxhash64(F.lit(3), "iucr", h, p))))
        keys = [df.select(F.explode(F.array_distinct(key)).alias("key"), F.col("row").alias(side))
                for df, key in ((same_case, by_case), (rows.filter("iucr is not null"), by_code))]
        return keys[0].union(keys[1])

    def both(test: Column) -> Column:
        return F.coalesce(test, F.lit(False))

    same_place = both(metres("a.place", "b.place") <= reach) | both(F.levenshtein("a.block", "b.block", 1) >= 0)
    signs = sum(both(t).cast("int") for t in (
        F.col("a.case_number") == F.col("b.case_number"), F.col("a.iucr") == F.col("b.iucr"),
        F.abs(F.col("a.at") - F.col("b.at")) <= seconds, same_place))
    met = keyed("a").join(keyed("b"), "key").filter("a < b").select(F.col("a").alias("row_a"), F.col("b").alias("row_b")).distinct()
    for side in "ab":
        met = met.join(rows.select(F.col("row").alias(f"row_{side}"), F.struct(*rows.columns).alias(side)), f"row_{side}")
    return (met.filter("a.id != b.id").withColumn("signs", signs).filter("signs >= 3")
            .groupBy(F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"))
            .agg(F.max("signs").alias("signs")))
