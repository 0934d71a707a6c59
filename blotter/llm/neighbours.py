"""Approximate nearest neighbours by shifted space-filling curves.

Each ordering projects the vectors to a few random directions, shifts them and sorts them
along a Hilbert curve, so vectors that are close tend to be close in some ordering.  A
query is compared with the rows around its own place in every ordering; the nearest of all
orderings are merged and ranked by their exact inner product.

Nearness is the inner product.  Vectors get one more component that brings all of them to the
same length, which turns the largest inner product into the smallest angle.  The window is a
share of the rows: without structure in the data, close vectors lie anywhere in it.

Equal vectors are searched once.  Only the k + 1 smallest ids among equal vectors can be
among a query's k nearest, so only those are candidates.  Vectors without a direction take no part, and vectors of
different length are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.groups import whole_groups
from blotter.llm.rows import running_total, stored
from blotter.llm.vectors import matrix, rotation, usable

CURVE_DIMS, CURVE_BITS, PART_BITS, TILE = 4, 12, 12, 4096


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points on a grid (rows) with 2^bits cells a side.

    Works from the coarsest bit down: each bit that is set mirrors the finer bits, each that
    isn't swaps them with the first axis; a Gray code then orders the corners.
    """
    axes = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in axes:
            mirrored = (axis >> level) & 1 == 1
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(mirrored, finer, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turn
    position = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | (axis >> level) & 1
    return position


def _curve_keys(points: np.ndarray, ordering: int) -> np.ndarray:
    """Place unit vectors on one of the shifted curves."""
    dims = points.shape[1]
    seen = (points @ rotation(dims, ordering)[:, :CURVE_DIMS]) * np.sqrt(dims)
    shift = np.random.default_rng(ordering).random(min(CURVE_DIMS, dims))
    cells = np.clip((seen + 4 + 2 * shift) / 10, 0, 1 - 1e-9) * (1 << CURVE_BITS)
    return hilbert_position(cells.astype(np.int64), CURVE_BITS)


def _search(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of one tile for each of its queries."""
    group = group.sort_values("vec_id", kind="stable")
    asks, rows = group[group["asks"]], group[~group["asks"]]
    out = []
    if len(asks) and len(rows):
        wanted, given, ids = matrix(asks["vector"]), matrix(rows["vector"]), rows["vec_id"].to_numpy()
        for i in range(0, len(wanted), 512):
            close = np.round(wanted[i:i + 512] @ given.T, 12)
            n = min(k, len(given))
            least = np.partition(close, len(given) - n, axis=1)[:, len(given) - n]
            for j, (line, bar) in enumerate(zip(close, least), start=i):
                best = np.flatnonzero(line >= bar)
                best = best[np.argsort(-line[best], kind="stable")][:n]
                out.append(pd.DataFrame({"node": asks["node"].iloc[j], "vec_id": ids[best],
                                         "score": (given[best] * wanted[j]).sum(axis=1)}))
    return pd.concat(out) if out else pd.DataFrame({"node": [], "vec_id": [], "score": []})


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20, orderings: int = 8,
            window: float = 0.1) -> DataFrame:
    """The ``k`` nearest of ``embeddings`` (vec_id, embedding) for each of ``queries`` (same columns).

    ``window`` is the share of rows compared on either side of a query.  Rows with the
    query's own id are left out.  Returns (query_id, rank, vec_id, score).
    """
    def usable_rows(df: DataFrame) -> DataFrame:
        return (df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & usable("vector"))
                .withColumn("node", F.xxhash64("vector")))

    smallest = usable_rows(embeddings).distinct()
    for keys in (["vector", F.pmod("vec_id", F.lit(256))], ["vector"]):
        order = Window.partitionBy(*keys).orderBy("vec_id")
        smallest = smallest.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1)
    rows = stored(smallest.drop("_n"), "candidates")
    asked = stored(usable_rows(queries), "queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n_rows, longest = rows.agg(F.count("*"), F.max(length)).first()
    reach = int(n_rows * window)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (_, asks), same in batch.groupby([batch["vector"].str.len(), "asks"]):
                points = matrix(same["vector"])
                size = np.linalg.norm(points, axis=1, keepdims=True)
                fill = np.zeros_like(size) if asks else np.sqrt(np.maximum(0, longest ** 2 - size ** 2))
                points = np.hstack([points, fill]) / (size if asks else longest)
                for ordering in range(orderings):
                    yield same.assign(ordering=ordering, key=_curve_keys(points, ordering))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, "tile"):
            for _, group in groups.groupby("tile"):
                yield _search(group, k + 1)

    both = (rows.withColumn("asks", F.lit(False))
            .union(asked.dropDuplicates(["node"]).withColumn("asks", F.lit(True))))
    placed = both.mapInPandas(place, "vec_id long, vector array<double>, node long, asks boolean, "
                                     "ordering long, key long")
    placed = placed.withColumn("one", (~F.col("asks")).cast("long"))
    part = F.shiftright("key", CURVE_DIMS * CURVE_BITS - PART_BITS)
    ranked = running_total(placed, "ordering", "one", part, "key", "rank")
    own = F.floor(F.col("rank") / TILE)
    tiles = F.when(F.col("asks"), F.sequence(
        F.floor(F.greatest(F.col("rank") - reach, F.lit(0)) / TILE),
        F.floor(F.least(F.col("rank") + reach, F.lit(max(n_rows - 1, 0))) / TILE))).otherwise(F.array(own))
    dealt = ranked.withColumn("_tile", F.explode(tiles)).select(
        F.xxhash64("ordering", "_tile", F.size("vector")).alias("tile"), "vec_id", "vector", "node", "asks")
    found = (dealt.repartition("tile").sortWithinPartitions("tile")
             .mapInPandas(search, "node long, vec_id long, score double")
             .groupBy("node", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k + 1).drop("_n")
    answers = asked.select(F.col("vec_id").alias("query_id"), "node").distinct().join(found, "node")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
