"""Near-duplicate embeddings by a subspace pigeonhole join.

A cosine limit is a limit on the squared distance of unit vectors.  Vectors are rotated
and split into blocks of a few dimensions, each with its share of that squared distance.
Two vectors within the limit must be within the share in at least one block, so
each block is range-joined on its own: vectors go to the grid cell of the block's
first coordinates and to the cells within reach.  Inside a cell, the block's distance picks the
candidates and the cosine in double precision decides.  A pair counts in the first block that
finds it, in the cell where its first vector is at home, hence once.

Equal vectors of a label are compared as one and weighted by their number.  Rows whose
label is null, or whose vector has no direction, link with nothing.  Vectors of different
length never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.groups import components, merge, tiles, whole_groups
from blotter.llm.rows import keyed, stored
from blotter.llm.vectors import matrix, rotation, usable

BLOCKS, GRID_DIMS, TILE, SEED = 4, 2, 4096, 11
SLACK = 1e-9  # budgets and reach err on the side of one candidate more


def _rotated(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit, np.array_split(unit @ rotation(unit.shape[1], SEED), min(BLOCKS, unit.shape[1]), axis=1)


def _place(vectors: np.ndarray, budget: float) -> tuple[np.ndarray, ...]:
    """Every cell each vector goes to: (position, block, cell, whether the cell is its home)."""
    _, blocks = _rotated(vectors)
    out = []
    for number, block in enumerate(blocks):
        reach = np.sqrt(budget * block.shape[1] / vectors.shape[1]) + SLACK
        at, side = block[:, :GRID_DIMS], 2.5 * reach
        home = np.floor(at / side).astype(np.int64)
        for step in np.ndindex(*(3,) * at.shape[1]):
            cell = home + np.array(step) - 1
            near = ((at + reach >= cell * side) & (at - reach <= (cell + 1) * side)).all(axis=1)
            where = np.flatnonzero(near)
            code = (cell[where] + 1000) @ (10_000 ** np.arange(at.shape[1]))
            out.append((where, np.full(len(where), number), code,
                        np.full(len(where), set(step) == {1})))
    return tuple(np.concatenate(x) for x in zip(*out))


def _compare(group: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Links inside one tile: how many each vector has there and the lowest one it hangs on."""
    unit, blocks = _rotated(matrix(group["vector"]))
    node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    home, part = group["home"].to_numpy(), group["part"].to_numpy()
    number, across = int(group["block"].iloc[0]), bool(group["across"].iloc[0])
    budget, n = 2 - 2 * limit, len(group)
    links, label = np.zeros(n, dtype=np.int64), np.arange(n)
    for i in range(0, n, 256):
        rows = slice(i, i + 256)
        new = home[rows, None] & (node[rows, None] < node)
        if across:
            new &= part[rows, None] != part
        block = blocks[number]
        square = (block ** 2).sum(axis=1)
        apart = square[rows, None] + square - 2 * (block[rows] @ block.T)
        new &= apart <= budget * block.shape[1] / unit.shape[1] + SLACK
        a, b = np.nonzero(new)
        for block in blocks[:number]:  # few pairs are left that an earlier block may have found
            apart = ((block[a + i] - block[b]) ** 2).sum(axis=1)
            first = apart > budget * block.shape[1] / unit.shape[1] + SLACK
            a, b = a[first], b[first]
        for j in range(0, len(a), 100_000):
            x, y = a[j:j + 100_000] + i, b[j:j + 100_000]
            linked = (unit[x] * unit[y]).sum(axis=1) >= limit
            x, y = x[linked], y[linked]
            links += np.bincount(x, copies[y], n).astype(np.int64)
            links += np.bincount(y, copies[x], n).astype(np.int64)
            merge(label, x, y)
    found = links > 0
    return pd.DataFrame({"node": node[found], "links": links[found], "low": node[label[found]]})


def duplicate_vectors(embeddings: DataFrame, limit: float = 0.93) -> DataFrame:
    """Link all ``embeddings`` (vec_id, embedding, label) of a label with a cosine of at least ``limit``.

    One row per vector: (vec_id, n_links, component_id, kept).
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].str.len()):
                where, block, cell, home = _place(matrix(same["vector"]), 2 - 2 * limit)
                yield same.iloc[where].assign(block=block, cell=cell, home=home)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, "tile"):
            for _, group in groups.groupby("tile"):
                yield _compare(group, limit)

    rows = stored(keyed(embeddings, "vec_id", F.col("embedding").alias("vector"), "label"), "numbered-vectors")
    good = rows.filter(F.col("label").isNotNull() & usable("vector"))
    first = F.min(F.struct(F.col("vec_id").isNull().alias("no_id"), "vec_id", "row")).alias("first")
    nodes = stored(good.groupBy("label", "vector").agg(first, F.count("*").alias("copies"))
                   .withColumn("node", F.col("first.row")), "vectors")
    placed = nodes.select("label", "vector", "copies", "node").mapInPandas(
        place, "label long, vector array<double>, copies long, node long, block long, cell long, "
               "home boolean")
    placed = placed.withColumn("key", F.xxhash64("label", F.size("vector"), "block", "cell"))
    found = stored(tiles(placed, "key", "node", TILE).repartition("tile").sortWithinPartitions("tile")
                   .select("tile", "part", "across", "vector", "copies", "node", "block", "home")
                   .mapInPandas(compare, "node long, links long, low long"), "vector-links")
    linked = components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    nodes = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = nodes.groupBy("component").agg(F.min("first").alias("lowest"))
    named = nodes.join(lowest, "component").select(
        "label", "vector", "lowest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("lowest").isNull(), F.col("vec_id")).otherwise(F.col("lowest.vec_id"))
        .alias("component_id"),
        F.coalesce(F.col("row") == F.col("lowest.row"), F.lit(True)).alias("kept"))
