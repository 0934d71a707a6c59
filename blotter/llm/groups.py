"""Compare rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import components


def tiles(df: DataFrame, key: str, spread: str, limit: int) -> DataFrame:
    """Give rows a ``tile`` such that any two rows of one ``key`` meet in some tile.

    Groups of one row are dropped.  A group over ``limit`` rows is cut into parts by a
    hash of ``spread`` and every two parts share a tile, so no tile is much larger
    than twice ``limit`` and different machines compare a hot group.  Two rows of a tile
    that is ``across`` parts meet for the first time only if their ``part`` differs.
    The sizes, which grow with the rows, are shuffled and never held by the driver.
    """
    sizes = (df.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1")
             .select(key, F.ceil(F.col("_n") / limit).alias("_parts")))
    part = F.pmod(F.xxhash64(spread), F.col("_parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    return (df.join(sizes.hint("merge"), key).withColumn("part", part).withColumn("_other", other)
            .withColumn("tile", F.xxhash64(key, F.least("part", "_other"),
                                           F.greatest("part", "_other")))
            .withColumn("across", F.col("part") != F.col("_other")).drop("_other", "_parts"))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches that are sorted by ``key`` so that no group is cut between two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].iloc[-1]
        cut = int((batch[key] != last).sum())
        if cut or (held and held[-1][key].iloc[-1] != last):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of each pair (a[i], b[i]); a class is named by its smallest index."""
    open_pairs = label[a] != label[b]
    for x, y in zip(a[open_pairs], b[open_pairs]):
        low, high = sorted((label[x], label[y]))
        if low != high:
            label[label == high] = low


__all__ = ["components", "merge", "tiles", "whole_groups"]
