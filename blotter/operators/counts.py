"""Grouped counts and global top/bottom-k.

All counts are hash aggregations with a map-side partial step, so a hot key
(one location holding a third of all rows) is collapsed inside each task
before the shuffle and never lands on one reducer as raw rows.  Ranking runs
on the aggregated groups: ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``, a per-partition bounded heap plus a k-row merge,
never a full sort.

Ties at a cut are broken by the key ascending in binary order with NULL last,
so every cut is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key(key: str | Column) -> Column:
    return F.col(key) if isinstance(key, str) else key


def count_rows_by(df: DataFrame, key: str | Column, name: str = "n") -> DataFrame:
    """Rows per key value; NULL is its own group."""
    return df.groupBy(_key(key)).agg(F.count(F.lit(1)).alias(name))


def count_values_by(df: DataFrame, key: str | Column, of: str | Column,
                    name: str = "n") -> DataFrame:
    """Non-NULL values of ``of`` per key; a group of only NULLs counts 0."""
    return df.groupBy(_key(key)).agg(F.count(_key(of)).alias(name))


def _ranked(counts: DataFrame, key: str, n: str, k: int, largest: bool) -> DataFrame:
    if k < 0:
        raise ValueError("k must be non-negative")
    order = F.col(n).desc() if largest else F.col(n).asc()
    return counts.orderBy(order, F.col(key).asc_nulls_last()).limit(k)


def top_k(counts: DataFrame, key: str, n: str = "n", k: int = 10) -> DataFrame:
    """The k groups with the largest ``n``; ties by key ascending, NULL last."""
    return _ranked(counts, key, n, k, largest=True)


def bottom_k(counts: DataFrame, key: str, n: str = "n", k: int = 15) -> DataFrame:
    """The k groups with the smallest ``n`` among groups present."""
    return _ranked(counts, key, n, k, largest=False)


def top_k_groups(df: DataFrame, key: str = "primary_type", k: int = 10) -> DataFrame:
    """Rows per key value, the k largest groups."""
    return top_k(count_rows_by(df, key), key, "n", k)


def bottom_k_groups(df: DataFrame, key: str = "location_description", k: int = 15) -> DataFrame:
    """Rows per key value, the k smallest groups present."""
    return bottom_k(count_rows_by(df, key), key, "n", k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread: int = 64, salt_of: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, in two bounded steps.

    A single window over a group would sort all of the group's rows in one
    task.  Instead rows are first ranked within (group, hash salt) -- the
    salt is a hash of ``salt_of`` (or of the whole row) into ``spread``
    slices -- keeping k per slice; the final window then sees at most
    ``k * spread`` rows per group.  The result is the same as one window,
    because a row outside its slice's first k cannot be in the group's.
    """
    salt_cols = [F.col(salt_of)] if salt_of else [F.col(c) for c in df.columns]
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(*salt_cols), F.lit(spread)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    kept = (salted.withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") <= k).drop("_rank", "_slice"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (kept.withColumn("_rank", F.row_number().over(final))
            .where(F.col("_rank") <= k).drop("_rank"))
