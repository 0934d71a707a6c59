"""Helpers the training-data operators share: row keys, stored steps and running totals."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keyed(df: DataFrame, *columns: str) -> DataFrame:
    """Only ``columns``, with a long ``row`` that tells rows with repeated or null ids apart.

    The number comes from a row's place in its input split, and splits change with
    the cores at hand: a later read may number the same rows differently.  Store what is
    used more than once.
    """
    return df.select(F.monotonically_increasing_id().alias("row"), *columns)


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """What is shuffled for a table written meanwhile goes as soon as the table is there.

    Else it would fill the disks until Spark's driver next collects garbage.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that nothing before it runs twice."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, label)
    with _shuffles_dropped(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Store ``df`` dealt out by ``key``, so that later joins on it move only their other side."""
    spark, name = df.sparkSession, f"{label}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _shuffles_dropped(spark):
        (df.repartition(buckets, key).write.option("compression", "zstd").option("path", new_work_dir(spark, label))
         .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return spark.table(name)


def word_count(text: str) -> Column:
    """Number of words in a text column; null counts as empty."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, value: str, chunk: Column, order: str,
                  name: str = "before") -> DataFrame:
    """Add to each row the sum of ``value`` over the earlier rows of its group.

    ``chunk`` cuts a group into parts that are ordered by their number; inside a
    part, ``order`` decides.  Only a part is ever sorted by one task, so a group
    may hold any share of the rows.  ``group`` must not be null.
    """
    cut = df.withColumn("_part", chunk)
    parts = cut.groupBy(group, "_part").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part",
                         F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (cut.join(parts, [group, "_part"])
            .withColumn(name, (F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
                        .cast("long"))
            .drop("_part", "_base"))


def shuffled(column: str, seed: int, parts: int = 4096) -> Column:
    """A part number that deals rows out by a seeded hash, for ``running_total``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(parts))
