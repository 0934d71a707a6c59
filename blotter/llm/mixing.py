"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and the stream is cut
into blocks of equally many words.  The schedule deals the blocks out evenly: the
numbers 0, 1, 2, ... are points of the van der Corput sequence once their bits are
reversed, and the cumulative weights tell which source a point belongs to.  A
source whose share is n blocks owns n neighbouring points, so it gets exactly n
slots, spread over the whole schedule.  Its slots are ranked, and the k-th slot takes
its k-th block.  A source that is wanted more than once starts over at its first block.

Null and empty texts have no words and are never taken.  Repeated rows and repeated
or null ids count as documents of their own; null is a source like any other.
An empty table gives an empty mix.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.rows import WORD, bucketed, running_total, shuffled, stored, word_count

POINTS = 1 << 16
WORDS = re.compile(WORD)


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float,
                   epochs: float) -> DataFrame:
    """Words to take from each source; ``totals`` has one row per source with its ``source_size``.

    Sources in code-point order (null last) get ``weights`` in turn and share
    ``share`` times all words.  No target passes ``epochs`` times its source; what
    is over goes to the others by weight until no target is above its limit.

    Raising a common level until the limited targets fill the budget gives the same
    result: the level is the largest value of (budget left / weight left) when sources
    reach their limits in the order of limit / weight.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(by_limit),
                                                                F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_limit),
                                                           F.lit(0.0))
    return (totals
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.get(turn, (F.col("source_no") - 1) % len(weights)))
            .withColumn("limit", F.col("source_size") * F.lit(float(epochs)))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: (slot, source_no, block), blocks numbered from 0 in each source."""
    n_blocks = F.ceil(F.round("target") / block_words)
    in_order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    bits = F.greatest(F.lit(1), F.ceil(F.log2(F.sum("n_blocks").over(Window.partitionBy()))))
    points = (sources.withColumn("n_blocks", n_blocks).filter("n_blocks > 0")
              .withColumn("first", F.coalesce(F.sum("n_blocks").over(in_order), F.lit(0)))
              .withColumn("bits", bits.cast("int"))
              .select("source_no", "first", "n_blocks", "bits",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1,
                                           F.lit(POINTS).cast("long"))).alias("start"))
              .repartition("source_no", "start")
              .select("source_no", "bits", F.explode(F.sequence(
                  F.col("first") + F.col("start"),
                  F.col("first") + F.least(F.col("start") + POINTS, "n_blocks") - 1)).alias("point")))
    reverse = F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0")))
    slots = points.select("source_no", F.conv(reverse, 2, 10).cast("long").alias("slot"),
                          F.lit(1).alias("one"))
    return running_total(slots, "source_no", "one", F.floor(F.col("slot") / POINTS), "slot",
                         "block").drop("one")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                epochs: float = 2.0, block_words: int = 1024, seed: int = 17
                ) -> tuple[DataFrame, DataFrame]:
    """Mix ``documents`` (row, source, size in words); give the sources' targets and the mix.

    The mix has one row per piece of a document in a block: (slot, row, epoch,
    first_word, n_words).  Ordered by slot, it is the sequence to train on.
    """
    sources = source_targets(documents.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, epochs)
    texts = (documents.filter("size > 0").withColumnRenamed("source", "_source")
             .join(sources, F.col("_source").eqNullSafe(F.col("source"))))
    placed = running_total(texts, "source_no", "size", shuffled("row", seed), "row")
    begin = F.col("before") + F.col("epoch") * F.col("source_size")
    pieces = (placed
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(int(-(-epochs // 1)) - 1))))
              .withColumn("begin", begin)
              .withColumn("end", F.least(F.col("begin") + F.col("size"),
                                         F.round("target").cast("long")))
              .filter("begin < end")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words),
                                                        F.floor((F.col("end") - 1) / block_words))))
              .withColumn("first", F.greatest("begin", F.col("block") * block_words))
              .withColumn("last", F.least("end", (F.col("block") + 1) * block_words)))
    mix = (schedule(sources, block_words).join(pieces, ["source_no", "block"])
           .select("slot", "row", "epoch", (F.col("first") - F.col("begin")).alias("first_word"),
                   (F.col("last") - F.col("first")).alias("n_words")))
    return sources, mix


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, in the input's columns: one row for each time one is taken.

    They are in the order of their first slots, so sources alternate.  Where a source's target ends
    inside a document, its text is kept as it is up to the last word taken.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, taken: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else t[:next(islice(WORDS.finditer(t), n - 1, None)).end()]
                          for t, n in zip(texts, taken)], dtype=object)

    # Texts are dealt out by row once, so that the last join doesn't hold a second shuffled copy of them all.
    rows = bucketed(documents.withColumn("_row", F.monotonically_increasing_id()), "_row", "numbered_documents")
    sizes = stored(rows.select(F.col("_row").alias("row"), "source", word_count("text").alias("size")), "document-sizes")
    _, mix = mix_sources(sizes, **options)
    taken = (mix.groupBy("row", "epoch").agg(F.sum("n_words").alias("_taken"),
                                             F.min(F.struct("slot", "first_word", "row")).alias("_place"))
             .join(sizes, "row").select(F.col("row").alias("_row"), "_taken", "_place",
                                        (F.col("_taken") < F.col("size")).alias("_cut")))
    taken = stored(taken, "taken-documents")
    # Slots are dense, so a document's place tells its partition, and its text is moved there directly.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = taken.agg(F.max("_place.slot")).first()[0] or 0
    shortened = cut(F.when(F.col("_cut"), F.col("text")), "_taken")  # only texts that are cut leave the JVM
    return (rows.join(taken, "_row").repartitionById(parts, F.floor(F.col("_place.slot") * parts / (slots + 1)).cast("int"))
            .sortWithinPartitions("_place").withColumn("text", F.coalesce(shortened, "text")).select(*documents.columns))
