"""Steps leave no shuffled copies behind and hold no more copies of the texts than they need."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import mixing, simhash
from blotter.llm.rows import stored
from blotter.session import shared_root


def shuffled_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {os.path.join(folder, name) for root in blocks.localDirsString() for folder, _, names in os.walk(root)
            for name in names if name.startswith("shuffle_")}


def test_shuffled_rows_go_once_a_step_is_stored(spark, scratch):
    before = shuffled_files(spark)
    out = stored(spark.range(1000).repartition(4, "id").withColumn("x", F.col("id") * 2), "test")
    assert out.agg(F.sum("x")).first()[0] == 999_000
    out.repartition(4, "x").write.parquet(scratch)
    after = shuffled_files(spark) - before
    assert len({name.split("_")[1] for name in map(os.path.basename, after)}) <= 2  # only of the sum and the last write


@pytest.fixture()
def hard_to_compress(spark):
    """Documents of random words, and the bytes of their texts; joins shuffle both sides, as they do for large tables."""
    pick, before = random.Random(3), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    texts = [" ".join(f"{pick.getrandbits(64):x}" for _ in range(300)) for _ in range(300)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield (spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string"),
           sum(map(len, texts)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_mixed_texts_are_shuffled_once(spark, scratch, hard_to_compress):
    docs, size = hard_to_compress
    before = shuffled_files(spark)
    mixing.mixed_documents(docs).write.parquet(scratch)
    assert sum(map(os.path.getsize, shuffled_files(spark) - before)) < 2 * size  # the mix has 1.5 times the words


def test_near_duplicates_are_dropped_without_a_copy_of_the_texts(spark, hard_to_compress):
    def held() -> int:
        root = shared_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(d, name)) for d, _, names in os.walk(root) for name in names)

    docs, size = hard_to_compress
    before = held()
    assert simhash.without_near_duplicates(docs).count() == docs.count()
    assert held() - before < size / 4


def test_one_of_equal_rows_is_kept_and_nulls_tell_rows_apart(spark):
    text = " ".join(f"w{n}" for n in range(50))
    rows = [(None, text, None), (None, None, text), (None, text, None), (5, text, "a"), (5, text, "b"), (6, "other words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    found = {tuple(r) for r in simhash.without_near_duplicates(docs).collect()}
    assert found == {(5, text, "a"), (None, None, text), (6, "other words", None)}
    found = simhash.without_near_duplicates(docs.filter("doc_id is null")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, text, None), (None, None, text)], key=str)
