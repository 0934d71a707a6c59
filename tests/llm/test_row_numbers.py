"""Rows keep their numbers when the input is split differently between two reads."""

from __future__ import annotations

import pytest

from blotter.llm import byte_repeats, simhash, vector_duplicates

SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture()
def table(spark, scratch):
    """40 documents and vectors in 8 files; each of the last 20 is a copy of one of the first."""
    rows = [(i, " ".join(f"w{i % 20}x{n}" for n in range(40)), [float(i % 20 == k) for k in range(20)], 1)
            for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, embedding array<float>, label int").repartition(
        8, "doc_id").write.parquet(scratch)
    spark.conf.set(SPLITS, "8")
    yield spark.read.parquet(scratch)
    spark.conf.unset(SPLITS)


def test_near_duplicates_keep_one_of_each(spark, table):
    found = simhash.without_near_duplicates(table)
    spark.conf.set(SPLITS, "1")
    assert sorted(r.doc_id for r in found.collect()) == list(range(20))


def test_vectors_keep_the_first_of_each(spark, table):
    found = vector_duplicates.duplicate_vectors(table.withColumnRenamed("doc_id", "vec_id"))
    spark.conf.set(SPLITS, "1")
    assert sorted(r.vec_id for r in found.collect() if r.kept) == list(range(20))


def test_repeated_text_is_cut_from_its_own_document(spark, scratch, table):
    texts = table.selectExpr("doc_id", "concat(text, ' end ', doc_id) as text")
    found = byte_repeats.remove_repeats(texts)
    spark.conf.set(SPLITS, "1")
    assert sorted(r.doc_id for r in found.collect() if r.n_removed) == list(range(20, 40))
