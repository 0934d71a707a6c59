"""Grouped counts and top/bottom-k with NULL keys, ties and exact text keys."""

from __future__ import annotations

from blotter.operators.counts import (bottom_k_groups, count_rows_by, count_values_by,
                                      top_k_groups)

# Made-up rows: keys differing only by case, white space or Unicode form
# (precomposed and decomposed E with acute accent) must stay apart.
ROWS = [("CAFÉ", "A"), ("CAFÉ", "A"), ("CAFÉ", None), ("street", "B"),
        ("STREET", "B"), ("STREET ", None), (None, "C"), (None, None), ("STREET", "B")]
SCHEMA = "location_description string, primary_type string"


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_count_rows_and_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert as_dict(count_rows_by(df, "location_description")) == {
        "CAFÉ": 2, "CAFÉ": 1, "street": 1, "STREET": 2, "STREET ": 1, None: 2}
    assert as_dict(count_values_by(df, "location_description", "primary_type")) == {
        "CAFÉ": 2, "CAFÉ": 0, "street": 1, "STREET": 2, "STREET ": 0, None: 1}


def test_top_and_bottom_k_break_ties_by_key_null_last(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    top = [tuple(r) for r in top_k_groups(df, "location_description", 3).collect()]
    assert top == [("CAFÉ", 2), ("STREET", 2), (None, 2)]
    bottom = [tuple(r) for r in bottom_k_groups(df, "location_description", 2).collect()]
    assert bottom == [("CAFÉ", 1), ("STREET ", 1)]
    everything = bottom_k_groups(df, "location_description", 100).count()
    assert everything == 6


def test_counts_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(ROWS * 7, SCHEMA)
    one = sorted(count_rows_by(df.coalesce(1), "location_description").collect(), key=repr)
    many = sorted(count_rows_by(df.repartition(5), "location_description").collect(), key=repr)
    assert one == many


def test_top_k_per_group_equals_one_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from blotter.operators.counts import top_k_per_group

    rows = [(g, f"k{i}", (i * 7919 + g) % 23) for g in range(4) for i in range(300)]
    rows += [(0, None, 22), (0, "k0", 22)]  # made-up ties and a NULL key
    df = spark.createDataFrame(rows, "g int, key string, n int")
    order = [F.col("n").desc(), F.col("key").asc_nulls_last()]
    got = top_k_per_group(df, ["g"], order, 5, spread=7, salt_of="key")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("r", F.row_number().over(w)).where("r <= 5").drop("r")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
