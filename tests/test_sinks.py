"""Report folders, catalog tables, loads that survive catalog loss, and merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.operators.prepare import prepare_incidents
from blotter.plans import reports
from blotter.session import new_database
from blotter.sources import sinks
from blotter.sources.readers import read_incident_csv
from tests.fixtures import edge_incidents
from tests.test_plans import plan as physical_plan


def data_files(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))


def yearly(spark):
    return reports.yearly_totals(prepare_incidents(edge_incidents(spark)))


def test_report_folder_is_replaced_by_one_file(spark, scratch):
    folder = f"{scratch}/yearly_totals"
    for _ in range(2):
        sinks.write_report_folder(yearly(spark), folder)
        assert len(data_files(folder)) == 1
        assert os.path.exists(f"{folder}/_SUCCESS")
    assert spark.read.parquet(folder).count() == 7


def test_append_snapshot_and_catalog_loss(spark, scratch):
    db = new_database(spark, "t", f"{scratch}/db")
    folder, table, path = f"{scratch}/yearly_totals", f"{db}.yearly", f"{scratch}/tables/yearly"
    sinks.write_report_folder(yearly(spark), folder)
    sinks.load_report_folder(spark, folder, table, path, mode="append")
    sinks.load_report_folder(spark, folder, table, path, mode="append")
    assert spark.table(table).count() == 14
    assert spark.table(table).schema.simpleString() == "struct<year:int,total_crimes:bigint>"
    spark.sql(f"DROP TABLE {table}")
    sinks.load_report_folder(spark, folder, table, path, mode="append")
    assert spark.table(table).count() == 21
    sinks.load_report_folder(spark, folder, table, path, mode="overwrite")
    assert spark.table(table).count() == 7


def test_raw_table_partitions_by_year_with_null(spark, scratch):
    db = new_database(spark, "t", f"{scratch}/db")
    prepared = prepare_incidents(edge_incidents(spark))
    for _ in range(2):
        sinks.write_raw_table(prepared, f"{db}.raw", f"{scratch}/raw")
    back = sinks.read_raw_table(spark, f"{db}.raw", prepared.columns)
    assert back.columns == prepared.columns
    assert sorted(back.collect(), key=repr) == sorted(prepared.collect(), key=repr)
    parts = sorted(os.listdir(f"{scratch}/raw"))
    assert "year=__HIVE_DEFAULT_PARTITION__" in parts
    plan = physical_plan(back.where(F.col("year") == 2017))
    assert "PartitionFilters" in plan and "year" in plan


def test_query_to_table_replaces(spark, scratch):
    db = new_database(spark, "t", f"{scratch}/db")
    for _ in range(2):
        sinks.query_to_table(spark, "SELECT 1 AS x UNION ALL SELECT 2", f"{db}.q", f"{scratch}/q")
    assert sorted(r.x for r in spark.table(f"{db}.q").collect()) == [1, 2]


def test_merge_latest_is_idempotent_and_order_free(spark, scratch):
    db = new_database(spark, "t", f"{scratch}/db")
    rows = [(1, "a", "01/01/2020 01:00:00 AM"), (1, "b", "01/02/2020 01:00:00 AM"),
            (2, "c", "01/01/2020 01:00:00 AM"), (3, "d", "06/01/2020 01:00:00 PM"),
            (3, "e", "05/01/2020 01:00:00 PM")]
    df = spark.createDataFrame(rows, "id bigint, v string, updated_on string")
    one, two = df.where("v in ('b', 'c', 'e')"), df.where("v in ('a', 'd')")
    for batch in (one, two, one, two):
        sinks.merge_latest(spark, batch, f"{db}.m", f"{scratch}/m")
    got = sorted((r.id, r.v) for r in sinks.read_merged(spark, f"{db}.m").collect())
    assert got == [(1, "b"), (2, "c"), (3, "d")]


def test_csv_reader_round_trip(spark, scratch):
    os.makedirs(scratch)
    path = f"{scratch}/incidents.csv"
    # Made-up export rows with a quoted comma, doubled quotes and leading zeros.
    with open(path, "w") as fh:
        fh.write("ID,Date,Primary Type,Location Description,Arrest,Year,IUCR\n")
        fh.write('1,01/05/2015 01:05:00 PM,THEFT,"SCHOOL, PUBLIC",true,2015,0820\n')
        fh.write('2,,BATTERY,"say ""hi""",false,,0460\n')
    inferred = read_incident_csv(spark, path, escape='"')
    assert inferred.schema["IUCR"].dataType.simpleString() == "int"
    text = read_incident_csv(spark, path, infer_schema=False, escape='"')
    got = [tuple(r) for r in text.select("IUCR", "Location Description").collect()]
    assert got == [("0820", "SCHOOL, PUBLIC"), ("0460", 'say "hi"')]
    prepared = prepare_incidents(text)
    assert "Primary_Type" in prepared.columns
    assert [r.Year for r in prepared.collect()] == [2018, None]


def test_merged_ids_survive_a_lost_catalog_entry_and_compaction(spark, scratch):
    db = new_database(spark, "t", f"{scratch}/db")
    rows = [(i, f"v{i}", "01/01/2020 01:00:00 AM") for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, v string, updated_on string")
    sinks.merge_latest(spark, df, f"{db}.m", f"{scratch}/m")
    spark.sql(f"DROP TABLE {db}.m")
    newer = df.where("id < 4").withColumn("updated_on", F.lit("01/02/2020 01:00:00 AM"))
    sinks.merge_latest(spark, newer, f"{db}.m", f"{scratch}/m")
    for _ in range(2):
        got = sinks.read_merged(spark, f"{db}.m").collect()
        assert sorted(r.id for r in got) == list(range(40))
        assert sum(r.updated_on == "01/02/2020 01:00:00 AM" for r in got) == 4
        if spark.table(f"{db}.m").count() == 44:
            sinks.compact_merged(spark, f"{db}.m", f"{scratch}/m2")
    assert spark.table(f"{db}.m").count() == 40


def test_partitioned_tables_survive_a_lost_catalog_entry(spark, scratch):
    db = new_database(spark, "t", f"{scratch}/db")
    for part in (1, 2, 2):
        sinks.replace_partitions(spark.createDataFrame([(part * 10, part)], "x int, p int"),
                                 f"{db}.t", f"{scratch}/t", ["p"])
        spark.sql(f"DROP TABLE {db}.t")
    sinks.register_existing(spark, f"{db}.t", f"{scratch}/t")
    assert sorted(r.x for r in spark.table(f"{db}.t").collect()) == [10, 20]


def test_replacing_a_table_ignores_the_sessions_overwrite_mode(spark, scratch):
    db = new_database(spark, "t", f"{scratch}/db")
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        for years in ([2001, 2002], [2002]):
            sinks.write_raw_table(spark.createDataFrame([(y, "x") for y in years], "year int, v string"),
                                  f"{db}.raw", f"{scratch}/raw")
    finally:
        spark.conf.unset(key)
    assert [r.year for r in spark.table(f"{db}.raw").collect()] == [2002]
