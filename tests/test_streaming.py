"""Streams: each file once, restarts without loss or repeats, late headers."""

from __future__ import annotations

from blotter.operators import export_lines
from blotter.operators.prepare import prepare_incidents
from blotter.plans import reports
from blotter.session import new_database
from blotter.sources import sinks
from blotter.streaming import export_lines as stream_lines
from blotter.streaming import file_loads
from blotter.streaming import incidents as stream_incidents
from blotter.streaming.common import file_stream
from tests.fixtures import AS_OF_YEAR, EXPECTED, edge_incidents
from tests.test_export_lines import LINES, SCHEMA as LINE_SCHEMA


def test_load_new_files_each_file_once(spark, scratch):
    db = new_database(spark, "s", f"{scratch}/db")
    yearly = reports.yearly_totals(prepare_incidents(edge_incidents(spark)))
    folder = f"{scratch}/landing/yearly_totals"
    sinks.write_report_folder(yearly, folder)
    yearly.write.parquet(f"{folder}/_temporary/0")
    table, path, cp = f"{db}.yearly", f"{scratch}/t", f"{scratch}/cp"
    file_loads.load_new_files(spark, folder, table, path, cp)
    file_loads.load_new_files(spark, folder, table, path, cp)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 7
    sinks.write_report_folder(yearly, folder)
    file_loads.load_new_files(spark, folder, table, path, cp)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 14


def test_folders_of_any_name_load_once(spark, scratch):
    db, landing = new_database(spark, "s", f"{scratch}/db"), f"{scratch}/landing"
    folders = {"yearly": "1L as a", "adhoc-exports": "'x' as b", "Été 2024": "2 as c", "Yearly": "3L as a, 4 as d"}
    for name, columns in folders.items():
        spark.range(3).selectExpr("id", *columns.split(", ")).write.parquet(f"{landing}/{name}")
    for total in (3, 6):  # a restart, then a new file in every folder
        for _ in range(2):
            assert sorted(folders) == file_loads.load_folders(spark, landing, db, f"{scratch}/t", f"{scratch}/cp")
        for name, columns in folders.items():
            table = f"{db}.{file_loads.folder_table(name)}"
            spark.catalog.refreshTable(table)
            rows = spark.table(table)
            assert rows.count() == total and rows.columns == ["id", *[c.split()[-1] for c in columns.split(", ")]]
            spark.range(3).selectExpr("id", *columns.split(", ")).write.mode("append").parquet(f"{landing}/{name}")


def test_running_report_survives_restarts(spark, scratch):
    db = new_database(spark, "s", f"{scratch}/db")
    landing = f"{scratch}/landing"
    df = edge_incidents(spark)
    table = f"{db}.theft"
    for piece in (df.where("id <= 6"), df.where("id > 6")):
        piece.write.mode("append").parquet(landing)
        stream = file_stream(spark, landing, df.schema, max_files_per_trigger=1)
        stream_incidents.stream_report(spark, stream, "top_theft_locations", AS_OF_YEAR, table,
                                       f"{scratch}/t", f"{scratch}/cp")
    stream_incidents.stream_report(spark, file_stream(spark, landing, df.schema),
                                   "top_theft_locations", AS_OF_YEAR, table, f"{scratch}/t",
                                   f"{scratch}/cp")
    spark.catalog.refreshTable(table)
    got = sorted(map(tuple, spark.table(table).collect()), key=repr)
    assert got == sorted(EXPECTED["top_theft_locations"], key=repr)


def test_export_lines_stream_with_header_after_data(spark, scratch):
    db = new_database(spark, "s", f"{scratch}/db")
    landing = f"{scratch}/landing"
    df = spark.createDataFrame(LINES, LINE_SCHEMA)
    later_header = df.where("line_number = 1 AND file_name = 'f1'")
    first = df.subtract(later_header)
    for piece in (first, later_header):
        piece.coalesce(1).write.mode("append").parquet(landing)
        stream_lines.ingest_lines_stream(spark, file_stream(spark, landing, df.schema), db,
                                         scratch, f"{scratch}/cp")
    stream_lines.ingest_lines_stream(spark, file_stream(spark, landing, df.schema), db, scratch,
                                     f"{scratch}/cp")
    got = sorted((r.file_name, r.line_number) for r in stream_lines.read_ingested(spark, db)
                 .collect())
    assert got == [("f1", 2), ("f1", 3), ("f1", 10), ("f1", 11), ("f2", 2)]


def test_running_report_follows_a_new_as_of_year_without_reprocessing(spark, scratch):
    db = new_database(spark, "s", f"{scratch}/db")
    landing = f"{scratch}/landing"
    df = edge_incidents(spark)
    df.write.parquet(landing)
    table, cp = f"{db}.monthly", f"{scratch}/cp"
    for year in (AS_OF_YEAR, AS_OF_YEAR + 1):
        stream_incidents.stream_report(spark, file_stream(spark, landing, df.schema),
                                       "monthly_totals", year, table, f"{scratch}/t", cp)
        spark.catalog.refreshTable(table)
        got = [tuple(r) for r in spark.table(table).collect()]
        want = reports.monthly_totals(prepare_incidents(df), year).collect()
        assert got == [tuple(r) for r in want]
    df.where("id = 1").write.mode("append").parquet(landing)
    stream_incidents.stream_report(spark, file_stream(spark, landing, df.schema),
                                   "monthly_totals", AS_OF_YEAR + 1, table, f"{scratch}/t", cp)
    spark.catalog.refreshTable(table)
    got = [tuple(r) for r in spark.table(table).collect()]
    prepared = prepare_incidents(df.unionByName(df.where("id = 1")))
    assert got == [tuple(r) for r in reports.monthly_totals(prepared, AS_OF_YEAR + 1).collect()]


def test_export_lines_stream_recovers_from_a_failed_batch(spark, scratch, monkeypatch):
    import pytest

    from blotter.sources import sinks as sink_module

    db = new_database(spark, "s", f"{scratch}/db")
    landing = f"{scratch}/landing"
    df = spark.createDataFrame(LINES, LINE_SCHEMA)
    df.coalesce(1).write.parquet(landing)
    real = sink_module.replace_partitions
    calls = {"n": 0}

    def failing(frame, table, path, partition_by):
        if table.endswith("incidents_raw") and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("simulated loss in the middle of a batch")
        return real(frame, table, path, partition_by)

    monkeypatch.setattr(sink_module, "replace_partitions", failing)
    with pytest.raises(Exception):
        stream_lines.ingest_lines_stream(spark, file_stream(spark, landing, df.schema), db,
                                         scratch, f"{scratch}/cp")
    stream_lines.ingest_lines_stream(spark, file_stream(spark, landing, df.schema), db,
                                     scratch, f"{scratch}/cp")
    got = sorted((r.file_name, r.line_number) for r in stream_lines.read_ingested(spark, db)
                 .collect())
    assert got == [("f1", 2), ("f1", 3), ("f1", 10), ("f1", 11), ("f2", 2)]


def test_running_report_recovers_from_a_failed_publish(spark, scratch, monkeypatch):
    import pytest

    from blotter.sources import sinks as sink_module

    db = new_database(spark, "s", f"{scratch}/db")
    landing, table = f"{scratch}/landing", f"{db}.yearly"
    df = edge_incidents(spark)
    df.where("id <= 6").write.parquet(landing)
    stream_incidents.stream_report(spark, file_stream(spark, landing, df.schema),
                                   "yearly_totals", AS_OF_YEAR, table, f"{scratch}/t",
                                   f"{scratch}/cp")
    df.where("id > 6").write.mode("append").parquet(landing)
    real = sink_module.write_table
    calls = {"n": 0}

    def failing(frame, name, path, *args, **kwargs):
        if name == table and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("simulated loss while publishing")
        return real(frame, name, path, *args, **kwargs)

    monkeypatch.setattr(sink_module, "write_table", failing)
    with pytest.raises(Exception):
        stream_incidents.stream_report(spark, file_stream(spark, landing, df.schema),
                                       "yearly_totals", AS_OF_YEAR, table, f"{scratch}/t",
                                       f"{scratch}/cp")
    stream_incidents.stream_report(spark, file_stream(spark, landing, df.schema),
                                   "yearly_totals", AS_OF_YEAR, table, f"{scratch}/t",
                                   f"{scratch}/cp")
    spark.catalog.refreshTable(table)
    assert [tuple(r) for r in spark.table(table).collect()] == EXPECTED["yearly_totals"]


def test_export_lines_are_split_once_for_both_tables(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("in/a.csv", 1, "ID,Block"), ("in/a.csv", 2, "7,X"), ("in/a.csv", 3, "x,X")],
                                  "file_name string, line_number long, line string")
    lines.write.parquet(f"{scratch}/landing")
    kept, typed = [], export_lines.typed_rows
    monkeypatch.setattr(export_lines, "typed_rows", lambda df: kept.append(df.is_cached) or typed(df))
    db = new_database(spark, "split-once", f"{scratch}/db")
    stream_lines.ingest_lines_stream(spark, file_stream(spark, f"{scratch}/landing", lines.schema), db, scratch, f"{scratch}/cp")
    assert [r.id for r in stream_lines.read_ingested(spark, db).collect()] == [7]
    assert [r.reason for r in spark.table(f"{db}.export_quarantine").collect()] == ["bad_id"]
    assert kept == [True]
