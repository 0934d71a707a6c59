"""The two report jobs end to end, on hand-built rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.plans import pipelines
from blotter.session import new_database
from tests.fixtures import AS_OF_YEAR, edge_incidents


def collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_etl_writes_folders_and_appends_tables(spark, scratch):
    db = new_database(spark, "etl", f"{scratch}/db")
    out = f"{scratch}/reports"
    first = collect(pipelines.run_etl(spark, edge_incidents(spark), out, db, AS_OF_YEAR))
    assert ("top_theft_locations", "STREET", 2) in first
    assert ("monthly_totals", None, 1) in first
    for name in ("top_theft_locations", "monthly_totals", "yearly_totals", "top_arrest_types",
                 "quietest_night_locations"):
        files = [f for f in os.listdir(f"{out}/{name}") if not f.startswith((".", "_"))]
        assert len(files) == 1 and os.path.exists(f"{out}/{name}/_SUCCESS")
    second = pipelines.run_etl(spark, edge_incidents(spark), out, db, AS_OF_YEAR)
    copies = second.groupBy("report", "group_key", "n").count()
    assert {r["count"] for r in copies.collect()} == {2}


def test_elt_drops_undated_rows_only_where_it_should(spark, scratch):
    db = new_database(spark, "elt", f"{scratch}/db")
    elt = collect(pipelines.run_elt(spark, edge_incidents(spark), f"{db}.raw", f"{scratch}/raw",
                                    db, f"{scratch}/tables", AS_OF_YEAR))
    assert ("top_theft_locations", "ALLEY", 1) not in elt
    assert ("monthly_totals", None, 1) not in elt
    assert ("yearly_totals", "2015", 3) in elt


def test_etl_equals_elt_without_null_dates(spark, scratch):
    dated = edge_incidents(spark).where(F.col("id").isin(1, 2, 3, 4, 5, 6, 9, 10, 11, 12))
    db1 = new_database(spark, "a", f"{scratch}/db1")
    db2 = new_database(spark, "b", f"{scratch}/db2")
    etl = collect(pipelines.run_etl(spark, dated, f"{scratch}/r", db1, AS_OF_YEAR))
    elt = collect(pipelines.run_elt(spark, dated, f"{db2}.raw", f"{scratch}/raw", db2,
                                    f"{scratch}/t", AS_OF_YEAR))
    assert etl == elt
