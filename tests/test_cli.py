"""The command-line entry points run the publishing jobs."""

from __future__ import annotations

from blotter.__main__ import main
from blotter.plans import pipelines
from blotter.session import new_database
from tests.fixtures import AS_OF_YEAR, edge_incidents


def test_cli_etl_and_elt_match_the_library(spark, scratch):
    src = f"{scratch}/incidents"
    edge_incidents(spark).write.parquet(src)
    etl = main(["etl", "--input", src, "--format", "parquet", "--out", f"{scratch}/reports",
                "--table-dir", f"{scratch}/tables", "--database", "cli_etl",
                "--as-of-year", str(AS_OF_YEAR)], spark)
    db = new_database(spark, "lib", f"{scratch}/lib")
    lib = pipelines.run_etl(spark, edge_incidents(spark), f"{scratch}/r2", db, AS_OF_YEAR)
    assert sorted(etl.collect(), key=repr) == sorted(lib.collect(), key=repr)
    elt = main(["elt", "--input", src, "--format", "parquet", "--raw-table", "cli_elt_raw.raw",
                "--raw-path", f"{scratch}/raw", "--table-dir", f"{scratch}/elt",
                "--database", "cli_elt", "--as-of-year", str(AS_OF_YEAR)], spark)
    assert ("yearly_totals", "2015", 3) in [tuple(r) for r in elt.collect()]
