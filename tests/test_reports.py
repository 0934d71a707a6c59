"""The five reports on hand-built edge rows, row order included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators.prepare import prepare_incidents
from blotter.plans import pipelines, reports
from tests.fixtures import AS_OF_YEAR, EXPECTED, edge_incidents


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare_incidents(edge_incidents(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_theft_locations(prepared):
    assert rows(reports.top_theft_locations(prepared, AS_OF_YEAR)) == EXPECTED["top_theft_locations"]
    dated = reports.top_theft_locations(prepared, AS_OF_YEAR, require_date=True)
    assert rows(dated) == EXPECTED["top_theft_locations_dated"]


def test_monthly_totals(prepared):
    assert rows(reports.monthly_totals(prepared, AS_OF_YEAR)) == EXPECTED["monthly_totals"]
    trailing = reports.monthly_totals(prepared, AS_OF_YEAR, trailing=True)
    assert rows(trailing) == EXPECTED["monthly_totals_trailing"]
    dated = reports.monthly_totals(prepared, AS_OF_YEAR, require_date=True)
    assert rows(dated) == EXPECTED["monthly_totals_dated"]


def test_yearly_totals(prepared):
    assert rows(reports.yearly_totals(prepared)) == EXPECTED["yearly_totals"]


def test_top_arrest_types(prepared):
    assert rows(reports.top_arrest_types(prepared)) == EXPECTED["top_arrest_types"]


def test_quietest_night_locations(prepared):
    got = rows(reports.quietest_night_locations(prepared))
    assert got == EXPECTED["quietest_night_locations"]


def test_report_schemas(prepared):
    schemas = {name: reports.run_report(prepared, name, AS_OF_YEAR).schema.simpleString()
               for name in reports.REPORTS}
    assert schemas == {
        "top_theft_locations": "struct<location_description:string,count:bigint>",
        "monthly_totals": "struct<month:int,total_crimes:bigint>",
        "yearly_totals": "struct<year:int,total_crimes:bigint>",
        "top_arrest_types": "struct<primary_type:string,arrest_count:bigint>",
        "quietest_night_locations": "struct<location_description:string,location_count:bigint>",
    }


def test_arrest_report_reads_only_its_argument(spark, prepared):
    # A report must not depend on views left behind by other queries.
    spark.createDataFrame([("X", True, 2017)], "primary_type string, arrest boolean, year int") \
        .createOrReplaceTempView("crimes")
    assert rows(reports.top_arrest_types(prepared)) == EXPECTED["top_arrest_types"]


def test_unknown_report_name_fails_before_reading(prepared):
    with pytest.raises(KeyError):
        reports.run_named_report(prepared, "no_such_report", AS_OF_YEAR)


def test_named_report_rows(prepared):
    got = rows(reports.run_named_report(prepared, "monthly_totals", AS_OF_YEAR, True))
    assert got == [("monthly_totals", "2", 1), ("monthly_totals", "3", 0)]


@pytest.mark.parametrize("require_date", [False, True])
def test_one_pass_counts_equal_separate_reports(spark, prepared, require_date):
    counts = pipelines.report_counts(prepared, AS_OF_YEAR, require_date)
    for name in reports.REPORTS:
        one_pass = rows(pipelines.finished_report(counts, name))
        date_guard = require_date and name in ("top_theft_locations", "monthly_totals")
        separate = rows(reports.run_report(prepared, name, AS_OF_YEAR, date_guard))
        assert one_pass == separate, name


def test_hour_of_day_totals(prepared):
    got = rows(reports.hour_of_day_totals(prepared))
    assert got[0] == (None, 2)
    assert sum(n for _, n in got) == 12


def test_backfill_matches_single_year_reports(prepared):
    from blotter.plans.backfill import report_backfill
    back = report_backfill(prepared, 2015, 2024)
    for year in (2016, 2020, 2023):
        theft = sorted(rows(back.where((F.col("as_of_year") == year)
                                       & (F.col("report") == "top_theft_locations"))
                            .select("group_key", "n")), key=repr)
        want = sorted(rows(reports.top_theft_locations(prepared, year)), key=repr)
        assert theft == want
        monthly = sorted(rows(back.where((F.col("as_of_year") == year)
                                         & (F.col("report") == "monthly_totals"))
                              .select(F.col("group_key").cast("int"), "n")), key=repr)
        assert monthly == sorted(rows(reports.monthly_totals(prepared, year)), key=repr)


def test_sql_over_frame_binds_year(spark, prepared):
    from blotter.plans.sql_reports import sql_over_frame
    got = rows(sql_over_frame(spark, prepared, AS_OF_YEAR))
    assert got == EXPECTED["top_theft_locations"]
