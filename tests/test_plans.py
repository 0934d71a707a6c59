"""Physical plan shape: bounded top-k, no Python in the report path, pruning."""

from __future__ import annotations

import contextlib
import io

from blotter.operators.prepare import prepare_incidents
from blotter.plans import pipelines, reports
from blotter.sources.readers import read_incidents


def plan(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_ranked_reports_use_take_ordered(spark, data_root):
    prepared = prepare_incidents(read_incidents(spark, f"{data_root}/sf0.001"))
    for name in ("top_theft_locations", "top_arrest_types", "quietest_night_locations"):
        text = plan(reports.run_report(prepared, name, 2024))
        assert "TakeOrderedAndProject" in text, name


def test_reports_stay_in_the_jvm_and_read_few_columns(spark, data_root):
    prepared = prepare_incidents(read_incidents(spark, f"{data_root}/sf0.001"))
    text = plan(pipelines.report_counts(prepared, 2024))
    assert "PythonUDF" not in text and "EvalPython" not in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and "updated_on" not in scan[0] and "latitude" not in scan[0]


def test_five_reports_cost_one_scan_and_one_shuffle(spark, data_root):
    prepared = prepare_incidents(read_incidents(spark, f"{data_root}/sf0.001"))
    text = plan(pipelines.report_counts(prepared, 2024))
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in text


def test_year_windows_reach_the_parquet_scan(spark, data_root):
    from blotter import jobs

    text = plan(jobs.top_arrest_types_job(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed
    assert "GreaterThanOrEqual(year,2013)" in pushed[0]
    assert "LessThanOrEqual(year,2016)" in pushed[0]
