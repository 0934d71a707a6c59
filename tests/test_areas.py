"""The map for publication: whole, without overlaps, anonymous and as fine as possible."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from blotter.operators import areas
from blotter.operators.areas import anonymous_map
from blotter.session import checkpointed
from blotter.sources.readers import read_incidents

SCHEMA = "id long, latitude double, longitude double"


def check(rows, areas, least):
    """Every promise of the map, tested directly on its rows (id, latitude, longitude)."""
    rows = {r for r in rows if all(x is not None and math.isfinite(x) for x in r)}
    held = 0
    for south, north, west, east, n in areas:
        inside = [r for r in rows if south <= r[1] < north and west <= r[2] < east]
        held += len(inside)
        assert len({r[0] for r in inside}) == n >= least
        for axis in (1, 2):
            for cut in {r[axis] for r in inside}:
                assert min(len({r[0] for r in inside if (r[axis] < cut) is side}) for side in (True, False)) < least
    for i, a in enumerate(areas):
        for b in areas[:i]:
            assert a[1] <= b[0] or b[1] <= a[0] or a[3] <= b[2] or b[3] <= a[2]
    assert held == (len(rows) if len({r[0] for r in rows}) >= least else 0)


@pytest.mark.parametrize("task_rows", [30, 50_000])
def test_invented_positions(spark, task_rows):
    pick = np.random.default_rng(8)
    rows = [(int(i), float(a), float(b)) for i, a, b in zip(pick.integers(0, 150, 300), pick.integers(0, 12, 300), pick.normal(size=300))]
    rows += [(1000 + i, 5.0, 0.25) for i in range(90)]  # a third at one address
    rows += rows[:9] + [(5, None, 1.0), (6, 1.0, float("nan")), (7, float("inf"), 1.0)]
    areas = [tuple(r) for r in anonymous_map(spark.createDataFrame(rows, SCHEMA), 5, task_rows).collect()]
    assert len(areas) > 10
    check(rows, areas, 5)


def test_points_stay_where_they_are_while_large_areas_are_cut(spark, monkeypatch):
    run = []

    def watched(df):
        done = checkpointed(df)
        run.append(df)
        return done

    monkeypatch.setattr(areas, "checkpointed", watched)
    rows = [(i, float(i % 17), float(i)) for i in range(200)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent anywhere
    try:
        found = [tuple(r) for r in anonymous_map(spark.createDataFrame(rows, SCHEMA), 5, 50).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    check(rows, found, 5)
    cuts = [df for df in run if "south" in df.columns]
    assert len(cuts) > 2
    assert not [df for df in cuts if "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()]


def test_large_areas_are_cut_from_short_summaries(spark, monkeypatch):
    run = []
    monkeypatch.setattr(areas, "checkpointed", lambda df: run.append(df) or checkpointed(df))
    rows = [(i, float(i % 97), float(i)) for i in range(2_000)]
    found = [tuple(r) for r in anonymous_map(spark.createDataFrame(rows, SCHEMA), 20, 500).collect()]
    check(rows, found, 20)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in run]
    summaries = [a for p in plans for a in re.findall(r"percentile_approx\(\w+#\d+, 0.5, (\d+)", p)]
    assert summaries and {*summaries} == {"100"}


def test_places_are_joined_to_their_incidents_once(spark, monkeypatch):
    run = []
    monkeypatch.setattr(areas, "checkpointed", lambda df: run.append(df) or checkpointed(df))
    rows = [(i % 40, float(i % 7), float(i % 3)) for i in range(60)] + [(0, 9.0, 9.0), (100, 1.0, 1.0), (100, 1.0, 1.0)]
    nameless = [(None, 2.0, 2.0), (None, 3.0, 2.0)]
    found = [tuple(r) for r in anonymous_map(spark.createDataFrame(rows + nameless, SCHEMA), 5).collect()]
    check(rows, found, 5)
    assert run[0]._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


@pytest.mark.parametrize("n", [0, 4, 5])
def test_few_incidents(spark, n):
    rows = [(i, float(i), 1.0) for i in range(n)]
    areas = [tuple(r) for r in anonymous_map(spark.createDataFrame(rows, SCHEMA), 5).collect()]
    assert len(areas) == (n == 5)
    check(rows, areas, 5)


@pytest.mark.parametrize("folder, task_rows", [("sf0.01", 2_000), ("odd", 50_000)])
def test_stored_incidents(spark, data_root, folder, task_rows):
    incidents = read_incidents(spark, f"{data_root}/{folder}").select("id", "latitude", "longitude")
    areas = [tuple(r) for r in anonymous_map(incidents, task_rows=task_rows).collect()]
    assert len(areas) > 100
    check([tuple(r) for r in incidents.collect()], areas, 20)
