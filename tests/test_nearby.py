"""Series, near repeats and double entries against direct searches over all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from blotter import jobs
from blotter.operators import nearby
from blotter.operators.components import components
from blotter.sources.readers import read_incidents
from tests.plain import ground_distance, read_time

SCHEMA = "id long, case_number string, date string, block string, iucr string, primary_type string, latitude double, longitude double"


@pytest.fixture(scope="module")
def crowded(spark):
    """Made-up incidents that crowd in a few places and weeks, across the date line, with odd values."""
    pick, rows = random.Random(8), []
    for i in range(400):
        date = f"{pick.randint(1, 4)}/{pick.randint(1, 30)}/2015 {pick.randint(1, 12)}:{pick.choice(['00', '30'])}:00 {pick.choice(['AM', 'pm'])}"
        spot = pick.choice([(41.88, -87.63), (0.0, 179.9995), (89.999, 10.0)])
        rows.append((pick.randint(1, 330), pick.choice(["A1", "A2", "A3", None]), pick.choice([date] * 9 + [None, "N/A"]),
                     pick.choice(["001XX N OAK ST", "001XX S OAK ST", "01XX N OAK ST", "", "X", None]),
                     pick.choice(["0400", "041A", None]), pick.choice(["BURGLARY", "BURGLARY", "THEFT", None]),
                     pick.choice([spot[0] + pick.choice([0, 0.004 * pick.random()])] * 9 + [None, math.nan, math.inf]),
                     (spot[1] + 0.004 * pick.random() + 180) % 360 - 180))
    return spark.createDataFrame(rows + rows[:30], SCHEMA)


@pytest.fixture(scope="module", params=["crowded", "sf0.001", "odd"])
def incidents(request, spark, data_root):
    if request.param == "crowded":
        return request.getfixturevalue("crowded")
    return read_incidents(spark, f"{data_root}/{request.param}")


def test_series_equal_a_direct_search(incidents):
    rows = [(r.primary_type, r.id, read_time(r.date), (r.latitude, r.longitude)) for r in incidents.distinct().collect()]
    rows = [r for r in rows if r[0] is not None and r[2] and ground_distance(r[3], r[3]) == 0]
    series = {r[:2]: {r[:2]} for r in rows}
    for a, b in combinations(rows, 2):
        if (a[0] == b[0] and a[1] != b[1] and abs((a[2] - b[2]).total_seconds()) <= 14 * 86_400
                and ground_distance(a[3], b[3]) <= 400 and series[a[:2]] is not series[b[:2]]):
            joined = series[a[:2]] | series[b[:2]]
            series.update(dict.fromkeys(joined, joined))
    want = {(i, kind, min(x for _, x in found), len(found)) for (kind, i), found in series.items() if len(found) > 1}
    got = [tuple(r) for r in nearby.incident_series(incidents).collect()]
    assert len(got) == len(want) and set(got) == want


def test_series_that_are_read_in_small_parts_stay_whole(spark, crowded):
    whole = sorted(nearby.incident_series(crowded).collect())
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert sorted(nearby.incident_series(crowded).collect()) == whole
    finally:
        spark.conf.set(size, before)


def test_links_of_a_crowd_are_not_stored(spark, monkeypatch):
    rows = [(i, None, "1/2/2015 1:00:00 PM", None, None, "THEFT", 41.88 + i * 1e-6, -87.63) for i in range(300)]
    followed = []
    monkeypatch.setattr(nearby, "components", lambda links: followed.append(links.count()) or components(links))
    assert {tuple(r)[2:] for r in nearby.incident_series(spark.createDataFrame(rows, SCHEMA)).collect()} == {(0, 300)}
    assert followed[0] <= len(rows)


def test_double_entries_equal_a_direct_search(incidents):
    def one_change(a, b):
        if a is None or b is None:
            return False
        a, b = sorted((a, b), key=len)
        return a == b or any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a)) if len(a) == len(b)) or any(
            a == b[:i] + b[i + 1:] for i in range(len(b)))

    rows = [(r.id, r.case_number, r.iucr, read_time(r.date), (r.latitude, r.longitude), r.block)
            for r in incidents.distinct().collect()]
    want = defaultdict(int)
    for a, b in combinations(rows, 2):
        signs = (a[1] == b[1] is not None) + (a[2] == b[2] is not None)
        signs += bool(a[3] and b[3]) and abs((a[3] - b[3]).total_seconds()) <= 3600
        if a[0] != b[0] and signs >= 2:
            signs += ground_distance(a[4], b[4]) <= 100 or one_change(a[5], b[5])
            if signs >= 3:
                pair = tuple(sorted((a[0], b[0])))
                want[pair] = max(want[pair], signs)
    got = {(r.id_a, r.id_b): r.signs for r in nearby.duplicate_records(incidents).collect()}
    assert got == want


def test_only_row_numbers_are_stored_under_keys_of_double_entries(crowded):
    plan = nearby.duplicate_records(crowded)._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if "Generate explode" in line]
    assert len(keyed) == 4
    assert all(re.search(r", \[row#\d+L\], false, \[key#\d+L\]$", line) for line in keyed)


def test_near_repeats_count_all_pairs(incidents):
    found = {(r.distance_m, r.delay_days): r for r in nearby.near_repeats(incidents, "BURGLARY").collect()}
    rows = defaultdict(list)
    for r in incidents.filter("primary_type = 'BURGLARY'").collect():
        if read_time(r.date) and ground_distance((r.latitude, r.longitude), (r.latitude, r.longitude)) == 0:
            rows[r.id].append((read_time(r.date), r.latitude, r.longitude))
    rows = [min(r) for r in rows.values()]
    pairs, near, delays = Counter(), Counter(), Counter()
    for a, b in combinations(rows, 2):
        delay = max(7, math.ceil(abs((a[0].date() - b[0].date()).days) / 7) * 7)
        delays[delay] += 1
        metres = max(100, math.ceil(ground_distance(a[1:], b[1:]) / 100) * 100) if ground_distance(a[1:], b[1:]) < 1e6 else 0
        near[metres] += 1
        pairs[metres, delay] += 1
    assert set(found) == {(m, d) for m in (100, 200, 300, 400) for d in (7, 14, 21, 28)}
    for (metres, delay), row in found.items():
        assert row.pairs == pairs[metres, delay]
        mean = near[metres] * delays[delay] / max(1, sum(delays.values()))
        # Pairs share incidents, so their spread is wider than that of single draws.
        assert abs(row.expected - mean) <= 0.1 + mean * 0.1 + math.sqrt(mean)
        assert 0.01 <= row.p_value <= 1


def test_only_rows_near_in_time_are_compared():
    time = np.sort(np.array([random.Random(4).randint(0, 900) for _ in range(500)]))
    for begin, first in ((0, time % 3 != 0), (200, time >= 0)):
        pairs = [tuple(p) for one, two in nearby._followers(time, 20, first, begin) for p in zip(one.tolist(), two.tolist())]
        assert sorted(pairs) == [(i, j) for i in range(500) for j in range(i + 1, 500)
                                 if first[i] and j >= begin and time[j] - time[i] <= 20]


def test_areas_that_share_out_their_draws_count_the_same(crowded, monkeypatch):
    whole = sorted(nearby.near_repeats(crowded, "BURGLARY").collect())
    monkeypatch.setattr(nearby, "CROWD", 10)
    assert sorted(nearby.near_repeats(crowded, "BURGLARY").collect()) == whole


def test_dealt_dates_are_a_permutation():
    for total in (1, 2, 3, 100, 1025):
        dealt = [nearby._shuffled(np.arange(total), total, seed).tolist() for seed in range(3)]
        assert all(sorted(d) == list(range(total)) for d in dealt)
    assert dealt[0] != dealt[1]


def test_jobs_run_on_an_empty_table(spark, crowded, scratch):
    crowded.limit(0).write.parquet(f"{scratch}/incidents.parquet")
    assert jobs.incident_series_job(spark, scratch).count() == 0
    assert jobs.duplicate_case_records_job(spark, scratch).count() == 0
    assert {tuple(r)[2:] for r in jobs.near_repeat_test_job(spark, scratch).collect()} == {(0, 0.0, 1.0)}
