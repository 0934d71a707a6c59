"""Change points and forecasts against direct computations."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from blotter.operators.trends import best_cuts, count_change_points, yearly_totals_nowcast
from blotter.sources.readers import read_incidents
from tests.plain import read_time


def cost(counts, cuts, penalty):
    edges = [0, *cuts, len(counts)]
    runs = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
    return sum(-2 * s * math.log(s / m) for s, m in runs if s) + penalty * len(cuts)


def test_no_other_cutting_costs_less():
    pick = np.random.default_rng(4)
    for _ in range(60):
        counts = pick.poisson(np.repeat(pick.integers(0, 9, 3), 4)).tolist()[:pick.integers(1, 12)]
        penalty = 3 * math.log(len(counts))
        least = min(cost(counts, cuts, penalty) for k in range(len(counts)) for cuts in combinations(range(1, len(counts)), k))
        assert cost(counts, best_cuts(np.array(counts), penalty), penalty) == pytest.approx(least, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_points_of_every_series(spark, data_root, folder):
    incidents = read_incidents(spark, f"{data_root}/{folder}").select("id", "date", "district", "primary_type")
    months = defaultdict(set)
    for r in incidents.collect():
        time = read_time(r.date)
        if time and r.district is not None and r.primary_type is not None:
            months[r.district, r.primary_type].add((time.year * 12 + time.month - 1, r.id))
    first, last = (f(m for line in months.values() for m, _ in line) for f in (min, max))
    found = defaultdict(list)
    for r in count_change_points(incidents).collect():
        found[r.district, r.primary_type].append((r.month.year * 12 + r.month.month - 1 - first, r.mean_before, r.mean_after))
    assert set(found) <= set(months) and found
    for series, line in months.items():
        counts = [0] * (last - first + 1)
        for month, _ in line:
            counts[month - first] += 1
        cuts, penalty = sorted(found[series]), 3 * math.log(len(counts))
        edges = [0, *[c[0] for c in cuts], len(counts)]
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        assert [c[1] for c in cuts] == pytest.approx(means[:-1]) and [c[2] for c in cuts] == pytest.approx(means[1:])
        assert cost(counts, edges[1:-1], penalty) == pytest.approx(cost(counts, best_cuts(np.array(counts), penalty), penalty))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made up"])
def test_forecasts_equal_a_direct_computation(spark, data_root, folder):
    if folder == "made up":
        rows = [(i, y, f"01/02/{u} 01:00:00 AM") for i, (y, u) in enumerate(
            [(2001, 2003), (2001, 2005), (2002, 2002), (2002, 2004), (2003, 2001), (2004, 2009), (2009, 2005), (None, 2012)])]
        incidents = spark.createDataFrame(rows, "id long, year int, updated_on string")
    else:
        incidents = read_incidents(spark, f"{data_root}/{folder}").select("id", "year", "updated_on")
    first, exports = {}, set()
    for r in incidents.filter("year is not null").collect():
        exports.add(read_time(r.updated_on).year)
        first[r.id, r.year] = min(first.get((r.id, r.year), 9999), read_time(r.updated_on).year)
    years = {y for _, y in first}

    def c(y, d):
        return sum(1 for (_, year), export in first.items() if year == y and max(export, y) <= y + d)

    table = {(y, d): c(y, d) for y in years for d in range(max(exports) - y + 1)}
    want = {}
    for k in exports:
        for y in years:
            if table.get((y, k - y)):
                growth = 1.0
                for d in range(k - y, k - min(years)):
                    older = [x for x in years if x + d + 1 <= k]
                    total = sum(table[x, d] for x in older)
                    growth *= sum(table[x, d + 1] for x in older) / total if total else 1.0
                reported = table[y, k - y]
                want[k, y + 3] = (reported, reported * growth, table[y, max(exports) - y])
    got = {(r.export_year, r.year): tuple(r)[2:] for r in yearly_totals_nowcast(incidents).collect()}
    assert set(got) == set(want)
    assert all(got[key] == pytest.approx(want[key]) for key in want)
