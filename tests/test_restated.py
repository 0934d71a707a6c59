"""Restated reports against a recount of every month."""

from __future__ import annotations

from collections import Counter

import pytest

from blotter.plans.restated import restated_reports
from blotter.sources.readers import read_incidents
from tests.plain import read_time


def reports_of(rows, as_of):
    """The five reports over plain rows, as (report, key, n)."""
    groups = {name: Counter() for name in ("top_theft_locations", "monthly_totals", "yearly_totals", "top_arrest_types",
                                           "quietest_night_locations")}
    for r in rows:
        time, year = read_time(r.date), None if r.year is None else r.year + 3
        month, typed = None if time is None else str(time.month), int(r.primary_type is not None)
        if year is not None:
            groups["yearly_totals"][str(year)] += 1
            if r.primary_type == "THEFT" and as_of - 3 <= year <= as_of:
                groups["top_theft_locations"][r.location_description] += 1
            if year == as_of - 5:
                groups["monthly_totals"][month] += typed
            if r.arrest and 2016 <= year <= 2019:
                groups["top_arrest_types"][r.primary_type] += typed
        if time is not None and (time.hour >= 22 or time.hour <= 4):
            groups["quietest_night_locations"][r.location_description] += 1
    for name, sign, k in (("top_theft_locations", -1, 10), ("top_arrest_types", -1, 15), ("quietest_night_locations", 1, 15)):
        first = sorted(groups[name].items(), key=lambda g: (sign * g[1], g[0] is None, (g[0] or "").encode()))[:k]
        groups[name] = dict(first)
    return {(name, key, n) for name, group in groups.items() for key, n in group.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_month_equals_a_recount(spark, data_root, folder):
    incidents = read_incidents(spark, f"{data_root}/{folder}")
    if folder == "odd":  # repeated rows and versions of one time; fewer ids keep the recount short
        incidents = incidents.where("id % 10 = 3")
    rows = sorted(incidents.distinct().collect(), key=lambda r: (
        read_time(r.updated_on), [(v is not None, v) for v in r]))
    found = {}
    for r in restated_reports(incidents).collect():
        found.setdefault(r.as_of_month, []).append((r.report, r.group_key, r.n))
    months = [(read_time(r.updated_on).year, read_time(r.updated_on).month) for r in rows]
    latest, at = {}, 0
    year, month = months[0]
    while (year, month) <= months[-1]:
        while at < len(rows) and months[at] <= (year, month):
            latest[rows[at].id] = rows[at]
            at += 1
        this = [found.pop(d) for d in list(found) if (d.year, d.month) == (year, month)]
        assert len(this) == 1 and len(this[0]) == len(set(this[0]))
        assert set(this[0]) == reports_of(latest.values(), year), (year, month)
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    assert not found
