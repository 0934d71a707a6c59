"""Spelling variants, on invented values and against a direct search."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from blotter.operators.spellings import plain_form, spelling_variants
from blotter.sources.readers import read_incidents


def direct(values):
    counts, groups = Counter(v for v in values if v is not None), defaultdict(list)
    for value in counts:
        groups[plain_form(value)].append(value)
    return {(v, counts[v], min(g, key=lambda x: (-counts[x], x.encode()))) for g in groups.values() if len(g) > 1 for v in g}


def test_what_counts_as_the_same_word():
    same = ["CAFÉ  bar", "café BAR ", " Café\tbar"]
    assert len({plain_form(v) for v in same}) == 1
    assert len({plain_form(v) for v in ("CAFÉ BAR", "CAFE BAR", "CAFÉBAR", "")}) == 4


def test_the_most_frequent_spelling_is_chosen(spark):
    values = ["STREET", " street", "Street ", "Street ", "ALLEY", "b", "B", None, "", "  "]
    df = spark.createDataFrame([(v, "x") for v in values], "a string, b string")
    found = spelling_variants(df, ["a", "b"]).collect()
    assert {tuple(r)[1:] for r in found} == direct(values) and {r.column_name for r in found} == {"a"}
    assert {r.canonical for r in found} == {"Street ", "B", ""}
    assert spelling_variants(df.limit(0), ["a"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_incidents(spark, data_root, folder):
    incidents = read_incidents(spark, f"{data_root}/{folder}").select("primary_type", "location_description")
    rows = incidents.collect()
    found = spelling_variants(incidents, incidents.columns).collect()
    for column in incidents.columns:
        assert {tuple(r)[1:] for r in found if r.column_name == column} == direct([r[column] for r in rows])
