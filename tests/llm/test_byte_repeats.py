"""Removal of repeated strings against a direct search."""

from __future__ import annotations

import hashlib
import random

import pytest

from blotter.llm import byte_repeats
from blotter.llm.byte_repeats import remove_repeats


def brute(rows, least):
    out = []
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        others = [o for j, o in data if j is not None and (i is None or j < i)]
        gone = set()
        for at in range(len(text) - least + 1):
            if any(text[at:at + least] in o for o in others):
                gone.update(range(at, at + least))
        spans = sum(p - 1 not in gone for p in gone)
        left = bytes(b for p, b in enumerate(text) if p not in gone)
        out.append((i, len(text), len(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("large", [byte_repeats.LARGE, 2])
def test_equals_direct_search(spark, monkeypatch, large):
    monkeypatch.setattr(byte_repeats, "LARGE", large)
    groups, by_size = [], byte_repeats._by_size
    monkeypatch.setattr(byte_repeats, "_by_size", lambda sent: groups.append(by_size(sent)) or groups[0])
    pick = random.Random(8)
    passages = ["".join(pick.choices("abcdé ", k=n)) for n in (40, 49, 50, 51, 75, 120, 300)]
    rows = []
    for i in range(60):
        noise = ["".join(pick.choices("abcdefghij é\n", k=pick.randint(0, 60))) for _ in range(4)]
        rows.append((pick.choice([i, i, i, 7, None]), "".join(
            x + y[pick.randint(0, 9):] for x, y in zip(noise, pick.choices(passages, k=3)))))
    rows += [(90, None), (91, ""), (92, rows[5][1]), (92, rows[5][1]), (93, "x" * 49), (94, "x" * 49),
             (95, "y" * 200), (96, "y" * 60), (3, "z" * 70)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as anchor")
    found = remove_repeats(table, 50).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found),
                  key=str) == brute(rows, 50)
    in_one_task = groups[0][0].filter("not known").groupBy("anchor").count().collect()
    assert max(r["count"] for r in in_one_task) <= large
    assert (groups[0][1].count() > 0) == (large == 2)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
