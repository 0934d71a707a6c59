"""Repeated line runs against a brute-force search."""

from __future__ import annotations

import random

from blotter.llm.line_runs import without_repeated_lines

SCHEMA = "doc_id long, text string, name_0 string"


def brute(rows, min_words):
    """Try every run of every document against every earlier place."""
    docs = [(i is None, i or 0, n, (t or "").split("\n")) for n, (i, t) in enumerate(rows)]
    seen, out = {}, []
    for _, _, n, lines in sorted(docs, key=lambda d: d[:3]):
        used = [(i, x) for i, x in enumerate(lines) if x.split()]
        drop = set()
        for a in range(len(used)):
            for b in range(a + 1, len(used) + 1):
                run = tuple(x for _, x in used[a:b])
                if sum(len(x.split()) for x in run) >= min_words and seen.setdefault(run, (n, a)) != (n, a):
                    drop.update(range(used[a][0], used[b - 1][0] + 1))
        out.append((n, [x for i, x in enumerate(lines) if i not in drop]))
    return dict(out)


def test_equals_brute_force(spark):
    pick = random.Random(3)
    lines = ["a", "b c", "d e f", "g h", "", " ", "i j k l m n"]
    rows = [(pick.choice([None, 1, 2, 3]) if n < 6 else n,
             "\n".join(pick.choices(lines, k=pick.randint(0, 9)))) for n in range(40)]
    rows += [(50, None), (51, rows[3][1]), (51, rows[3][1])]
    table = spark.createDataFrame([(i, t, str(n)) for n, (i, t) in enumerate(rows)], SCHEMA).coalesce(1)
    for min_words in (1, 4, 9):
        expected = brute(rows, min_words)
        found = without_repeated_lines(table, min_words).collect()
        assert len(found) == len(rows)
        for r in found:
            left = (r.text or "").split("\n")
            assert [x for x in left if x.split()] == [x for x in expected[int(r.name_0)] if x.split()]
    assert [r.text for r in found if r.doc_id == 50] == [None]


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
