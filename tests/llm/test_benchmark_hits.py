"""Benchmark passages: hits against a direct search, and what is taken out."""

from __future__ import annotations

import random
import re

import pytest

from blotter.llm.benchmark_hits import find_benchmark, without_benchmark

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def searched(text, items, length):
    """The hit words and found items by comparing every window with every other."""
    words, hit, found = WORDS.findall(lowered(text)), set(), set()
    for name, item in items:
        sought = WORDS.findall(lowered(item))
        size = min(length, len(sought))
        for i in range(len(sought) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == sought[i:i + size]:
                    hit |= set(range(at, at + size))
                    found.add(name)
    return len(words), len(hit), sorted(map(str, found - {None}))


@pytest.fixture(scope="module")
def tables():
    """Made-up texts of few words, so that windows often match, and odd rows."""
    pick = random.Random(5)

    def text(n):
        return "".join(pick.choice(["a", "B", "é", "7", "Ça"]) + pick.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(pick.randint(1, 9))) for i in range(12)] + [(3, text(7)), (None, text(6)), (98, ""), (99, None)]
    documents = [(i, text(pick.randint(0, 60))) for i in range(60)] + [(60, None), (61, ""), (61, ""), (None, "A b")]
    return documents, items


@pytest.mark.parametrize("part_bytes", [1 << 20, 20])
def test_hits_equal_a_direct_search(spark, tables, part_bytes):
    documents, items = tables
    found = find_benchmark(spark.createDataFrame(documents, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"), 5, part_bytes)
    got = [(r.doc_id, r.found.n_words, r.found.n_hit, r.found["items"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(((d, *searched(t, items, 5)) for d, t in documents), key=repr)


def test_stretches_or_documents_are_taken_out(spark):
    # A made-up benchmark item and three made-up documents.
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it, {item.upper()}! After it.", "x"), (2, "nothing of it", "y"), (3, None, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = without_benchmark(documents, benchmark).collect()
    assert sorted(map(tuple, cut)) == [(1, "Before it, ! After it.", "x"), *rows[1:]]
    assert sorted(r.doc_id for r in without_benchmark(documents, benchmark, whole=True).collect()) == [2, 3]
    nothing = benchmark.limit(0)
    assert sorted(map(tuple, without_benchmark(documents, nothing).collect())) == rows
    assert find_benchmark(documents.limit(0), benchmark).count() == 0
