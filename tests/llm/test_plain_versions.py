"""Fingerprints, source targets, priced packing patterns and host parts against plain computations."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from blotter.llm import mixing, packing, page_text, simhash


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É é a b c", "a b a b a b a", "x y z\tw " * 40])
def test_fingerprint_bits_are_majorities_of_shingle_hashes(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3, 42) == expected


def test_sources_weigh_by_their_place_in_name_order(spark):
    sizes = {"b": 100, "a": 1000, None: 400, "c": 300, "É": 50}
    rows = [(n, n, source, size) for n, (source, size) in enumerate(sizes.items())]
    sources, _ = mixing.mix_sources(spark.createDataFrame(rows, "row long, doc_id long, source string, size long"))
    weights, total = {"a": 3, "b": 1, "c": 2, "É": 3, None: 1}, 1.5 * sum(sizes.values())
    full: set = set()
    while True:  # full sources stay at twice their size, the others share what is left
        left = total - sum(2 * sizes[s] for s in full)
        open_ = sum(w for s, w in weights.items() if s not in full)
        expected = {s: 2 * sizes[s] if s in full else left * w / open_ for s, w in weights.items()}
        over = {s for s in weights if s not in full and expected[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert {r.source: r.target for r in sources.collect()} == pytest.approx(expected)


def test_priced_patterns_are_used_for_many_documents(monkeypatch):
    priced, knapsack = [], packing._knapsack
    monkeypatch.setattr(packing, "_knapsack", lambda *a: priced.append(knapsack(*a)) or priced[-1])
    tails = np.clip(np.random.default_rng(0).lognormal(5.5, 1, 10_000), 1, 1023).astype(int)
    lengths, counts = np.unique(tails, return_counts=True)
    counts = dict(zip(lengths.tolist(), counts.tolist()))
    patterns = packing.packing_patterns(counts, 1024, rounds=60)
    found = {tuple((int(n), int(k)) for n, k in zip(lengths, p) if k) for p in priced}
    assert found & {tuple(p.items()) for _, p in patterns}
    assert all(sum(n * k for n, k in p.items()) <= 1024 for _, p in patterns)
    assert packing._placements(counts, 1024)[1] * 1024 * 0.997 <= tails.sum()


def test_pages_of_a_large_host_are_split(spark):
    hosts = [("large",)] * 50 + [(f"h{n}",) for n in range(50)]
    parts = page_text.host_parts(spark.createDataFrame(hosts, "host string"), 20).collect()
    assert [tuple(r) for r in parts] == [("large", 10)]
