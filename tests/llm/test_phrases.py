"""Phrase mining: counts and scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from blotter.llm import phrases
from blotter.llm.phrases import collocations, leading


def counted(rows, longest):
    """Occurrences of every phrase, by language."""
    counts = Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1)
                          for i in range(len(words) - k + 1))
    return counts


def scored(rows, longest, least, top):
    counts, out = counted(rows, longest), []
    found = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    inside = {(lang, words[i:j]) for (lang, words), f in found.items() for i in range(len(words))
              for j in range(i + 2, len(words) + 1) if j - i < len(words) and f >= counts[lang, words[i:j]]}
    for (lang, words), a in found.items():
        if (lang, words) not in inside:
            n = sum(c for (other, w), c in counts.items() if other == lang and len(w) == 1)
            score, _, l, r = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                                  counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            out.append((lang, -score, -a, " ".join(words).encode(), l, r, n))
    ranked, last = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(out):
        last[lang] += 1
        if last[lang] <= top:
            ranked.append((lang, last[lang], phrase.decode(), -a, l, r, n, -score))
    return ranked


@pytest.mark.parametrize("table_bits", [24, 5])
@pytest.mark.parametrize("shards", [1, 4])
def test_phrases_equal_plain_counting(spark, shards, table_bits):
    # Made-up texts: few words, marks and odd white space, so that phrases repeat and overlap.
    pick = random.Random(3)
    words = ["a", "B", "b", "é", "über", "\x1c", "x-y", "Ça", " z", "long"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ? "]
    rows = [("".join(pick.choice(words) + pick.choice(marks) for _ in range(pick.randint(0, 80))),
             pick.choice(["en", "en", "fr", "und", None])) for _ in range(150)]
    rows += [("one two three four five six", "fr")] * 9 + [(None, "en"), ("", None), ("...", "xx")]
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = leading(collocations(documents, 5, 8, shards=shards, table_bits=table_bits), 40)
    got = [tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()]
    assert sorted(got) == scored(rows, 5, 8, 40)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_words_are_cut_and_numbered_once_for_all_scans(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 12)
    texts = pd.DataFrame({"lang": ["en", "fr", "en", "fr", "en"], "text": ["One two", "un", "two. ONE", "deux", "six"]})
    rows = [phrases._Phrases(*row) for part in phrases._numbered([texts]) for row in part.itertuples(index=False)]
    cut = phrases.BREAK
    assert [(r.lang, [r.distinct[w] for w in r.word]) for r in rows] == [
        ("en", [b"one", b"two", cut, b"two", cut, b"one"]), ("fr", [b"un", cut, b"deux"]), ("en", [b"six"])]


def test_each_phrase_is_passed_on_once_for_all_parts_of_a_task():
    texts = pd.DataFrame({"lang": ["en", "de"], "text": ["a b a b. c", "a b"]})
    parts = [phrases._Phrases(*row) for _ in range(5) for table in phrases._numbered(iter([texts]))
             for row in table.itertuples(index=False)]
    every = np.zeros(1 << 10, dtype=np.uint8)  # a table by which all phrases are frequent
    found = pd.concat(phrases._exact(parts, every, 2))
    assert not found.duplicated(["lang", "phrase", "size"]).any()
    expected = {("en", "", 0): 25, ("en", "a", 1): 10, ("en", "b", 1): 10, ("en", "c", 1): 5, ("en", "a b", 2): 10,
                ("en", "b a", 2): 5, ("de", "", 0): 10, ("de", "a", 1): 5, ("de", "b", 1): 5, ("de", "a b", 2): 5}
    keys = ["lang", "phrase", "size"]
    assert found.set_index(keys)["n"].to_dict() == expected
    assert pd.concat(phrases._exact(parts, every, 2, held=1)).groupby(keys)["n"].sum().to_dict() == expected
