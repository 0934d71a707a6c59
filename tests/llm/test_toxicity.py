"""Held-out accuracy of the toxicity scores on made-up texts."""

from __future__ import annotations

import random

import pandas as pd

from blotter.llm.toxicity import COMMON, CUT, fit_and_score, fit_toxicity, score_toxicity, thresholds

SCHEMA = "doc_id long, text string, toxic int, toxicity string"


def made_up(n, seed):
    """Random syllables; toxic texts hide one or two of a few invented insults."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(pick.choices(["ba", "lo", "ti", "ne", "ru"], k=pick.randint(1, 3)))
                 for _ in range(pick.randint(5, 200))]
        toxic = int(pick.random() < 0.2)
        for _ in range(toxic * pick.randint(1, 2)):
            words.insert(pick.randint(0, len(words)), pick.choice(["Grubwit", "snarkle", "flobbox"]))
        rows.append((i, " ".join(words), toxic, "x"))
    return rows


def test_finds_toxic_texts_it_has_not_seen(spark):
    known = spark.createDataFrame(made_up(800, 1), SCHEMA)
    model = fit_toxicity(known, known.select("doc_id", "toxic"))
    new = made_up(400, 2) + [(500, None, 0, "x"), (501, "", 0, "x"), (502, "ba lo " * 50_000, 0, "x")]
    found = score_toxicity(spark.createDataFrame(new, SCHEMA), model).collect()
    wrong = [r for r in found if (r.toxicity >= CUT) != bool(r.toxic)]
    assert len(found) == len(new) and all(0 <= r.toxicity <= 1 for r in found)
    assert len(wrong) <= 4


def test_scoring_once_gives_the_scores_of_the_fitted_model(spark):
    known = spark.createDataFrame(made_up(300, 5) + [(None, "ba snarkle", 1, "x"), (7, None, 0, "x")], SCHEMA)
    labels = known.select("doc_id", "toxic")
    once = fit_and_score(known, labels, known.columns)
    twice = score_toxicity(known, fit_toxicity(known, labels))
    assert set(once.columns) == set(known.columns)
    assert sorted(map(str, once.select(known.columns).collect())) == sorted(map(str, twice.select(known.columns).collect()))


def test_without_labels_no_text_is_toxic(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_toxicity(empty, empty.select("doc_id", "toxic"))
    texts = spark.createDataFrame(made_up(5, 3), SCHEMA)
    assert all(r.toxicity < CUT for r in score_toxicity(texts, model).collect())


def test_every_label_that_is_not_learned_sets_the_thresholds(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("blotter.llm.toxicity.thresholds", lambda counts: seen.append(counts) or thresholds(counts))
    known = spark.createDataFrame(made_up(900, 4), SCHEMA)
    fit_toxicity(known, known.select("doc_id", "toxic"), max_rows=200)
    assert seen[0]["n"].sum() == 700


def test_few_toxic_rows_count_for_their_language():
    rows = [(1, 1, 100, 500), (1, 0, 0, 5000), (4, 1, 300, 12), (4, 0, 200, 90)]
    found = thresholds(pd.DataFrame(rows, columns=["language", "toxic", "bin", "n"]))
    assert 0 < found[1] <= 2 and 4 < found[list(COMMON).index("es") + 1] <= 6
