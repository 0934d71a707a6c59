"""Vector search and near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from blotter.llm import neighbours, vector_duplicates
from blotter.llm.neighbours import hilbert_position

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def table(spark):
    """Vectors with near copies, exact copies, ties, odd components and nulls."""
    pick = np.random.default_rng(2)
    base = pick.normal(size=(150, 16))
    near = base[:60] + pick.normal(size=(60, 16)) * pick.uniform(0, 0.4, (60, 1))
    vectors = np.concatenate([base, near, np.repeat(base[:1], 40, axis=0), base[:9] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), None if i == 5 else i % 2, "") for i, v in enumerate(vectors)]
    rows += [(900, None, 1, ""), (901, [0.0] * 16, 1, ""), (902, [float("nan")] * 16, 1, ""),
             (903, [None] * 16, 1, ""), (904, [float("inf")] * 16, 1, ""), (None, None, None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE", 20)
    rows, df = table(spark)
    good = [r for r in rows if r[0] is not None and r[0] < 900]
    unit = np.array([r[1] for r in good], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([-1 - r[0] if r[2] is None else r[2] for r in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    low = np.arange(len(good))
    for _ in good:
        low = np.where(linked, low, 10 ** 6).min(axis=1).clip(max=low)
    found = {r.vec_id: r for r in vector_duplicates.duplicate_vectors(df).collect()}
    assert len(found) == len(rows)
    for i in range(len(good)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, low[i]), i
        assert found[i].kept == (low[i] == i)
    assert (found[901].n_links, found[901].component_id, found[901].kept) == (0, 901, True)


def test_nearest_equal_all_pairs_when_the_window_holds_all(spark):
    rows, df = table(spark)
    good = [r for r in rows if r[0] is not None and r[0] < 900]
    vectors = np.array([r[1] for r in good], dtype=np.float64)
    found = {}
    for r in neighbours.nearest(df, df.filter("vec_id % 20 = 0"), k=7, window=1.0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, round(r.score, 9))
    assert set(found) == {i for i in range(len(good)) if i % 20 == 0}
    for q, ranks in found.items():
        score = (vectors * vectors[q]).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(score) if i != q)[:7]
        assert [ranks[n] for n in range(1, 8)] == [(i, round(-s, 9)) for s, i in best]


def test_hilbert_curve_visits_neighbours_in_turn():
    cells = np.array(list(np.ndindex(8, 8, 8)))
    at = hilbert_position(cells, 3)
    assert sorted(at) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(at)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_duplicates.duplicate_vectors(empty).count() == 0
    assert neighbours.nearest(empty, empty).count() == 0


def test_vectors_of_two_lengths_are_searched_apart(spark):
    pick = np.random.default_rng(9)
    rows = [(i, pick.normal(size=8 if i % 3 else 5).tolist()) for i in range(150)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 5 = 0"), k=4, window=1.0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for i, vector in rows[::5]:
        others = sorted((-np.dot(vector, v), j) for j, v in rows if j != i and len(v) == len(vector))
        assert got[i] == [j for _, j in others[:4]]
