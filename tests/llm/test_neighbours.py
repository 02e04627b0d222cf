"""Nearest vectors against a comparison of all pairs, over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starshelf.llm import neighbours
from starshelf.llm.neighbours import nearest_vectors


def brute(rows, every, nearest):
    """The exact answer: query id to a list of (id, product)."""
    fine = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    size = max(map(len, fine.values()), default=0)
    ids = np.array(sorted(fine))
    all_rows = np.array([np.pad(fine[i], (0, size - len(fine[i]))) for i in ids])
    found = {}
    for q in ids[ids % every == 0]:
        products = all_rows @ all_rows[np.searchsorted(ids, q)]
        order = [k for k in np.lexsort((ids, -products.round(12))) if ids[k] != q][:nearest]
        found[int(q)] = [(int(ids[k]), products[k]) for k in order]
    return found


def search(spark, rows, every=20, nearest=20):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, part int, key string")
    found = {}
    for row in nearest_vectors(table, f"vec_id % {every} = 0", nearest).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    assert all([r for r, *_ in sorted(f)] == list(range(1, len(f) + 1)) for f in found.values())
    return {q: [x[1:] for x in sorted(f)] for q, f in found.items()}


def same(found, wanted):
    assert found.keys() == wanted.keys()
    for q, near in wanted.items():
        assert [i for i, _ in found[q]] == [i for i, _ in near]
        assert np.allclose([s for _, s in found[q]], [s for _, s in near], rtol=0, atol=1e-9)


def test_small_table_with_odd_rows_is_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(24).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # copies, ten of them queries
    rows += [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [1.0, None]), (2080, [math.nan, 1.0]), (2100, [math.inf, 1.0]), (2120, [2.0, -1.0]), (2140, [50.0] * 24)]
    same(search(spark, rows), brute(rows, 20, 20))


def test_few_candidates_and_none(spark):
    assert search(spark, []) == {}
    assert search(spark, [(0, [1.0, 0.0])]) == {}
    rows = [(i, [1.0, float(i)]) for i in range(5)]
    same(search(spark, rows, every=2), brute(rows, 2, 20))


@pytest.mark.parametrize("kind", ["even", "clustered", "uneven lengths"])
def test_recall_over_many_lists(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 150)
    monkeypatch.setattr(neighbours, "SAMPLE", 2000)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((9000, 48))
    if kind == "clustered":
        vectors = vectors * 0.4 + rng.standard_normal((30, 48))[rng.integers(0, 30, 9000)]
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (9000, 1))
    rows = list(enumerate(vectors.tolist()))
    found, wanted = search(spark, rows), brute(rows, 20, 20)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in near}) / 20 for q, near in wanted.items()]
    assert found.keys() == wanted.keys() and np.mean(hits) > 0.93
