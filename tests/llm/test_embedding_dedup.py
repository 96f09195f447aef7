"""Near-duplicate vectors against all pairs computed in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import embedding_dedup


def _brute(rows, least):
    sound = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least
    near = {i: [j for j in sound if i != j and i in sound and cosine(sound[i], sound[j])] for i, _ in rows}
    label = {i: i for i, _ in rows}
    for _ in rows:
        label = {i: min([label[i], *(label[j] for j in near[i])]) for i in label}
    return {i: (len(near[i]), label[i], label[i] == i) for i in label}


@pytest.mark.parametrize("task", [8192, 5])
def test_same_links_as_all_pairs(spark, monkeypatch, task):
    monkeypatch.setattr(embedding_dedup, "TASK", task)
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(25):  # made-up vectors in clusters of mixed tightness
        base = rng.standard_normal(24)
        rows += [(base + rng.standard_normal(24) * rng.choice([0, 0.1, 0.25, 0.4])).tolist() for _ in range(8)]
    rows += [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], rows[0], [1e200] * 24, [1e-200] * 24]
    rows = [(3 * i, v) for i, v in enumerate(rows)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(vectors).collect()}
    want = _brute([r for r in rows if not r[1] or r[1][-1] not in (1e200, 1e-200)], 0.95)
    extreme = [i for i, v in rows if v and v[-1] in (1e200, 1e-200)]
    assert {i: x for i, x in got.items() if i not in extreme} == want
    assert {got[i] for i in extreme} == {(1, extreme[0], True), (1, extreme[0], False)}


def test_rows_without_an_id_or_with_the_same(spark):
    rows = [(None, [1.0, 0.0]), (7, [1.0, 0.1]), (7, [0.0, 1.0]), (None, [-1.0, 0.0]), (None, [-1.0, 0.1]), (None, None), (3, None)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    want = [(None, 1, 7, False), (7, 1, 7, True), (7, 0, 7, True), (None, 1, None, True), (None, 1, None, True), (None, 0, None, True), (3, 0, 3, True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_few_near_copies_among_many_vectors(spark):
    # Made-up vectors: 2,000 unrelated ones and ten near copies.
    rng = np.random.default_rng(2)
    apart = rng.standard_normal((2000, 64))
    rows = [(i, v.tolist()) for i, v in enumerate([*apart, *(apart[:10] + rng.standard_normal((10, 64)) * 0.05)])]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    linked = {r.vec_id: r.component_id for r in found.where("n_links > 0").collect()}
    assert linked == {i: i % 2000 for i in [*range(10), *range(2000, 2010)]}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(empty).collect() == []
