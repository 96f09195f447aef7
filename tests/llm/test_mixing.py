"""Targets against a step-by-step model, and what the mix takes of each document."""

from __future__ import annotations

import random

import pytest

from linkrank.llm import mixing


def _targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else weight[s] * left / open_weight for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one large source, small ones, one without a name, odd texts."""
    rng = random.Random(4)
    out = [(s, "w " * rng.randint(1, 40)) for s in ["b"] * 60 + ["a"] * 3 + ["é"] * 10 + ["Z"] * 9 + [None] * 8 + ["a b"] * 5]
    out += [("b", None), ("b", ""), ("empty", None), ("é", " x\ty ")]
    return [(i, s, t, i) for i, (s, t) in enumerate(out)]


def test_targets_and_taken(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mixed = mixing.mix(docs)
    got = {r.doc.doc_id: r for r in mixed.withColumn("at", mixing.first_position(mixed)).collect()}
    sizes, taken = {}, {}
    for i, s, t, _ in rows:
        n = len((t or "").split())
        assert got[i].size == n and 0 <= got[i].taken <= 3 * n
        assert (got[i].at is None) == (got[i].taken == 0) and 0 <= (got[i].at or 0) <= 1
        sizes[s] = sizes.get(s, 0) + n
        taken[s] = taken.get(s, 0) + got[i].taken
    target = _targets(sizes)
    for i, s, _, _ in rows:
        assert got[i].source_size == sizes[s] and got[i].target == pytest.approx(target[s])
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert {i: r.taken for i, r in got.items()} == {r.doc.doc_id: r.taken for r in mixing.mix(docs.repartition(5)).collect()}


def test_mixed_documents_follow_the_schedule(spark):
    rows = [(i, "abc"[i % 3], "w " * 20) for i in range(600)]
    out = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    early = [r.source for r in out[: len(out) // 2]]
    late = [r.source for r in out[len(out) // 2 :]]
    assert abs(len(out) - 600) <= 3
    assert early.count("a") > late.count("a") > early.count("b") and early.count("c") < late.count("c")


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix(empty).collect() == [] and mixing.mixed_documents(empty).collect() == []
