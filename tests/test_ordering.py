"""Distributed numbering and ranking against a brute-force ordering in Python."""

from __future__ import annotations

import random

from linkrank.operators.ordering import number_within, position_desc, rank_desc, top_k, top_k_with_ties


def make_rows(n=3000, seed=7):
    rng = random.Random(seed)
    scores = [None, 0.0, 0.25, 0.5, 1.0, 0.125]
    return [(i * 37 + rng.randint(0, 30) * 100000, rng.choice(scores), rng.choice("ab")) for i in range(n)]


def test_number_within_matches_sorted_positions(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id bigint, score double, g string")
    got = {r.id: r.pos for r in number_within(df, ["g"], "id", "pos", block_bits=6).collect()}
    for g in "ab":
        ids = sorted(r[0] for r in rows if r[2] == g)
        assert [got[i] for i in ids] == list(range(1, len(ids) + 1))


def test_rank_and_position_with_ties_and_nulls(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id bigint, score double, g string")
    ranked = {r.id: r.rank for r in rank_desc(df, "score", "rank").collect()}
    placed = {r.id: r.position for r in position_desc(df, "score", "id", "position").collect()}
    def key(r):
        return (r[1] is None, -(r[1] or 0.0), r[0])

    order = sorted(rows, key=key)
    assert [placed[r[0]] for r in order] == list(range(1, len(rows) + 1))
    for r in rows:
        higher = sum(1 for o in rows if o[1] is not None and (r[1] is None or o[1] > r[1]))
        assert ranked[r[0]] == higher + 1


def test_top_k_and_ties(spark):
    rows = [(1, 0.5), (2, 0.9), (3, 0.5), (4, 0.1), (5, None)]
    df = spark.createDataFrame(rows, "id bigint, score double")
    assert [r.id for r in top_k(df, "score", "id", 3).orderBy("position").collect()] == [2, 1, 3]
    assert sorted(r.id for r in top_k_with_ties(df, "score", 2).collect()) == [1, 2, 3]


def test_distinct_scores_are_ranked_without_a_single_window(spark):
    df = spark.range(5000).selectExpr("id", "cast(id * 7919 % 5000 as double) as score", "id % 3 as g")
    ranked = rank_desc(df, "score", by=["g"]).collect()
    for g in range(3):
        scores = sorted((r.score for r in ranked if r.g == g), reverse=True)
        assert all(scores[r.rank - 1] == r.score for r in ranked if r.g == g)
    overall = rank_desc(df, "score")
    assert all(r["rank"] == 5000 - r.score for r in overall.collect())
    # The one window without a key adds up the totals of the ranges.
    assert "windowspecdefinition(score" not in overall._jdf.queryExecution().optimizedPlan().toString()
