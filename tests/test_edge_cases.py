"""Edge cases the sample graphs miss, scored by link share and keyed by id."""

from __future__ import annotations

import pytest
from conftest import graph_from_lines

from linkrank.plans.topic_search import HITS, topic_search


def scores_by_id(result):
    return {r.id: r.score for r in result.ranked.collect()}


def test_mixed_graph(spark):
    # duplicate link 1->2, base page 2 without a row, page 4 outside the base
    # set, equal titles 3 and 4, dangling page 5 outside it, untitled page 8
    # whose share is dropped after normalising, and page 9 with no line.
    links = ["1: 2 2 9", "2: 5", "3: 1", "4: 2", "5:", "8: 1"]
    titles = ["red", "x", "y", "y", "z"]
    result = topic_search(graph_from_lines(spark, links, titles), "red")
    assert sorted(r.id for r in result.base.collect()) == [1, 2, 3, 8, 9]
    assert scores_by_id(result) == pytest.approx({1: 3 / 6, 3: 1 / 6, 4: 1 / 6})
    assert sum(scores_by_id(result).values()) == pytest.approx(5 / 6)


def test_zero_total_gives_null(spark):
    result = topic_search(graph_from_lines(spark, ["1:"], ["a"]), "a")
    rows = result.ranked.collect()
    assert [(r.id, r.score, r.rank) for r in rows] == [(1, None, 1)]


def test_empty_seed_gives_no_rows(spark):
    result = topic_search(graph_from_lines(spark, ["2: 3"], ["a", "b", "c"]), "a")
    assert result.ranked.count() == 0
    hits = topic_search(graph_from_lines(spark, ["2: 3"], ["a", "b", "c"]), "a", HITS)
    assert [(r.id, r.authority, r.hub) for r in hits.ranked.collect()] == [(1, 0.0, 0.0)]


def test_id_zero_is_an_ordinary_page(spark):
    result = topic_search(graph_from_lines(spark, ["0: 1", "2: 1"], ["a", "b"]), "a")
    assert scores_by_id(result) == {2: 0.5}
    assert {r.id: r.authority for r in result.scores.collect()} == {0: 0.5, 2: 0.5}


def test_blank_title_uses_up_an_id(spark):
    result = topic_search(graph_from_lines(spark, ["3: 1"], ["a", "", "c"]), "c")
    assert [r.id for r in result.root.collect()] == [3]
    assert scores_by_id(result) == {3: 1.0}


def test_empty_term_matches_every_title(spark):
    result = topic_search(graph_from_lines(spark, ["1: 2"], ["a", "  ", ""]), "")
    assert sorted(r.id for r in result.root.collect()) == [1, 2, 3]


def test_root_match_is_literal_and_case_sensitive(spark):
    # composed e-acute and e followed by a combining acute accent differ.
    titles = ["café", "café", "Caf", "a.b", "a%b"]
    graph = graph_from_lines(spark, ["1: 2"], titles)
    assert [r.id for r in topic_search(graph, "café").root.collect()] == [1]
    assert sorted(r.id for r in topic_search(graph, "caf").root.collect()) == [1, 2]
    assert [r.id for r in topic_search(graph, "a.b").root.collect()] == [4]
    assert [r.id for r in topic_search(graph, "%").root.collect()] == [5]


def test_result_does_not_depend_on_partitioning(spark):
    links = ["1: 2 3", "2: 3 1", "3: 1", "4: 1 2 3", "5:", "1: 5"]
    titles = ["red one", "blue", "red two", "green", "red three"]
    graph = graph_from_lines(spark, links, titles)
    first = sorted((r.id, r.score) for r in topic_search(graph, "red").ranked.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted((r.id, r.score) for r in topic_search(graph, "red").ranked.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
