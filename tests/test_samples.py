"""Golden results on two small sample graphs.

Link shares follow from the closed form c(v) / sum(c); HITS values from 25
rounds of the L1-normalised update, rounded to 6 places.
"""

from __future__ import annotations

import pytest
from conftest import graph_from_lines

from linkrank.plans.topic_search import HITS, topic_search

SAMPLE_ONE_LINKS = ["1: 2 3 4", "2: 1 3 4", "3: 4", "4:"]
SAMPLE_ONE_TITLES = ["a", "b", "c", "d"]
SAMPLE_TWO_LINKS = ["1: 2 3 4", "2: 1 3 4", "3: 2", "4:", "5: 5", "6: 7", "7: 6"]
SAMPLE_TWO_TITLES = ["a", "b", "c", "d", "ab", "e", "f"]


def shares(result):
    return {r.title: r.score for r in result.ranked.collect()}


def hits_scores(result):
    return {r.title: (round(r.authority, 6), round(r.hub, 6)) for r in result.ranked.collect()}


@pytest.mark.parametrize("term", ["a", "b", "c", "d"])
def test_sample_one_link_share(spark, term):
    graph = graph_from_lines(spark, SAMPLE_ONE_LINKS, SAMPLE_ONE_TITLES)
    result = topic_search(graph, term)
    assert shares(result) == {"a": 3 / 7, "b": 3 / 7, "c": 1 / 7, "d": 0.0}
    assert sorted(r.id for r in result.base.collect()) == [1, 2, 3, 4]


def test_sample_one_hits(spark):
    graph = graph_from_lines(spark, SAMPLE_ONE_LINKS, SAMPLE_ONE_TITLES)
    got = hits_scores(topic_search(graph, "a", HITS))
    assert got == {
        "a": (0.155051, 0.408248),
        "b": (0.155051, 0.408248),
        "c": (0.310102, 0.183503),
        "d": (0.379796, 0.0),
    }


SAMPLE_TWO_SHARES = {
    "a": {"a": 3 / 8, "b": 3 / 8, "c": 1 / 8, "ab": 1 / 8, "d": 0.0},
    "c": {"a": 2 / 5, "b": 2 / 5, "c": 1 / 5},
    "d": {"a": 2 / 5, "b": 2 / 5, "c": 1 / 5, "d": 0.0},
    "ab": {"ab": 1.0},
    "e": {"e": 0.5, "f": 0.5},
}

SAMPLE_TWO_HITS = {
    "a": {
        "a": (0.155162, 0.457947),
        "b": (0.204815, 0.431032),
        "c": (0.320012, 0.111021),
        "d": (0.320012, 0.0),
        "ab": (0.0, 0.0),
    },
    "c": {"a": (0.198062, 0.445042), "b": (0.356896, 0.356896), "c": (0.445042, 0.198062)},
    "d": {"a": (0.25, 0.5), "b": (0.25, 0.5), "d": (0.5, 0.0)},
    "ab": {"ab": (1.0, 1.0)},
    "e": {"e": (0.5, 0.5), "f": (0.5, 0.5)},
}


@pytest.mark.parametrize("term", sorted(SAMPLE_TWO_SHARES))
def test_sample_two_link_share(spark, term):
    graph = graph_from_lines(spark, SAMPLE_TWO_LINKS, SAMPLE_TWO_TITLES)
    assert shares(topic_search(graph, term)) == pytest.approx(SAMPLE_TWO_SHARES[term])


@pytest.mark.parametrize("term", sorted(SAMPLE_TWO_HITS))
def test_sample_two_hits(spark, term):
    graph = graph_from_lines(spark, SAMPLE_TWO_LINKS, SAMPLE_TWO_TITLES)
    assert hits_scores(topic_search(graph, term, HITS)) == SAMPLE_TWO_HITS[term]


def test_query_d_scores_a_page_outside_the_base_set(spark):
    graph = graph_from_lines(spark, SAMPLE_TWO_LINKS, SAMPLE_TWO_TITLES)
    result = topic_search(graph, "d")
    assert sorted(r.id for r in result.base.collect()) == [1, 2, 4]
    assert 3 in {r.id for r in result.scores.collect()}


def test_no_match_gives_nothing(spark, tmp_path):
    graph = graph_from_lines(spark, SAMPLE_TWO_LINKS, SAMPLE_TWO_TITLES)
    result = topic_search(graph, "A")
    assert not result.has_matches()
    assert result.ranked.count() == 0
    assert result.write(str(tmp_path / "out")) is False
    assert not (tmp_path / "out").exists()


def test_ranks_count_strictly_higher_scores(spark):
    graph = graph_from_lines(spark, SAMPLE_TWO_LINKS, SAMPLE_TWO_TITLES)
    ranks = {r.title: r.rank for r in topic_search(graph, "a").ranked.collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "ab": 3, "d": 5}
