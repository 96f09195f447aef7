"""Sets of pages that meet the links, and links that are grouped in small parts."""

from __future__ import annotations

import pytest

from linkrank.operators.graph import in_parts
from linkrank.operators.sizing import sized
from linkrank.plans import jobs
from linkrank.plans.topic_search import search_hits, topic_search

IDS = [-65, -64, -1, 0, 1, 63, 64, 5_000_000_003, 2**63 - 1, -(2**63)]


@pytest.mark.parametrize("limit", [0, 100])
def test_members_are_kept_with_their_copies(spark, limit):
    nodes = sized(spark.createDataFrame([(i,) for i in IDS], "id long"))
    near = [(i + step, step) for i in IDS for step in (0, 0, 1, -1) if -(2**63) <= i + step < 2**63]
    rows = spark.createDataFrame([*near, (None, 7)], "dst long, n int")
    assert sorted(map(tuple, nodes.keep(rows, "dst", limit).collect())) == sorted(r for r in near if r[0] in IDS)


def test_a_large_set_is_sent_as_few_numbers(spark):
    nodes = sized(spark.range(1, 64_001))
    assert nodes.packed.rows == 1001


def test_a_task_groups_few_links(spark):
    links = spark.range(5000).selectExpr("id % 100 AS src", "id % 900 AS dst")
    assert in_parts(links, 100).rdd.getNumPartitions() == 50


def test_titles_of_all_pages_are_not_sent_to_every_task(spark, tiny_tables):
    titles = spark.range(1, 50).selectExpr("id", "concat('page ', id) AS title")
    links = spark.range(1, 49).selectExpr("id AS src", "id + 1 AS dst")
    given = search_hits(titles, links, "page", iterations=1)
    found = topic_search(jobs.link_graph(spark, tiny_tables), "plou", "hits", iterations=1).ranked
    for scores in (given, found):
        assert scores.count() > 10
        plan = scores._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [id" in plan and "BroadcastHashJoin [id" not in plan


def test_only_the_top_pages_look_up_their_titles(spark, tiny_tables, monkeypatch):
    attach, looked_up = jobs.search.attach_titles, []
    monkeypatch.setattr(jobs.search, "attach_titles", lambda scores, titles: looked_up.append(scores.count()) or attach(scores, titles))
    pages = [row for row in jobs.hits_top_pages(spark, tiny_tables, k=3).collect() if row.kind == "hub"]
    assert sorted(row.position for row in pages) == [1, 2, 3] and all(row.title for row in pages)
    assert looked_up[-1] == 6


def test_hub_scores_meet_their_titles_without_a_broadcast(spark, tiny_tables, tmp_path, monkeypatch):
    cut, plans = jobs.cut_lineage, []
    monkeypatch.setattr(jobs, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    assert jobs.write_hits_hub_scores(spark, tiny_tables, out=str(tmp_path / "out")).count() > 10
    assert len(plans) == 1 and "SortMergeJoin [id" in plans[0] and "BroadcastHashJoin [id" not in plans[0]
