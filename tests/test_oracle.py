"""Every table-level job against its DuckDB reference statement.

The reference SQL is run over the same tables; rows are compared as
multisets, scores to 12 digits for link shares and 6 for HITS.
"""

from __future__ import annotations

import pytest
from compare import compare, duckdb_rows

from linkrank.plans import jobs, reference_sql

CHECKED = [
    "read_adjacency", "validate_link_lines", "read_titles", "title_file_ranges", "link_file_report",
    "to_edges", "dangling_nodes", "invert_links", "degree_table", "duplicate_links", "self_links",
    "untitled_link_ids", "multi_line_sources", "repeated_link_lines", "graph_summary",
    "duplicate_titles", "titled_pages_without_line", "most_linked_pages", "root_set",
    "out_neighbors", "in_neighbors", "base_set", "induced_subgraph", "link_share_scores",
    "topic_search", "rank_scores", "top_k_authorities", "link_share_outside_base",
    "write_root_set", "write_base_set", "authority_step", "hub_step", "hits",
    "topic_search_hits", "hits_top_pages", "root_set_batch", "base_set_batch",
    "request_match_counts", "base_set_stats", "batch_topic_search", "related_pages", "link_share_delta",
]
ODD_CHECKED = [
    "read_adjacency", "validate_link_lines", "read_titles", "graph_summary", "topic_search",
    "base_set_stats", "batch_topic_search", "request_match_counts", "repeated_link_lines",
    "related_pages", "link_share_delta",
]


def digits_for(name: str) -> int:
    return 6 if "hits" in name or name in ("authority_step", "hub_step") else 12


def check(spark, name, tables):
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    got = getattr(jobs, name)(spark, tables)
    problems = compare(got, duckdb_rows(sql, tables), digits_for(name))
    assert not problems, f"{name}: {problems}"


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference(spark, tiny_tables, name):
    check(spark, name, tiny_tables)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_on_odd_tables(spark, odd_tables, name):
    check(spark, name, odd_tables)
