"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from compare import duckdb_rows

from linkrank.plans import jobs, reference_sql


def test_distinct_estimates(spark, tiny_tables):
    exact = duckdb_rows(reference_sql.GRAPH_SUMMARY_SQL, tiny_tables).iloc[0]
    row = jobs.approx_distinct_nodes(spark, tiny_tables).first()
    assert abs(row.nodes_estimate - exact["nodes"]) <= 0.02 * exact["nodes"]
    assert abs(row.distinct_links_estimate - exact["distinct_links"]) <= 0.02 * exact["distinct_links"]


def test_in_link_quantiles(spark, tiny_tables):
    counts = sorted(
        duckdb_rows(reference_sql._with(reference_sql.GRAPH_CTES) + "SELECT count(*) AS n FROM edges GROUP BY dst", tiny_tables)["n"]
    )
    n = len(counts)
    got = {r.quantile: r.in_links for r in jobs.approx_in_link_quantiles(spark, tiny_tables).collect()}
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        lo, hi = max(0, int(q * n - 0.01 * n) - 1), min(n - 1, int(q * n + 0.01 * n) + 1)
        assert counts[lo] <= got[q] <= counts[hi]


def test_heavy_hitters(spark, odd_tables):
    counts = duckdb_rows(
        reference_sql._with(reference_sql.GRAPH_CTES) + "SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst",
        odd_tables,
    )
    total = counts["n"].sum()
    exact = dict(zip(counts["id"], counts["n"]))
    got = {r.id: r.in_links_estimate for r in jobs.approx_most_linked_pages(spark, odd_tables).collect()}
    for page, n in exact.items():
        if n >= 0.005 * total:
            assert page in got
    for page, estimate in got.items():
        assert exact[page] >= 0.0025 * total
        assert abs(estimate - exact[page]) <= 0.0005 * total


def test_base_set_size_estimates(spark, tiny_tables):
    exact = duckdb_rows(reference_sql.BASE_SET_STATS_SQL, tiny_tables)
    want = dict(zip(exact["term"], exact["base_size"]))
    got = {r.term: r.base_size_estimate for r in jobs.approx_base_set_sizes(spark, tiny_tables).collect()}
    assert set(got) == set(want)
    for term, size in want.items():
        if size == 0:
            assert got[term] == 0
        else:
            assert abs(got[term] - size) <= 0.05 * size
