"""Graph operators over adjacency rows ``(src, dsts)`` and edge rows ``(src, dst)``.

Edges are the working form: one row per link, duplicates and self-links kept.
Grouping by node always goes through partial (map-side) aggregation, so a hot
page is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.sizing import Sized, among

#: Links that one task groups at most, on average.
PART_LINKS = 2_000_000


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One row ``(src, dst)`` per entry of ``dsts``; empty lists give nothing."""
    return adjacency.select("src", F.explode("dsts").alias("dst"))


def in_parts(edges: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """The links dealt out by both ends, in as many parts as keep what a task groups small.

    A task that groups links as they were read holds nearly all of them, since few are repeated.
    ``edges`` is read twice, so it should be a written table.
    """
    parts = max(edges.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // part_links))
    return edges.repartition(parts, "src", "dst")


def dangling_nodes(adjacency: DataFrame) -> DataFrame:
    """Distinct sources of a line that lists no targets, column ``id``."""
    return adjacency.where(F.size("dsts") == 0).select(F.col("src").alias("id")).distinct()


def graph_nodes(adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ids that are the source of a line or the target of a link, column ``id``."""
    return (
        adjacency.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )


def invert_links(edges: DataFrame) -> DataFrame:
    """Each target's in-link list ``(dst, srcs)``, sources ascending, one entry per link.

    The list of the most-linked page holds all of its in-links in one row, so
    the scoring path never uses this operator; it sums over edge rows instead.
    """
    return edges.groupBy("dst").agg(F.sort_array(F.collect_list("src")).alias("srcs"))


def weighted_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collapse repeated links into ``(*by, src, dst, w)`` with ``w`` the number of copies."""
    return edges.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("w"))


def induced_subgraph(edges: DataFrame, nodes: DataFrame | Sized, by: Sequence[str] = ()) -> DataFrame:
    """Links with both ends in ``nodes`` (``*by, id``); duplicates and self-links kept.

    With ``by`` columns the node set is per group, for example per search term.
    """
    by = list(by)
    if not by:
        return among(among(edges, "src", nodes), "dst", nodes)
    ends = nodes.select(*by, "id")
    from_src = edges.join(ends.withColumnRenamed("id", "src"), "src")
    return from_src.join(ends.withColumnRenamed("id", "dst"), [*by, "dst"], "left_semi").select(
        *by, *edges.columns
    )
