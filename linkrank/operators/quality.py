"""Graph and input-quality statistics.

Per-node figures are built from one union of small "contribution" rows
(one per adjacency line, one per link target) followed by a single grouped
sum.  Spark combines those sums inside each task before the shuffle, so a
portal page with millions of links is a handful of partial rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.parsing import BLANK, MALFORMED, PARSED, is_blank
from linkrank.operators.search import titled


def node_degrees(adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """Per id that is a line's source or a link's target.

    Columns ``id, out_links, in_links, lines, dangling``.
    """
    from_lines = adjacency.select(
        F.col("src").alias("id"),
        F.size("dsts").cast("bigint").alias("out_links"),
        F.lit(0).cast("bigint").alias("in_links"),
        F.lit(1).cast("bigint").alias("lines"),
        (F.size("dsts") == 0).cast("int").alias("empty"),
    )
    from_links = edges.select(
        F.col("dst").alias("id"),
        F.lit(0).cast("bigint").alias("out_links"),
        F.lit(1).cast("bigint").alias("in_links"),
        F.lit(0).cast("bigint").alias("lines"),
        F.lit(0).alias("empty"),
    )
    return (
        from_lines.unionByName(from_links)
        .groupBy("id")
        .agg(
            F.sum("out_links").alias("out_links"),
            F.sum("in_links").alias("in_links"),
            F.sum("lines").alias("lines"),
            (F.max("empty") > 0).alias("dangling"),
        )
    )


def degree_table(adjacency: DataFrame, edges: DataFrame, title_count: DataFrame) -> DataFrame:
    """``id, out_links, in_links, lines, dangling, has_title`` per node of the links."""
    bound = F.broadcast(title_count.select("n_titles"))
    return (
        node_degrees(adjacency, edges)
        .crossJoin(bound)
        .select(
            "id",
            "out_links",
            "in_links",
            "lines",
            "dangling",
            ((F.col("id") >= 1) & (F.col("id") <= F.col("n_titles"))).alias("has_title"),
        )
    )


def untitled_link_ids(adjacency: DataFrame, edges: DataFrame, title_count: DataFrame) -> DataFrame:
    """Ids used in the links that have no title: ``id, links_out, links_in``."""
    bound = F.broadcast(title_count.select("n_titles"))
    return (
        node_degrees(adjacency, edges)
        .crossJoin(bound)
        .where(~((F.col("id") >= 1) & (F.col("id") <= F.col("n_titles"))))
        .select("id", F.col("out_links").alias("links_out"), F.col("in_links").alias("links_in"))
    )


def duplicate_links(edges: DataFrame) -> DataFrame:
    """``src, dst, copies`` for pairs linked two or more times."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def self_links(edges: DataFrame) -> DataFrame:
    """``id, copies`` for pages that link to themselves."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def multi_line_sources(adjacency: DataFrame) -> DataFrame:
    """``src, lines, links, empty_lines`` for sources with two or more lines."""
    return (
        adjacency.groupBy("src")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.size("dsts")).cast("bigint").alias("links"),
            F.sum((F.size("dsts") == 0).cast("bigint")).alias("empty_lines"),
        )
        .where(F.col("lines") >= 2)
    )


def repeated_link_lines(adjacency: DataFrame) -> DataFrame:
    """``src, dsts, copies, first_file, first_line_no`` for parsed values seen on 2+ lines."""
    return (
        adjacency.groupBy("src", "dsts")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("file", "line_no")).alias("first"),
        )
        .where(F.col("copies") >= 2)
        .select("src", "dsts", "copies", F.col("first.file").alias("first_file"), F.col("first.line_no").alias("first_line_no"))
    )


def link_file_report(classified: DataFrame) -> DataFrame:
    """Per link file: ``file, lines, blank, malformed, parsed, links, dangling_lines``."""
    status = F.col("status")
    parsed = status == PARSED
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((status == BLANK).cast("bigint")).alias("blank"),
        F.sum((status == MALFORMED).cast("bigint")).alias("malformed"),
        F.sum(parsed.cast("bigint")).alias("parsed"),
        F.coalesce(F.sum(F.when(parsed, F.size("dsts"))).cast("bigint"), F.lit(0).cast("bigint")).alias("links"),
        F.sum((parsed & (F.size("dsts") == 0)).cast("bigint")).alias("dangling_lines"),
    )


def duplicate_titles(titles: DataFrame) -> DataFrame:
    """``title, copies, first_id, last_id`` for title texts carried by two or more ids."""
    return (
        titles.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") >= 2)
    )


def titled_pages_without_line(titles: DataFrame, adjacency: DataFrame, edges: DataFrame) -> DataFrame:
    """Titled ids that are no line's source: ``id, title, in_links``."""
    sources = adjacency.select(F.col("src").alias("id")).distinct()  # one page may be the source of many lines
    lonely = titles.join(sources, "id", "left_anti")
    in_counts = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    return lonely.join(in_counts, "id", "left").select(
        "id", "title", F.coalesce("in_links", F.lit(0).cast("bigint")).alias("in_links")
    )


def in_link_counts(edges: DataFrame) -> DataFrame:
    """``id, in_links`` per link target, duplicates counted."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))


def most_linked_pages(edges: DataFrame, titles: DataFrame, title_count: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-linked targets: ``position, id, title, in_links, sources``.

    Ordered by in-links descending, then id; the head is a bounded top-k, so
    only ``k`` rows per task are shuffled for the final order, and distinct sources
    are counted for those pages alone.
    """
    order = [F.col("in_links").desc(), F.col("id").asc()]
    top = in_link_counts(edges).orderBy(*order).limit(k)
    into_top = edges.join(F.broadcast(top.withColumnRenamed("id", "dst")), "dst")
    head = into_top.groupBy(F.col("dst").alias("id"), "in_links").agg(F.count_distinct("src").alias("sources"))
    head_titles = titled(titles.select("id", "title"), title_count).join(
        head.select("id"), "id", "left_semi"
    )
    return (
        head.join(head_titles, "id", "left")
        .withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("position", "id", "title", "in_links", "sources")
    )


def graph_summary(
    classified: DataFrame,
    adjacency: DataFrame,
    edges: DataFrame,
    title_lines: DataFrame,
    title_count: DataFrame,
) -> DataFrame:
    """One row of counts describing the link graph and its input quality."""
    status = F.col("status")
    lines = classified.agg(
        F.count(F.lit(1)).alias("link_lines"),
        F.sum((status == BLANK).cast("bigint")).alias("blank_lines"),
        F.sum((status == MALFORMED).cast("bigint")).alias("malformed_lines"),
        F.sum((status == PARSED).cast("bigint")).alias("adjacency_rows"),
        F.coalesce(F.sum(F.when(status == PARSED, F.size("dsts"))).cast("bigint"), F.lit(0).cast("bigint")).alias("links"),
    )
    pairs = (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.count(F.lit(1)).alias("distinct_links"),
            F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).cast("bigint").alias("self_links"),
        )
    )
    nodes = (
        node_degrees(adjacency, edges)
        .crossJoin(F.broadcast(title_count.select("n_titles")))
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.sum(F.col("dangling").cast("bigint")).alias("dangling_nodes"),
            F.sum((~((F.col("id") >= 1) & (F.col("id") <= F.col("n_titles")))).cast("bigint")).alias("untitled_nodes"),
        )
    )
    titles = title_lines.agg(
        F.count(F.lit(1)).alias("titled_pages"),
        F.sum(is_blank(F.col("line")).cast("bigint")).alias("blank_titles"),
    )
    row = lines.crossJoin(pairs).crossJoin(nodes).crossJoin(titles)
    return row.select(
        "link_lines",
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("blank_lines", "malformed_lines", "adjacency_rows")),
        "links",
        "distinct_links",
        "self_links",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce("dangling_nodes", F.lit(0)).cast("bigint").alias("dangling_nodes"),
        "titled_pages",
        F.coalesce("untitled_nodes", F.lit(0)).cast("bigint").alias("untitled_nodes"),
        F.coalesce("blank_titles", F.lit(0)).cast("bigint").alias("blank_titles"),
    )
