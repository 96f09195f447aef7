"""Topic-search operators: root set, one-hop expansion and labelling.

Every operator takes an optional ``by`` list.  With ``by=()`` it answers one
search term; with ``by=('term',)`` the root rows carry a ``term`` column and
the same plan answers a whole batch of terms in one pass over the links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.sizing import Sized, among, sized
from linkrank.operators.title_index import match_terms

# Most terms that are compared with every title: 290 of them take a fifth of the index's time.
DIRECT_TERMS = 1000


def root_set(titles: DataFrame, term: str) -> DataFrame:
    """Titles that contain ``term`` as a substring: ``id, title``.

    Literal, case-sensitive, by exact code points; ``''`` matches every title.
    On a Parquet title table the predicate reaches the scan.
    """
    return titles.where(F.col("title").contains(F.lit(term))).select("id", "title")


def root_set_batch(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """Match every distinct non-null term of ``terms`` against all titles: ``term, id, title``.

    A short list is compared with each title directly; the work of that grows
    with titles times terms, so a longer list goes through an index.
    """
    terms = sized(terms.select("term").where(F.col("term").isNotNull()).distinct())
    if terms.rows > DIRECT_TERMS:
        return match_terms(titles, terms.frame)
    return titles.join(F.broadcast(terms.frame), F.col("title").contains(F.col("term"))).select("term", "id", "title")


def out_neighbors(edges: DataFrame, root: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Targets of links from a root page, one row per link: ``*by, id``."""
    by = list(by)
    roots = root.select(*by, F.col("id").alias("src"))
    if not by:
        return edges.join(roots, "src", "left_semi").select(F.col("dst").alias("id"))
    return edges.join(roots, "src").select(*by, F.col("dst").alias("id"))


def in_neighbors(edges: DataFrame, root: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct sources of links into a root page: ``*by, id``."""
    by = list(by)
    roots = root.select(*by, F.col("id").alias("dst"))
    if not by:
        linked = edges.join(roots, "dst", "left_semi").select(F.col("src").alias("id"))
    else:
        linked = edges.join(roots, "dst").select(*by, F.col("src").alias("id"))
    return linked.distinct()


def base_set(edges: DataFrame, root: DataFrame | Sized, by: Sequence[str] = ()) -> DataFrame:
    """Root ids, their link targets and their link sources, de-duplicated: ``*by, id``.

    Exactly one hop in each direction; untitled ids stay in.
    """
    by = list(by)
    roots = (root.frame if isinstance(root, Sized) else root).select(*by, "id")
    if not by:
        outs = among(edges, "src", root).select(F.col("dst").alias("id"))
        ins = among(edges, "dst", root).select(F.col("src").alias("id"))
    else:
        outs = edges.join(roots.withColumnRenamed("id", "src"), "src").select(
            *by, F.col("dst").alias("id")
        )
        ins = edges.join(roots.withColumnRenamed("id", "dst"), "dst").select(
            *by, F.col("src").alias("id")
        )
    return roots.unionByName(outs).unionByName(ins).distinct()


def attach_titles(scores: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner join on ``id``: untitled ids drop out, equal titles stay separate rows."""
    return scores.join(titles.select("id", "title"), "id")


def attach_all_titles(scores: DataFrame, titles: DataFrame) -> DataFrame:
    """``attach_titles`` for as many pages as there may be.

    Files of scores or titles are far smaller than their rows in memory, so going by their
    size, Spark would send millions of rows through the driver to every task.  Here both are sorted.
    """
    return attach_titles(scores.hint("merge"), titles)


def titled(df: DataFrame, title_count: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep rows whose id has a title, that is ``1 <= id <= n_titles``.

    Titles are numbered densely, so this is a range test against one scalar,
    not a join with the title table.
    """
    bound = F.broadcast(title_count.select("n_titles"))
    return (
        df.crossJoin(bound)
        .where((F.col(id_col) >= 1) & (F.col(id_col) <= F.col("n_titles")))
        .drop("n_titles")
    )


def has_matches(root: DataFrame) -> bool:
    """The no-match guard: does the root set hold any row?"""
    return not root.isEmpty()


def related_pages(edges: DataFrame, page: int) -> DataFrame:
    """Pages linked from the same pages as ``page``: ``id, shared_sources, similarity``.

    ``similarity`` is the Jaccard similarity of the two sets of linking pages;
    repeated links count once.  Only pages with a source in common give a row,
    and ``page`` itself gives none.
    """
    own = sized(edges.where(F.col("dst") == page).select("src").distinct())
    others = edges.where(F.col("dst") != page)
    # Links dealt out by both ends stay where they are to drop the repeated ones.
    by_page = lambda links, name: links.select("src", "dst").distinct().groupBy(F.col("dst").alias("id")).agg(F.count("*").alias(name))
    shared = sized(by_page(others.join(own.for_join(), "src", "left_semi"), "shared_sources"))
    candidates = shared.for_join()
    sources = by_page(others.join(candidates.select(F.col("id").alias("dst")), "dst", "left_semi"), "sources")
    either = F.col("sources") + own.rows - F.col("shared_sources")
    return sources.join(candidates, "id").select("id", "shared_sources", (F.col("shared_sources") / either).alias("similarity"))
