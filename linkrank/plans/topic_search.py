"""The topic-search job: term -> root set -> base set -> scores -> ranked folders.

``topic_search`` builds the plan; nothing runs until a result is read or
written.  ``run_topic_search`` is the job as a command runs it: link path,
title path, term and output path in, four text folders out.

Two scoring methods:

* ``'link_share'`` scores each page by its share
  of the links into the base set (authority and hub columns are equal);
* ``'hits'`` computes real HITS hub and authority scores on the base set.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import dangling_nodes, to_edges
from linkrank.operators.ordering import rank_desc
from linkrank.operators.scoring import ROUNDS, hits, link_share
from linkrank.operators.search import attach_all_titles, base_set, has_matches, root_set, titled
from linkrank.operators.sizing import Sized, sized
from linkrank.session import cut_lineage
from linkrank.sinks.text import (
    AUTHORITY_SCORES,
    BASE_SET,
    HUB_SCORES,
    ROOT_SET,
    write_authority_scores,
    write_base_set,
    write_hub_scores,
    write_root_set,
)
from linkrank.sources.links import ParsedLinks, read_adjacency
from linkrank.sources.titles import TitleTable, read_titles

LINK_SHARE = "link_share"
HITS = "hits"
QUARANTINE = "Quarantine"


@dataclass
class LinkGraph:
    """Parsed links and numbered titles, the two inputs of every search."""

    links: ParsedLinks
    titles: TitleTable
    _edges: DataFrame | None = field(default=None, repr=False)
    _dangling: DataFrame | None = field(default=None, repr=False)

    @property
    def edges(self) -> DataFrame:
        """``src, dst`` per link."""
        if self._edges is None:
            self._edges = to_edges(self.links.adjacency)
        return self._edges

    @property
    def dangling(self) -> DataFrame:
        """Ids with a line that lists no targets."""
        if self._dangling is None:
            self._dangling = dangling_nodes(self.links.adjacency)
        return self._dangling

    @property
    def nodes(self) -> DataFrame:
        """Distinct ids that are the source of a line or the target of a link, column ``id``."""
        ends = [self.edges.select(F.col(end).alias("id")) for end in ("src", "dst")]
        return self.dangling.unionByName(ends[0]).unionByName(ends[1]).distinct()

    _materialized: bool = field(default=False, repr=False)

    def materialized(self) -> LinkGraph:
        """The same graph with edges and dangling ids written once to the checkpoint folder.

        A search reads the links three or four times; materialising them
        parses every link line once and turns later reads into scans of two
        integer columns.  One table holds both: a line without targets is a
        row with a null target, which marks its source as dangling.
        """
        if self._materialized:
            return self
        ends = cut_lineage(self.links.link_ends)
        edges = ends.where(F.col("dst").isNotNull()).select("src", "dst")
        dangling = ends.where(F.col("dst").isNull()).select(F.col("src").alias("id")).distinct()
        return LinkGraph(self.links, self.titles, edges, dangling, True)


class FileGraph(LinkGraph):
    """A graph whose links and titles are read from files, each when it is first used."""

    def __init__(self, links: Callable[[], ParsedLinks], titles: Callable[[], TitleTable]) -> None:
        self._read_links, self._read_titles = links, titles
        self._edges = self._dangling = None
        self._materialized = False

    @cached_property
    def links(self) -> ParsedLinks:
        return self._read_links()

    @cached_property
    def titles(self) -> TitleTable:
        return self._read_titles()


def load_graph(
    spark: SparkSession,
    link_path: str | list[str],
    title_path: str | list[str],
    link_format: str | None = None,
    title_format: str | None = None,
) -> LinkGraph:
    """Read link and title files (text or Parquet line tables)."""
    return FileGraph(
        links=lambda: read_adjacency(spark, link_path, link_format),
        titles=lambda: read_titles(spark, title_path, title_format),
    )


@dataclass
class TopicSearchResult:
    """The DataFrames of one search and the writer of its folders.

    ``ranked`` holds the returned rows: for link share ``id, title, score,
    rank``; for HITS ``id, title, authority, hub``.  ``scores`` holds every
    scored page, titled or not: ``id, authority, hub``.
    """

    term: str
    method: str
    root: DataFrame
    base: DataFrame
    scores: DataFrame
    ranked: DataFrame
    quarantine: DataFrame

    def has_matches(self) -> bool:
        """False when no title contains the term."""
        return has_matches(self.root)

    def write(self, out: str, quarantine_path: str | None | bool = None) -> bool:
        """Write RootSet, BaseSet, AuthorityScores and HubScores under ``out``.

        When no title matches, reports it on stderr, writes nothing and
        returns False.  Fails before writing anything if any of the folders exists.  Malformed link lines go to ``out/Quarantine`` (or
        ``quarantine_path``; ``False`` skips it).
        """
        spark = self.root.sparkSession
        if not self.has_matches():
            print(f"No title contains {self.term!r}; nothing was written.", file=sys.stderr)
            return False
        targets = [f"{out}/{name}" for name in (ROOT_SET, BASE_SET, AUTHORITY_SCORES, HUB_SCORES)]
        if quarantine_path is not False:
            targets.append(quarantine_path or f"{out}/{QUARANTINE}")
        refuse_existing(spark, targets)
        write_root_set(self.root, out)
        write_base_set(self.base, out)
        # Both score folders and the caller read the ranking: compute it once.
        self.ranked = cut_lineage(self.ranked)
        if self.method == LINK_SHARE:
            labelled = self.ranked.select("id", "title", F.col("score").alias("authority"), F.col("score").alias("hub"))
        else:
            labelled = self.ranked
        write_authority_scores(labelled, out, "authority")
        write_hub_scores(labelled, out, "hub")
        if quarantine_path is not False:
            self.quarantine.write.mode("errorifexists").parquet(targets[-1])
        return True


def refuse_existing(spark: SparkSession, paths: list[str]) -> None:
    """Raise if any of the folders that a job is about to write exists."""
    existing = [path for path in paths if path_exists(spark, path)]
    if existing:
        raise FileExistsError(f"output folder already exists: {', '.join(existing)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Does ``path`` exist on its Hadoop file system?"""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def rank_link_share(shares: DataFrame, titles: TitleTable) -> DataFrame:
    """Titled link-share rows ``id, title, score, rank``; rank counts strictly higher scores."""
    kept = titled(shares.select("id", "score"), titles.count())
    ranked = rank_desc(kept, "score", "rank")
    return attach_all_titles(ranked, titles.titles).select(
        "id", "title", "score", F.col("rank").cast("int").alias("rank")
    )


def expand(edges: DataFrame, titles: DataFrame, term: str) -> tuple[Sized, Sized]:
    """The root set (``id, title``) and base set (``id``) of ``term``, materialised and counted.

    The root set reaches every task in packed form, if that is small enough.
    """
    root = sized(root_set(titles, term))
    base = sized(base_set(edges, root))
    return root, base


def topic_search(graph: LinkGraph, term: str, method: str = LINK_SHARE, iterations: int = ROUNDS) -> TopicSearchResult:
    """Plan one topic search over ``graph`` for ``term``.

    The links are parsed once; the root and base sets are materialised and
    counted so that each join over the links broadcasts them when they are
    small and shuffles when they are not.
    """
    graph = graph.materialized()
    root_sized, base_sized = expand(graph.edges, graph.titles.titles, term)
    root, base = root_sized.frame, base_sized.frame
    if method == LINK_SHARE:
        shares = link_share(graph.edges, graph.dangling, base_sized)
        scores = shares.select("id", F.col("score").alias("authority"), F.col("score").alias("hub"))
        ranked = rank_link_share(shares, graph.titles)
    elif method == HITS:
        # A term without a match has an empty base set: no round is worth running.
        scores = hits(graph.edges, base_sized, iterations=0 if root_sized.empty else iterations)
        ranked = attach_all_titles(titled(scores, graph.titles.count()), graph.titles.titles).select(
            "id", "title", "authority", "hub"
        )
    else:
        raise ValueError(f"unknown method {method!r}; use 'link_share' or 'hits'")
    return TopicSearchResult(
        term=term,
        method=method,
        root=root,
        base=base,
        scores=scores,
        ranked=ranked,
        quarantine=graph.links.quarantine,
    )


def run_topic_search(
    spark: SparkSession,
    link_path: str | list[str],
    title_path: str | list[str],
    term: str,
    out: str,
    method: str = LINK_SHARE,
    link_format: str | None = None,
    title_format: str | None = None,
) -> TopicSearchResult:
    """The whole job: read, search, score and write the four folders under ``out``."""
    refuse_existing(spark, [f"{out}/{name}" for name in (ROOT_SET, BASE_SET, AUTHORITY_SCORES, HUB_SCORES, QUARANTINE)])
    graph = load_graph(spark, link_path, title_path, link_format, title_format)
    result = topic_search(graph, term, method)
    result.write(out)
    return result


def search_link_share(titles: DataFrame, edges: DataFrame, dangling: DataFrame, term: str) -> DataFrame:
    """Link share over a prepared graph: ``id, title, score`` per scored page with a title.

    For graphs that come as ready ``(id, title)``, ``(src, dst)`` and
    dangling ``(id)`` frames rather than as line files.
    """
    _, base = expand(edges, titles, term)
    shares = link_share(edges, dangling, base)
    return attach_all_titles(shares.select("id", "score"), titles).select("id", "title", "score")


def search_hits(titles: DataFrame, edges: DataFrame, term: str, iterations: int = ROUNDS) -> DataFrame:
    """HITS over a prepared graph: ``id, title, authority, hub`` per base page with a title."""
    _, base = expand(edges, titles, term)
    scores = hits(edges, base, iterations=iterations)
    return attach_all_titles(scores, titles).select("id", "title", "authority", "hub")
