"""Table-level jobs: each reads the line tables of one folder and returns a DataFrame.

A folder holds ``link_lines.parquet`` and ``title_lines.parquet`` (rows
``file, line_no, line``) and ``search_requests.parquet`` (``request_id, term,
requested_at``).  Every job takes ``(spark, tables_dir)`` plus optional
parameters and plans its work over the whole tables.  Jobs that write folders
write them under a new sub-folder of the session's checkpoint folder unless
``out`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import approx, graph as graph_ops, quality, search, word_search
from linkrank.operators.ordering import position_desc, top_k
from linkrank.operators.graph import weighted_edges
from linkrank.operators.pagerank import pagerank as run_pagerank
from linkrank.operators.scoring import (
    ROUNDS,
    hits_on_graph,
    prepare_hits_graph,
    init_scores,
    link_share,
)
from linkrank.operators.scoring import authority_step as authority_update
from linkrank.operators.scoring import hits_converged as run_hits_converged
from linkrank.operators.scoring import hub_step as hub_update
from linkrank.plans import batch_search
from linkrank.operators.sizing import Sized, sized
from linkrank.plans.topic_search import (
    HITS,
    LINK_SHARE,
    QUARANTINE,
    LinkGraph,
    expand,
    load_graph,
    path_exists,
    rank_link_share,
    refuse_existing,
)
from linkrank.plans.topic_search import topic_search as plan_topic_search
from linkrank.session import cut_lineage, scratch_path
from linkrank.sinks import text as sinks
from linkrank.sources.lines import read_line_table
from linkrank.sources.links import parse_link_lines, updated_lines
from linkrank.sources.requests import distinct_requests, distinct_terms, read_requests
from linkrank.sources.titles import number_titles

# Search term used when a job is run without one.
DEFAULT_TERM = "plou"
LINK_LINES = "link_lines.parquet"
TITLE_LINES = "title_lines.parquet"
SEARCH_REQUESTS = "search_requests.parquet"
LINK_UPDATES = "link_updates.parquet"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}"


def link_graph(spark: SparkSession, tables_dir: str) -> LinkGraph:
    """The parsed links and numbered titles of a table folder."""
    return load_graph(spark, _path(tables_dir, LINK_LINES), _path(tables_dir, TITLE_LINES), "parquet", "parquet")


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search requests of a table folder."""
    return read_requests(spark, _path(tables_dir, SEARCH_REQUESTS))


# ---------------------------------------------------------------- sources


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, src, dsts`` per well-formed link line."""
    return link_graph(spark, tables_dir).links.adjacency


def validate_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, line, reason`` per malformed link line."""
    return link_graph(spark, tables_dir).links.quarantine


def read_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, title`` per title line."""
    return number_titles(read_line_table(spark, _path(tables_dir, TITLE_LINES))).titles


def title_file_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, lines, first_id, last_id`` per title file."""
    return number_titles(read_line_table(spark, _path(tables_dir, TITLE_LINES))).ranges()


def link_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link file: line counts by kind and the links they hold."""
    return quality.link_file_report(link_graph(spark, tables_dir).links.classified)


# ---------------------------------------------------------------- graph


def to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` per link."""
    return link_graph(spark, tables_dir).edges


def dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with a link line that lists no targets."""
    return link_graph(spark, tables_dir).dangling


def invert_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dst, srcs`` per linked page."""
    return graph_ops.invert_links(link_graph(spark, tables_dir).edges)


def degree_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: out-links, in-links, lines, dangling, has_title."""
    g = link_graph(spark, tables_dir)
    return quality.degree_table(g.links.adjacency, g.edges, g.titles.count())


def duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs linked more than once."""
    return quality.duplicate_links(graph_ops.in_parts(link_graph(spark, tables_dir).materialized().edges))


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages linking to themselves."""
    return quality.self_links(link_graph(spark, tables_dir).edges)


def untitled_link_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids in the links without a title."""
    g = link_graph(spark, tables_dir)
    return quality.untitled_link_ids(g.links.adjacency, g.edges, g.titles.count())


def multi_line_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources spread over several lines."""
    return quality.multi_line_sources(link_graph(spark, tables_dir).links.adjacency)


def repeated_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines seen more than once."""
    return quality.repeated_link_lines(link_graph(spark, tables_dir).links.adjacency)


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of graph and input-quality counts."""
    g = link_graph(spark, tables_dir)
    title_lines = read_line_table(spark, _path(tables_dir, TITLE_LINES))
    links = graph_ops.in_parts(g.materialized().edges)
    return quality.graph_summary(g.links.classified, g.links.adjacency, links, title_lines, g.titles.count())


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title texts carried by several pages."""
    return quality.duplicate_titles(read_titles(spark, tables_dir))


def titled_pages_without_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled pages that are no line's source."""
    g = link_graph(spark, tables_dir)
    return quality.titled_pages_without_line(g.titles.titles, g.links.adjacency, g.edges)


def most_linked_pages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most-linked pages."""
    g = link_graph(spark, tables_dir)
    return quality.most_linked_pages(g.edges, g.titles.titles, g.titles.count(), k)


# ---------------------------------------------------------------- one term


def root_set(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """``id, title`` of pages whose title contains the term."""
    return search.root_set(link_graph(spark, tables_dir).titles.titles, term)


def out_neighbors(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Targets of links from root pages, one row per link."""
    g = link_graph(spark, tables_dir)
    return search.out_neighbors(g.edges, search.root_set(g.titles.titles, term))


def in_neighbors(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Distinct sources of links into root pages."""
    g = link_graph(spark, tables_dir)
    return search.in_neighbors(g.edges, search.root_set(g.titles.titles, term))


def _expanded(g: LinkGraph, term: str) -> tuple[LinkGraph, Sized]:
    g = g.materialized()
    return g, expand(g.edges, g.titles.titles, term)[1]


def _base(g: LinkGraph, term: str) -> DataFrame:
    return _expanded(g, term)[1].frame


def base_set(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """The term's base set, column ``id``."""
    return _base(link_graph(spark, tables_dir), term)


def induced_subgraph(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Links with both ends in the term's base set."""
    g, base = _expanded(link_graph(spark, tables_dir), term)
    return graph_ops.induced_subgraph(g.edges, base)


def _shares(g: LinkGraph, term: str) -> DataFrame:
    g, base = _expanded(g, term)
    return link_share(g.edges, g.dangling, base)


def link_share_scores(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """``id, authority, hub``: the link share, reported in both columns."""
    shares = _shares(link_graph(spark, tables_dir), term)
    return shares.select("id", F.col("score").alias("authority"), F.col("score").alias("hub"))


def rank_scores(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """``id, title, score, position``: titled link shares in one total order."""
    g = link_graph(spark, tables_dir)
    kept = search.titled(_shares(g, term).select("id", "score"), g.titles.count())
    placed = position_desc(kept, "score", "id", "position")
    return search.attach_all_titles(placed, g.titles.titles).select("id", "title", "score", "position")


def top_k_authorities(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, k: int = 10) -> DataFrame:
    """``id, title, score, position`` of the k best titled link shares."""
    g = link_graph(spark, tables_dir)
    kept = search.titled(_shares(g, term).select("id", "score"), g.titles.count())
    head = top_k(kept, "score", "id", k, "position")
    return search.attach_titles(head, g.titles.titles).select(
        "id", "title", "score", F.col("position").cast("bigint").alias("position")
    )


def link_share_outside_base(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Scored pages outside the base set: ``id, title, links_into_base, score``."""
    g, base = _expanded(link_graph(spark, tables_dir), term)
    outside = link_share(g.edges, g.dangling, base).join(base.for_join(), "id", "left_anti")
    labels = search.titled(g.titles.titles, g.titles.count()).join(outside.select("id"), "id", "left_semi")
    return outside.join(labels, "id", "left").select(
        "id", "title", F.col("links").alias("links_into_base"), "score"
    )


def _hits_inputs(g: LinkGraph, term: str) -> tuple[DataFrame, DataFrame]:
    g, base = _expanded(g, term)
    return base.frame, prepare_hits_graph(g.edges, base)


def authority_step(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """One authority update from uniform hubs: ``id, authority``."""
    base, graph = _hits_inputs(link_graph(spark, tables_dir), term)
    return authority_update(graph, init_scores(base)).withColumnRenamed("score", "authority")


def hub_step(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """One hub update from the first authority update: ``id, hub``."""
    base, graph = _hits_inputs(link_graph(spark, tables_dir), term)
    auth = authority_update(graph, init_scores(base))
    return hub_update(graph, auth).withColumnRenamed("score", "hub")


def hits(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, iterations: int = ROUNDS) -> DataFrame:
    """``id, authority, hub``: HITS on the term's base set."""
    base, graph = _hits_inputs(link_graph(spark, tables_dir), term)
    return hits_on_graph(graph, base, (), iterations)


def hits_converged(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """``id, authority, hub, rounds``: HITS run until the scores stop changing."""
    g, base = _expanded(link_graph(spark, tables_dir), term)
    return run_hits_converged(g.edges, base.frame)


def hits_top_pages(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, k: int = 10) -> DataFrame:
    """``kind, position, id, title, score``: the k best titled authorities and hubs."""
    g = link_graph(spark, tables_dir)
    scores = search.titled(plan_topic_search(g, term, HITS).scores, g.titles.count())
    heads = [
        top_k(scores.select("id", F.col(kind).alias("score")), "score", "id", k, "position").withColumn("kind", F.lit(kind))
        for kind in ("authority", "hub")
    ]
    # Only the pages in the result need their titles.
    return search.attach_titles(cut_lineage(heads[0].unionByName(heads[1])), g.titles.titles).select(
        "kind", F.col("position").cast("int").alias("position"), "id", "title", "score"
    )


def global_hits(spark: SparkSession, tables_dir: str, iterations: int = ROUNDS) -> DataFrame:
    """``id, authority, hub`` over the whole link graph."""
    g = link_graph(spark, tables_dir).materialized()
    nodes = cut_lineage(g.nodes)
    graph = cut_lineage(weighted_edges(g.edges))
    return hits_on_graph(graph, nodes, (), iterations)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, title, score``: PageRank over the whole link graph."""
    g = link_graph(spark, tables_dir).materialized()
    nodes = cut_lineage(g.nodes)
    scores = run_pagerank(g.edges, nodes)
    return scores.join(g.titles.titles, "id", "left").select("id", "title", "score")


def related_pages(spark: SparkSession, tables_dir: str, page: int = 500) -> DataFrame:
    """``id, title, shared_sources, similarity`` of pages linked from the same pages as ``page``."""
    g = link_graph(spark, tables_dir).materialized()
    related = cut_lineage(search.related_pages(graph_ops.in_parts(g.edges), page))
    labels = g.titles.titles.join(related.select("id"), "id", "left_semi")
    return related.join(labels, "id", "left").select("id", "title", "shared_sources", "similarity")


def link_share_delta(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """The term's link-share ranking before and after the updates of the link files.

    One row ``id, title, score_before, rank_before, score_after, rank_after`` per page
    that either snapshot ranks.  Malformed lines go to ``out/Quarantine``, with the
    snapshot they stand in.
    """
    target = f"{_search_out(spark, out)}/{QUARANTINE}"
    refuse_existing(spark, [target])
    before = link_graph(spark, tables_dir)
    lines = read_line_table(spark, _path(tables_dir, LINK_LINES))
    changed = updated_lines(lines, spark.read.parquet(_path(tables_dir, LINK_UPDATES)))
    after = LinkGraph(parse_link_lines(changed), before.titles)
    ranked, malformed = [], []
    for name, g in (("before", before), ("after", after)):
        rows = rank_link_share(_shares(g, term), g.titles)
        ranked.append(rows.select("id", *(F.col(c).alias(f"{c}_{name}") for c in ("title", "score", "rank"))))
        malformed.append(g.links.quarantine.withColumn("snapshot", F.lit(name)))
    malformed[0].unionByName(malformed[1]).write.parquet(target)
    title = F.coalesce("title_before", "title_after").alias("title")
    return ranked[0].join(ranked[1], "id", "full_outer").select(
        "id", title, "score_before", "rank_before", "score_after", "rank_after"
    )


# ---------------------------------------------------------------- whole job


def _search_out(spark: SparkSession, out: str | None) -> str:
    return out or scratch_path(spark, "topic-search")


def topic_search(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """Run the link-share job, write its folders, return ``id, title, score, rank``."""
    result = plan_topic_search(link_graph(spark, tables_dir), term, LINK_SHARE)
    result.write(_search_out(spark, out))
    return result.ranked


def topic_search_hits(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """Run the HITS job, write its folders, return ``id, title, authority, hub``."""
    result = plan_topic_search(link_graph(spark, tables_dir), term, HITS)
    result.write(_search_out(spark, out))
    return result.ranked


def _written(spark: SparkSession, out: str, folder: str) -> DataFrame:
    path = f"{out}/{folder}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line string")
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_root_set(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """Write RootSet; return its lines."""
    out = _search_out(spark, out)
    root = search.root_set(link_graph(spark, tables_dir).titles.titles, term)
    if search.has_matches(root):
        sinks.write_root_set(root, out)
    return _written(spark, out, sinks.ROOT_SET)


def write_base_set(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """Write BaseSet; return its lines."""
    out = _search_out(spark, out)
    g = link_graph(spark, tables_dir).materialized()
    root, base = expand(g.edges, g.titles.titles, term)
    if not root.empty:
        sinks.write_base_set(base.frame, out)
    return _written(spark, out, sinks.BASE_SET)


def write_authority_scores(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """Write the link-share AuthorityScores and HubScores; return the authority lines."""
    out = _search_out(spark, out)
    refuse_existing(spark, [f"{out}/{name}" for name in (sinks.AUTHORITY_SCORES, sinks.HUB_SCORES)])
    result = plan_topic_search(link_graph(spark, tables_dir), term, LINK_SHARE)
    if result.has_matches():
        labelled = result.ranked.select("id", "title", F.col("score").alias("authority"), F.col("score").alias("hub"))
        sinks.write_authority_scores(labelled, out)
        sinks.write_hub_scores(labelled, out)
    return _written(spark, out, sinks.AUTHORITY_SCORES)


def write_hits_hub_scores(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """Write the HITS HubScores and AuthorityScores; return the hub lines."""
    out = _search_out(spark, out)
    refuse_existing(spark, [f"{out}/{name}" for name in (sinks.AUTHORITY_SCORES, sinks.HUB_SCORES)])
    result = plan_topic_search(link_graph(spark, tables_dir), term, HITS)
    if result.has_matches():
        scored = cut_lineage(result.ranked)
        sinks.write_hub_scores(scored, out)
        sinks.write_authority_scores(scored, out)
    return _written(spark, out, sinks.HUB_SCORES)


# ---------------------------------------------------------------- batches


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_terms(requests_table(spark, tables_dir))


def batch_topic_search(spark: SparkSession, tables_dir: str, k: int = batch_search.TOP_K) -> DataFrame:
    """Top-k link shares for every request."""
    return batch_search.batch_topic_search(link_graph(spark, tables_dir), requests_table(spark, tables_dir), k)


def batch_topic_search_hits(spark: SparkSession, tables_dir: str, k: int = batch_search.TOP_K) -> DataFrame:
    """Top-k HITS authorities for every distinct requested term."""
    return batch_search.batch_topic_search_hits(link_graph(spark, tables_dir), requests_table(spark, tables_dir), k)


def root_set_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, id, title`` for every distinct requested term."""
    return batch_search.term_roots(link_graph(spark, tables_dir), _terms(spark, tables_dir))


def base_set_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, id`` base sets for every distinct requested term."""
    g = link_graph(spark, tables_dir).materialized()
    return batch_search.term_base_sets(g, _terms(spark, tables_dir))


def request_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: how many titles its term matches."""
    return batch_search.request_match_counts(link_graph(spark, tables_dir), requests_table(spark, tables_dir))


def keyword_search(spark: SparkSession, tables_dir: str, k: int = batch_search.TOP_K) -> DataFrame:
    """Per request, the titles that fit the words of its term best."""
    g = link_graph(spark, tables_dir)
    return word_search.keyword_search(distinct_requests(requests_table(spark, tables_dir)), g.titles.titles, g.edges, k)


def suggest_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested term that no title contains, the closest words that titles do hold."""
    titles = link_graph(spark, tables_dir).titles.titles
    terms = _terms(spark, tables_dir)
    matched = search.root_set_batch(titles, terms).select("term").distinct()
    return word_search.suggest_terms(terms.join(matched, "term", "left_anti"), titles)


def base_set_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested term: root, base and link counts."""
    return batch_search.base_set_stats(link_graph(spark, tables_dir), requests_table(spark, tables_dir))


# ---------------------------------------------------------------- sketches


def approx_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct nodes and distinct links."""
    g = link_graph(spark, tables_dir)
    return approx.approx_distinct_nodes(g.links.adjacency, g.edges)


def approx_in_link_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of in-links per page."""
    return approx.approx_in_link_quantiles(link_graph(spark, tables_dir).edges)


def approx_most_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavily linked pages with approximate in-link counts."""
    return approx.approx_most_linked_pages(link_graph(spark, tables_dir).edges)


def approx_base_set_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated base-set size per distinct requested term."""
    g = link_graph(spark, tables_dir).materialized()
    terms = _terms(spark, tables_dir)
    roots = sized(batch_search.term_roots(g, terms).select("term", "id"))
    return approx.approx_base_set_sizes(approx.neighbour_sketches(g.edges), roots.for_join(), terms)


# ---------------------------------------------------------------- streams


def link_lines_stream_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the link lines as a stream; return the adjacency rows it wrote."""
    from linkrank.streaming.ingest import read_ingested, start_ingest

    out = out or scratch_path(spark, "ingest")
    start_ingest(spark, _path(tables_dir, LINK_LINES), out).awaitTermination()
    return read_ingested(spark, out)[0]


def link_update_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply the link updates as a stream to the link lines; return the current adjacency rows."""
    from linkrank.streaming.link_updates import current_links, start_link_updates

    out = out or scratch_path(spark, "link-updates")
    lines = read_line_table(spark, _path(tables_dir, LINK_LINES))
    start_link_updates(spark, lines, _path(tables_dir, LINK_UPDATES), out).awaitTermination()
    return current_links(spark, out)


def streaming_link_share(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM, out: str | None = None) -> DataFrame:
    """Keep the term's link-share ranking current over a stream of link lines; return the last one."""
    from linkrank.streaming.link_share import current_ranking, start_link_share_stream

    out = out or scratch_path(spark, "link-share-stream")
    titles = number_titles(read_line_table(spark, _path(tables_dir, TITLE_LINES)))
    start_link_share_stream(spark, _path(tables_dir, LINK_LINES), titles, term, out).awaitTermination()
    return current_ranking(spark, out)


def request_stream_answers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Answer the search requests as a stream; return every answer written."""
    from linkrank.streaming.requests import read_answers, start_request_stream

    out = out or scratch_path(spark, "request-stream")
    graph = link_graph(spark, tables_dir)
    start_request_stream(spark, _path(tables_dir, SEARCH_REQUESTS), graph, out).awaitTermination()
    return read_answers(spark, out)
