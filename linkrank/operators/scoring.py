"""Scoring operators: link share and HITS.

**Link share**: for a base set ``B``,
``share(v) = c(v) / sum(c)`` with ``c(v)`` the number of links from ``v``
into ``B`` (duplicates and self-links counted).  Dangling members of ``B`` get
a row of 0.  It is a closed form, so it is one aggregation, not a loop.

**HITS** (Kleinberg 1999) with sum normalisation: every base page
starts at hub 1.0, then for a number of rounds ``a(d) = sum h(s)`` over links
``s -> d`` inside ``B`` and ``h(s) = sum a(d)`` with the new authorities, each
vector divided by its sum (L1).  Vectors are sparse ``(*by, id, score)`` rows;
pages that receive nothing are filled with 0.0 at the end.

Both operators take ``by`` columns so that one plan scores many search terms.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import induced_subgraph, weighted_edges
from linkrank.operators.link_blocks import Block, LinkBlocks
from linkrank.operators.sizing import BROADCAST_ROWS, Sized, among, sized
from linkrank.operators.standing_graph import StandingGraph
from linkrank.session import Scratch, cut_lineage

ROUNDS = 25
# Unnormalised rounds between two lineage cuts.  Scaling commutes with the
# linear HITS steps, so dividing by the sum every few rounds gives the same
# vectors while keeping magnitudes far from overflow.
ROUNDS_PER_CUT = 5
PAGE_SCORES = "id bigint, score double"


def init_scores(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every node at score 1.0: ``*by, id, score``."""
    return nodes.select(*by, "id", F.lit(1.0).alias("score"))


def authority_contributions(edges: DataFrame, scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each link ``s -> d`` with ``s`` scored: ``(*by, id=d, score=score(s) * w)``."""
    by = list(by)
    weight = F.col("w") if "w" in edges.columns else F.lit(1.0)
    joined = edges.join(scores.withColumnRenamed("id", "src"), [*by, "src"])
    return joined.select(*by, F.col("dst").alias("id"), (F.col("score") * weight).alias("score"))


def hub_contributions(
    edges: DataFrame,
    scores: DataFrame,
    dangling: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each link ``s -> d`` with ``d`` scored: ``(*by, id=s, score=score(d) * w)``.

    With ``dangling`` given, each scored dangling node also gets a 0.0 row.
    """
    by = list(by)
    weight = F.col("w") if "w" in edges.columns else F.lit(1.0)
    joined = edges.join(scores.withColumnRenamed("id", "dst"), [*by, "dst"])
    out = joined.select(*by, F.col("src").alias("id"), (F.col("score") * weight).alias("score"))
    if dangling is not None:
        zero = dangling.select("id").join(scores.select(*by, "id"), "id").select(
            *by, "id", F.lit(0.0).alias("score")
        )
        out = out.unionByName(zero)
    return out


def sum_scores(contributions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum contributions per node: ``*by, id, score``."""
    return contributions.groupBy(*by, "id").agg(F.sum("score").alias("score"))


def normalize_scores(scores: DataFrame, by: Sequence[str] = (), zero_total: str = "zero") -> DataFrame:
    """Divide scores by their sum (per ``by`` group).

    ``zero_total='zero'`` turns a vector with sum 0 into all 0.0 (HITS);
    ``zero_total='null'`` gives null scores instead (link share).
    The totals are one row per group and are broadcast.
    """
    by = list(by)
    totals = scores.groupBy(*by).agg(F.sum("score").alias("__total"))
    joined = scores.join(F.broadcast(totals), by) if by else scores.crossJoin(F.broadcast(totals))
    ratio = F.col("score") / F.col("__total")
    if zero_total == "zero":
        value = F.when(F.col("__total") != 0, ratio).otherwise(F.lit(0.0))
    else:
        value = F.when(F.col("__total") != 0, ratio)
    return joined.select(*by, "id", value.alias("score"))


def link_counts(edges: DataFrame, dangling: DataFrame, base: DataFrame | Sized, by: Sequence[str] = ()) -> DataFrame:
    """``c(v)``: links from ``v`` into the base set, plus 0 rows for dangling base members.

    Output ``*by, id, links``.  Pages outside the base set are counted when
    they link into it; base members whose links all leave it get no row.
    """
    by = list(by)
    if by:
        into = edges.join(base.select(*by, F.col("id").alias("dst")), "dst").select(*by, F.col("src").alias("id"))
        ends = dangling.select("id").join(base.select(*by, "id"), "id")
    else:
        into = among(edges, "dst", base).select(F.col("src").alias("id"))
        ends = among(dangling.select("id"), "id", base)
    counts = into.groupBy(*by, "id").agg(F.count(F.lit(1)).alias("links"))
    zero = ends.select(*by, "id", F.lit(0).cast("bigint").alias("links"))
    return counts.unionByName(zero).groupBy(*by, "id").agg(F.sum("links").alias("links"))


def link_share(edges: DataFrame, dangling: DataFrame, base: DataFrame | Sized, by: Sequence[str] = ()) -> DataFrame:
    """The link share ``*by, id, links, score``; score is null when no link enters the base set.

    The counts feed both the rows and their totals, so they are materialised
    once rather than joined against the links twice.  Totals are one row per
    group and are broadcast back.
    """
    return shares_of_counts(link_counts(edges, dangling, base, by), by)


def shares_of_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, id, links, score`` from ``*by, id, links``: each page's share of its group's links."""
    by = list(by)
    counts = cut_lineage(counts)
    totals = counts.groupBy(*by).agg(F.sum("links").alias("__total"))
    joined = counts.join(F.broadcast(totals), by) if by else counts.crossJoin(F.broadcast(totals))
    score = F.when(F.col("__total") != 0, F.col("links") / F.col("__total"))
    return joined.select(*by, "id", "links", score.alias("score"))


def link_share_scores(edges: DataFrame, dangling: DataFrame, base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The link share in both score columns: ``*by, id, authority, hub``."""
    shares = link_share(edges, dangling, base, by)
    return shares.select(*by, "id", F.col("score").alias("authority"), F.col("score").alias("hub"))


def authority_step(edges: DataFrame, hubs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One normalised authority update from hub scores: ``*by, id, score``."""
    return normalize_scores(sum_scores(authority_contributions(edges, hubs, by), by), by)


def hub_step(edges: DataFrame, authorities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One normalised hub update from authority scores: ``*by, id, score``."""
    return normalize_scores(sum_scores(hub_contributions(edges, authorities, None, by), by), by)


def _finish(base: DataFrame, auth: DataFrame, hub: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    keys = [*by, "id"]
    return (
        base.select(*keys)
        .join(auth.withColumnRenamed("score", "authority"), keys, "left")
        .join(hub.withColumnRenamed("score", "hub"), keys, "left")
        .select(
            *keys,
            F.coalesce("authority", F.lit(0.0)).alias("authority"),
            F.coalesce("hub", F.lit(0.0)).alias("hub"),
        )
    )


def prepare_hits_graph(edges: DataFrame, base: Sized, by: Sequence[str] = ()) -> DataFrame:
    """The weighted induced subgraph ``(*by, src, dst, w)``, materialised once.

    Every round reads it twice, so it is cut from the link-parsing lineage.
    Repeated links become one row with a weight, which shrinks every round.
    """
    return cut_lineage(weighted_edges(induced_subgraph(edges, base.for_join() if by else base, by), by))


def hits_on_graph(
    graph: DataFrame,
    base: DataFrame,
    by: Sequence[str] = (),
    iterations: int = ROUNDS,
    rounds_per_cut: int = ROUNDS_PER_CUT,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """HITS over a prepared weighted graph: one row per base node ``*by, id, authority, hub``.

    The links are not moved between rounds, whatever their number.  A single graph is
    scored in blocks (see ``LinkBlocks``), many at once by joins (see ``StandingGraph``),
    where score vectors of at most ``broadcast_rows`` rows go to every task.
    """
    by = list(by)
    if iterations and not by:
        return _hits_in_blocks(graph, base, iterations, rounds_per_cut)
    links = StandingGraph(graph, base.count(), by, broadcast_rows)
    hubs = init_scores(base, by)
    auth = None
    for done in range(1, iterations + 1):
        auth = links.pass_scores(hubs, "src")
        if done == iterations:  # both vectors are results: hubs start from the written one
            auth = cut_lineage(auth)
        hubs = links.pass_scores(auth, "dst")
        if done % rounds_per_cut == 0 or done == iterations:
            if done == iterations:
                auth = normalize_scores(auth, by)
            hubs = normalize_scores(cut_lineage(hubs), by)
    links.close()
    if auth is None:
        return _finish(base, base.select(*by, "id", F.lit(0.0).alias("score")).limit(0), hubs, by)
    return _finish(base, auth, hubs, by)


def _hits_in_blocks(graph: DataFrame, base: DataFrame, iterations: int, rounds_per_cut: int) -> DataFrame:
    """``id, authority, hub`` of every page in ``base`` after some rounds."""
    scratch = Scratch()
    links = LinkBlocks(graph, base)

    def passed(sums: DataFrame, end: str, scale: float = 1.0) -> DataFrame:
        return links.step(sums, lambda block, sent: block.send(block.receive(sent, end) * scale, end), (end,))

    with links.jobs():
        to_targets = links.step(None, lambda block, _: block.send(np.ones(block.size), "src"), ("src",))
        for done in range(1, iterations):
            to_sources = passed(to_targets, "dst")
            scale = 1.0
            if done % rounds_per_cut == 0:
                to_sources = scratch.cut(to_sources)
                scale = 1 / (to_sources.agg(F.sum(F.col("stats")[0])).first()[0] or 1.0)
            to_targets = passed(to_sources, "src", scale)
        to_targets = scratch.cut(to_targets)  # both vectors are results: hubs start from the written one
        authorities = links.step(to_targets, lambda block, sent: _page_scores(block, sent, "dst"), ("dst",), PAGE_SCORES)
        hubs = links.step(passed(to_targets, "dst"), lambda block, sent: _page_scores(block, sent, "src"), ("src",), PAGE_SCORES)
        both = authorities.withColumn("hub", F.lit(0.0)).withColumnRenamed("score", "authority").unionByName(
            hubs.withColumn("authority", F.lit(0.0)).withColumnRenamed("score", "hub")
        )
        scores = cut_lineage(both.groupBy("id").agg(F.sum("authority").alias("authority"), F.sum("hub").alias("hub")))
    links.close()
    scratch.close()
    totals = scores.agg(F.sum("authority"), F.sum("hub")).first()
    return scores.select("id", *((F.col(name) / F.lit(total or 1.0)).alias(name) for name, total in zip(("authority", "hub"), totals)))


def _page_scores(block: Block, sent: pa.Table, end: str) -> pa.Table:
    return pa.table({"id": block.own_ids(), "score": block.receive(sent, end)[block.own]})


def hits(
    edges: DataFrame,
    base: DataFrame | Sized,
    by: Sequence[str] = (),
    iterations: int = ROUNDS,
    rounds_per_cut: int = ROUNDS_PER_CUT,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """HITS on the links with both ends in ``base``: ``*by, id, authority, hub``.

    ``base`` holds the ``*by, id`` columns, or is an already materialised and
    counted set.  A page that receives nothing, or whose vector sums to 0,
    scores 0.0.
    """
    nodes = base if isinstance(base, Sized) else sized(base.select(*by, "id"))
    graph = prepare_hits_graph(edges, nodes, by)
    return hits_on_graph(graph, nodes.frame, by, iterations, rounds_per_cut, broadcast_rows)


def _l1_change(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [*by, "id"]
    return (
        old.withColumnRenamed("score", "__old")
        .join(new.withColumnRenamed("score", "__new"), keys, "full_outer")
        .select(F.abs(F.coalesce("__new", F.lit(0.0)) - F.coalesce("__old", F.lit(0.0))).alias("d"))
        .agg(F.coalesce(F.sum("d"), F.lit(0.0)).alias("d"))
    )


def hits_converged(
    edges: DataFrame,
    base: DataFrame,
    tolerance: float = 1e-10,
    max_rounds: int = 1000,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """HITS run until a round moves neither vector by more than ``tolerance`` (L1).

    Output ``id, authority, hub, rounds``.  Each round is materialised in the
    shared checkpoint folder and one scalar (the change) reaches the driver.
    """
    nodes = sized(base.select("id"))
    base = nodes.frame
    links = StandingGraph(prepare_hits_graph(edges, nodes), nodes.rows, (), broadcast_rows)
    hubs = init_scores(base)
    auth = base.select("id", F.lit(0.0).alias("score")).limit(0)
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        new_auth = normalize_scores(cut_lineage(links.pass_scores(hubs, "src")))
        new_hubs = normalize_scores(cut_lineage(links.pass_scores(new_auth, "dst")))
        change = _l1_change(auth, new_auth, ()).crossJoin(
            _l1_change(hubs, new_hubs, ()).withColumnRenamed("d", "dh")
        ).first()
        auth, hubs = new_auth, new_hubs
        if change["d"] <= tolerance and change["dh"] <= tolerance:
            break
    links.close()
    return _finish(base, auth, hubs, ()).withColumn("rounds", F.lit(rounds).cast("int"))
