"""Approximate graph statistics: sketches instead of exact distinct counts and sorts.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
  registers merge map-side, so no distinct set is ever shuffled;
* sizes of base sets come from mergeable sketches (``hll_sketch_agg``), one per page, merged per term;
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``);
* heavy hitters use Spark's frequent-items sketch (``approx_top_k``), one per task,
  merged at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.quality import in_link_counts

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# 2**14 registers keep a sketch's standard error under 1 %.
SKETCH_BITS = 14


def approx_distinct_nodes(adjacency: DataFrame, edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: ``nodes_estimate, distinct_links_estimate`` from HyperLogLog++ sketches."""
    nodes = adjacency.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    node_est = nodes.agg(F.approx_count_distinct("id", rsd).cast("double").alias("nodes_estimate"))
    link_est = edges.agg(
        F.approx_count_distinct(F.xxhash64("src", "dst"), rsd).cast("double").alias("distinct_links_estimate")
    )
    return node_est.crossJoin(link_est)


def approx_in_link_quantiles(edges: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """``quantile, in_links`` for each quantile of in-links per target, plus the exact maximum at 1.0."""
    per_target = in_link_counts(edges)
    qs = [float(q) for q in quantiles]
    summary = per_target.agg(
        F.percentile_approx("in_links", qs, accuracy).alias("values"),
        F.max("in_links").alias("top"),
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(q) for q in [*qs, 1.0]]).alias("quantile"),
        F.concat(F.col("values"), F.array(F.col("top"))).alias("in_links"),
    )
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.in_links").cast("bigint").alias("in_links"),
    )


def approx_most_linked_pages(edges: DataFrame, tracked: int = 20_000, report_share: float = 0.004) -> DataFrame:
    """Heavily linked targets in one pass: ``id, in_links_estimate``.

    Reports every id whose estimate reaches ``report_share`` of all links.  Estimates are off by
    less than ``3 * links / tracked``; with the defaults every target holding at least 0.5% of the links
    is reported and none below 0.25% is.
    """
    most = int(1 / report_share) + 1  # no more ids can hold such a share
    sketch = edges.agg(F.expr(f"approx_top_k(dst, {most}, {tracked})").alias("top"), F.count("*").alias("links"))
    rows = sketch.select("links", F.explode("top").alias("page"))
    return rows.where(F.col("page.count") >= report_share * F.col("links")).select(F.col("page.item").alias("id"), F.col("page.count").alias("in_links_estimate"))


def neighbour_sketches(edges: DataFrame) -> DataFrame:
    """``id, neighbours``: for each page, one sketch of the pages that it links to or that link to it.

    The sketches can be stored and serve any number of term batches.
    """
    ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")), F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))).alias("end"))
    return ends.select("end.*").groupBy("id").agg(F.hll_sketch_agg("other", SKETCH_BITS).alias("neighbours"))


def approx_base_set_sizes(sketches: DataFrame, root_pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, base_size_estimate`` per term, merged from the neighbour sketches of its root pages.

    No link is read: ``sketches`` holds a row per page (see ``neighbour_sketches``) and ``root_pairs``
    the ``term, id`` of each root page.  Terms with an empty base set get exactly 0.
    """
    around = sketches.join(root_pairs.select("term", "id"), "id").groupBy("term").agg(F.hll_union_agg("neighbours").alias("sketch"))
    roots = root_pairs.groupBy("term").agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"))
    sizes = around.unionByName(roots).groupBy("term").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("size"))
    return terms.select("term").join(sizes, "term", "left").select("term", F.coalesce("size", F.lit(0.0)).alias("base_size_estimate"))
