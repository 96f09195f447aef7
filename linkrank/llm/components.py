"""Connected components of links between documents, vectors or passages.

``connected_components`` works on any number of links, spread over the cluster:
in each round every node points itself and its larger neighbours at the
smallest node it knows (large star, small star), until nothing changes.
``merge_labels`` does the same within one task's memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import Scratch


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links ``(a, b)`` with a > b."""
    sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    met = sides.join(least, "a")
    if large:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every node of the links in the first two columns.

    ``component_id`` is the smallest id that can be reached.  Links may repeat and
    point either way; null ends and links to itself add nothing, so a node that has
    no other link is absent.  No links give an empty table.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    scratch = Scratch()
    now = scratch.cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = scratch.cut(_star(scratch.cut(_star(now, large=True)), large=False))
    scratch.close(now)
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.union(now.select("b", "b").distinct())


def merge_labels(labels: np.ndarray, nodes: np.ndarray) -> None:
    """Give all nodes that share a label with one of ``nodes`` the smallest of their labels, in place."""
    met = np.unique(labels[nodes])
    if len(met) > 1:
        labels[np.isin(labels, met)] = met[0]
