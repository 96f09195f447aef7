"""The prefix trie of all conversations: what they have in common from the first turn on.

A node stands for all conversations that start with the same turns.  Shared prefixes tell
which conversations branch from one another, and how much text need not be computed twice.

Conversations may be long, so nothing goes down or up the trie turn by turn.  All are cut at
half depth: the upper halves make one trie, the lower ones a forest for each prefix at the
cut, and every part is cut again in the same way until single turns are left.  One pass over
all parts of the same depth names the prefix at each cut; on the way back each pass grafts
the totals of the lower parts onto the upper ones.  The passes grow with the logarithm of the
longest conversation, and each touches half as many rows as the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.numbering import number_rows
from linkrank.session import Scratch


def _carry(rows: DataFrame, values: list[str], combine: Callable[[Column], Column], add: Callable[[Column, Column], Column], down: bool, scratch: Scratch) -> DataFrame:
    """``conv_id, at`` and ``values``, each combined over all earlier turns of a conversation (later ones unless ``down``).

    A part gives the combined values of its upper half to its lower one, or the other way round.
    """
    levels, given = [rows.select("conv_id", "at", *values)], []
    deepest = rows.agg(F.max("at")).first()[0] or 0
    gives = F.col("at") % 2 == (0 if down else 1)
    while deepest:
        halves = levels[-1].groupBy("conv_id", F.expr("at div 2").alias("at"))
        whole = [combine(F.col(v)).alias(v) for v in values]
        half = [F.coalesce(combine(F.when(gives, F.col(v))), F.lit(0)).alias(f"{v}_given") for v in values]
        both = scratch.cut(halves.agg(*whole, *half))
        given.append(both.drop(*values))
        levels.append(both.select("conv_id", "at", *values))
        deepest //= 2
    carried = levels[-1].select("conv_id", "at", *(F.lit(0).cast("long").alias(v) for v in values))
    for level, halves in zip(reversed(levels[:-1]), reversed(given)):
        above = carried.join(halves, ["conv_id", "at"]).withColumnRenamed("at", "above")
        met = level.select("conv_id", "at").withColumn("above", F.expr("at div 2")).join(above, ["conv_id", "above"])
        carried = scratch.cut(met.select("conv_id", "at", *(F.when(gives, F.col(v)).otherwise(add(F.col(v), F.col(f"{v}_given"))).alias(v) for v in values)))
    return carried


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per node, the root included; ``ends``: ``node, conv_id`` for the node that each conversation ends at.

    A node's ``node`` is a struct of its depth and name.  ``conv_id`` is the smallest id of the
    conversations that start so, ``n_convs`` their number, ``parent_conv_id`` that of the node
    above.  ``n_children`` counts the nodes right below, ``n_leaves`` those of the subtree without
    any.  ``saved`` adds up, over the subtree, the size of each node's last turn times the
    conversations beyond the first.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists all ``conv_id`` if some may have no turn; those end at the root.  Turns
    are ordered by ``turn``, nulls first, then by role and text.  A null role or text counts as
    empty, and repeated rows are repeated turns.  Sizes are UTF-8 bytes of the text.  Rows without a
    ``conv_id`` and other columns are left aside.  Without conversations there are no nodes.
    """
    scratch = Scratch()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    numbered = number_rows(rows, ["conv_id"], ["turn"], scratch, ["role", "text"])
    # A prefix is named by two hashes that its turns' own add up to by exclusive or.
    names = {"x": 1, "y": 2}
    own = [F.xxhash64(F.lit(seed), "at", "role", "text").alias(n) for n, seed in names.items()]
    placed = scratch.cut(numbered.select("conv_id", "at", "size", *own, F.octet_length("text").cast("long").alias("bytes")))
    above = _carry(placed, list(names), F.bit_xor, lambda a, b: a.bitwiseXOR(b), True, scratch)
    depth = F.col("at") + 1
    node = lambda d, *xy: F.struct(d.alias("depth"), *(c.alias(n) for n, c in zip(names, xy)))
    before = above.select("conv_id", "at", *(F.col(n).alias(f"{n}_above") for n in names))
    members = scratch.cut(
        placed.join(before, ["conv_id", "at"]).select(
            "conv_id", "at", "size", "bytes", node(depth, *(F.col(n).bitwiseXOR(F.col(f"{n}_above")) for n in names)).alias("node"), node(F.col("at"), *(F.col(f"{n}_above") for n in names)).alias("parent")
        )
    )
    root = node(F.lit(0).cast("long"), *(F.lit(0).cast("long") for _ in names))
    every = scratch.cut((turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct())
    top = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    below = members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"), F.first("bytes").alias("bytes"))
    nodes = scratch.cut(below.union(top.select(root.alias("node"), "conv_id", "n_convs", F.lit(None), F.lit(0).cast("long"))))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    shape = scratch.cut(nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("leaf", (F.coalesce("n_children", F.lit(0)) == 0).cast("long")))

    # Each node's own figures stand once, in the conversation that it is named for.
    figures = shape.select("conv_id", (F.col("node.depth") - 1).alias("at"), F.col("leaf").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    sums = ["n_leaves", "saved"]
    held = scratch.cut(members.select("conv_id", "at").join(figures, ["conv_id", "at"], "left").fillna(0, sums))
    later = _carry(held, sums, F.sum, lambda a, b: a + b, False, scratch).select("conv_id", "at", *(F.col(c).alias(f"{c}_later") for c in sums))
    reached = held.join(later, ["conv_id", "at"]).select("conv_id", "at", *((F.col(c) + F.col(f"{c}_later")).alias(c) for c in sums))
    totals = members.select("conv_id", "at", "node").join(reached, ["conv_id", "at"]).groupBy("node").agg(*(F.sum(c).alias(c) for c in sums))
    whole = shape.agg(F.sum("leaf"), F.sum((F.col("n_convs") - 1) * F.col("bytes"))).select(root, "*")
    totals = totals.union(whole)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = shape.join(totals, "node").join(parents, "parent", "left")
    result = scratch.cut(full.select("node", "conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", *sums))
    ends = members.where("at = size - 1").select("node", "conv_id")
    silent = every.join(placed.select("conv_id"), "conv_id", "left_anti").select(root.alias("node"), "conv_id")
    ends = scratch.cut(ends.union(silent))
    scratch.close(result, ends)
    return Trie(result, ends)
