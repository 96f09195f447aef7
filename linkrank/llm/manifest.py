"""A manifest of a dataset: one digest that stands for all of its rows, and proofs for each row.

Rows are the leaves of hash trees, one tree per group (such as a language), in the order of
a key.  Every ``FAN`` neighbours in a row have one parent, whose digest is that of theirs; the
roots of all groups are in turn the leaves of one more tree, whose root names the dataset.
Whoever knows that root can check any row with the digests beside its way to the root.

Inner nodes are kept as records from a digest to the digests of its children.  Proofs are found
by descent from the root: rows that are asked for share each node on their way, a step
follows the next digit of their places, and the children that it passes by become the proof.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.numbering import number_rows
from linkrank.session import Scratch

FAN = 8
_BYTES = 32


def hex_text(digest: Column) -> Column:
    """A digest, or several in a row, as lower-case hexadecimal text."""
    return F.lower(F.hex(digest))


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = (field.cast("string") for field in fields)
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _parent_digest(children: Column) -> Column:
    return F.unhex(F.sha2(hex_text(children), 256))


@dataclass(frozen=True)
class Trees:
    """Hash trees over numbered leaves.

    ``leaves``: ``tree, at, digest`` and the caller's columns; ``nodes[h]``: records from
    ``digest`` to ``children`` for all nodes ``h + 1`` steps above the leaves; ``tops``:
    ``tree, digest, height`` of each tree's root.
    """

    leaves: DataFrame
    nodes: list[DataFrame]
    tops: DataFrame


@dataclass(frozen=True)
class Manifest:
    """The trees of all groups, and the tree above them (its only ``tree`` is 0)."""

    groups: Trees
    whole: Trees


def _grow(leaves: DataFrame, scratch: Scratch) -> Trees:
    """Build all trees at once, from the leaves (``tree, at, size, digest``) upwards."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    level, nodes = leaves, []
    tops = level.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    while most > 1:
        rows = level.where("size > 1").groupBy("tree", F.expr(f"at div {FAN}").alias("at"))
        joined = rows.agg(F.max("size").alias("size"), F.expr("listagg(digest, X'') WITHIN GROUP (ORDER BY at)").alias("children"))
        level = scratch.cut(joined.select("tree", "at", F.ceil(F.col("size") / FAN).alias("size"), _parent_digest(F.col("children")).alias("digest"), "children"))
        nodes.append(level)
        tops = tops.union(level.where("size = 1").select("tree", "digest", F.lit(len(nodes))))
        most = -(-most // FAN)
    return Trees(leaves, nodes, tops)


def build_manifest(rows: DataFrame, group: str, key: str, digest: str = "digest") -> Manifest:
    """The trees over ``rows``: one for each value of ``group``, its leaves by ascending ``key``.

    ``digest`` names the column with each row's digest.  Null groups and keys come first;
    rows with equal keys are ordered by digest, so the root depends on content alone.  Other
    columns stay with the leaves; they may not be named ``tree``, ``at`` or ``size``.  No rows
    give no trees.
    """
    scratch = Scratch()
    # Digests are written first: dealing rows out by ranges reads them twice.
    leaves = number_rows(scratch.cut(rows.withColumnRenamed(digest, "digest")), [group], [key, "digest"], scratch)
    names = number_rows(leaves.select(group).distinct(), [], [group], scratch).select(F.col(group).alias("of"), F.col("at").alias("tree"))
    leaves = scratch.cut(leaves.join(scratch.cut(names), F.col(group).eqNullSafe(F.col("of"))).drop("of"))
    groups = _grow(leaves, scratch)
    roots = scratch.cut(groups.tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest"))
    whole = _grow(roots.withColumn("size", F.lit(roots.count())), scratch)
    scratch.close(leaves, roots, *groups.nodes, *whole.nodes)
    return Manifest(groups, whole)


def _descend(trees: Trees, tops: DataFrame, asked: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``found`` and ``path`` to the rows of ``asked``, which name leaves by ``tree`` and ``at``.

    ``found`` is the digest that the leaf's place leads to; ``path`` has the digests to the left
    and to the right of each node on the way, from the root of ``tops`` down.
    """
    height = len(trees.nodes)
    wanted = [asked]
    for _ in range(height):
        wanted.append(scratch.cut(wanted[-1].select("tree", F.expr(f"at div {FAN}").alias("at")).distinct()))

    def enter(h: int) -> DataFrame:
        own = tops.where(F.col("height") == h).select(F.col("tree").alias("in"), F.col("digest").alias("found"), "path")
        return wanted[h].join(own, F.col("tree") == F.col("in")).drop("in")

    reached = enter(height)
    for h in range(height, 0, -1):
        records = trees.nodes[h - 1].select("digest", "children").dropDuplicates(["digest"])
        opened = reached.join(records, F.col("found") == F.col("digest")).select(F.col("tree").alias("in"), F.col("at").alias("above"), "children", "path")
        digit = F.col("at") % FAN
        beside = F.struct(
            F.expr(f"substring(children, 1, {_BYTES} * (at % {FAN}))").alias("left"), F.expr(f"substring(children, {_BYTES} * (at % {FAN} + 1) + 1)").alias("right")
        )
        step = wanted[h - 1].join(opened, (F.col("tree") == F.col("in")) & (F.expr(f"at div {FAN}") == F.col("above")))
        chosen = F.substring("children", (_BYTES * digit + 1).cast("int"), F.lit(_BYTES))
        reached = step.select(*wanted[h - 1].columns, chosen.alias("found"), F.array_append("path", beside).alias("path")).union(enter(h - 1))
    return reached


def prove(manifest: Manifest, asked: DataFrame | None = None) -> DataFrame:
    """The proofs of ``asked``, some of the manifest's leaves with any of their columns (all leaves if not given).

    Adds ``subroot`` (of the leaf's group), ``root`` and ``path``: for each step from the leaf up
    to the root, the digests ``left`` and ``right`` of the node, several in a row, empty if none.
    """
    scratch = Scratch()
    none = F.expr("CAST(array() AS array<struct<left: binary, right: binary>>)")
    top = manifest.whole.tops.select("tree", "digest", "height", none.alias("path"))
    roots = manifest.whole.tops.select(F.col("digest").alias("root"))
    groups = _descend(manifest.whole, top, manifest.whole.leaves.select("tree", "at"), scratch).select(F.col("at").alias("group"), "path")
    tops = scratch.cut(manifest.groups.tops.join(groups, F.col("tree") == F.col("group")).drop("group"))
    leaves = manifest.groups.leaves if asked is None else asked
    found = _descend(manifest.groups, tops, leaves, scratch)
    names = tops.select(F.col("tree").alias("in"), F.col("digest").alias("subroot"))
    proofs = found.join(names, F.col("tree") == F.col("in")).drop("in", "found").crossJoin(F.broadcast(roots))
    return proofs.withColumn("path", F.reverse("path"))


def siblings(path: str = "path") -> Column:
    """All digests of a proof in a row, from the leaf's neighbours up, each level from left to right."""
    return F.array_join(F.transform(path, lambda s: hex_text(F.concat(s.left, s.right))), "")


def fold(digest: Column, path: str = "path") -> Column:
    """The root that a row with this digest leads to along a proof."""
    return F.aggregate(path, digest, lambda below, s: _parent_digest(F.concat(s.left, below, s.right)))
