"""Jaccard join of documents on their word n-grams, by prefix trees.

Every document becomes its set of distinct n-grams.  Documents with equal sets
form one class; only one of each class goes on.  Minima of the sets under many
orders make similar sets meet: with the default ``BANDS`` and ``ROWS`` a pair at the
threshold of 0.8 never meets about three times in a million, one at 0.85 once in a hundred
million.  Sets that meet are grouped if a byte of each minimum, their sketch, agrees nearly
as often as at the threshold, so pages that only share a template stay apart.  Within a group
the comparison is exact.  The n-grams get one common order, the most
frequent first; sets written in that order form a trie, whose walk counts the
overlap of a shared path against all sets at once and leaves out a subtree when
the lengths that remain cannot reach the threshold.

Groups above ``GROUP_GRAMS`` n-grams are split into parts, and each pair of
parts is a task of its own, so no task holds more than twice that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components, merge_labels
from linkrank.llm.parts import deal_pairs
from linkrank.llm.words import mix, shingles, split_words
from linkrank.session import Scratch

BANDS, ROWS = 32, 5
GROUP_GRAMS = 6_000_000
#: Sketches that one task compares, and standard deviations below the threshold where they still group.
SKETCHES, SPREAD = 4096, 5.0

_ODD = np.random.default_rng(7).integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the texts: first row, all sets one after the other, where each begins."""
    for words in split_words(texts):
        grams, first = shingles(words.hashes(lower=True), words.first, size)
        own = [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield words.row, np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])


def set_profiles(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id, bands, sketch)``: size, identity, meeting keys and sketch of each document's set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams, first in _sets(batch.column("text"), size):
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                keys, ident = np.zeros((len(counts), BANDS), np.uint64), np.zeros(len(counts), np.uint64)
                sketch = np.zeros((len(counts), BANDS * ROWS), np.uint8)
                if len(full):
                    starts = first[:-1][full]
                    ident[full] = np.add.reduceat(mix(grams), starts)
                    for k, factor in enumerate(_ODD):
                        least = np.minimum.reduceat(grams * factor, starts)
                        sketch[full, k] = mix(least) >> np.uint64(56)
                        keys[full, k // ROWS] = mix(keys[full, k // ROWS] + least + np.uint64(k))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.array(counts.astype(np.int64)), pa.array(ident.view(np.int64)), lists, pa.array([x.tobytes() for x in sketch], pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, set_id long, bands array<long>, sketch binary")


def alike(sketches: np.ndarray, least: int) -> np.ndarray:
    """The first row that each row is joined with, directly or through others, by ``least`` or more equal bytes."""
    labels = np.arange(len(sketches))
    left, rest = labels[1:].copy(), sketches[1:]
    start, found = 0, [0]
    while len(left):
        if not found:
            start, left, rest = left[0], left[1:], rest[1:]
            found = [start]
            continue
        near = np.count_nonzero(rest == sketches[found.pop()], axis=1) >= least
        if near.any():
            labels[left[near]] = start
            found += left[near].tolist()
            left, rest = left[~near], rest[~near]
    return labels


def similar_groups(classes: DataFrame, percent: int) -> DataFrame:
    """``(id, component_id)`` of the sets ``(rep, bands, sketch)`` that may be linked with another.

    Sets are compared by their sketches, within each key that they share; keys shared by the
    same sets count once.
    """
    scratch = Scratch()
    keys = classes.where("rep is not null").select("rep", F.posexplode("bands").alias("band", "key"))
    met = keys.groupBy("band", "key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("rep")).alias("who")).where("n > 1")
    once = met.groupBy("n", "who").agg(F.min(F.struct("band", "key")).alias("of")).select("of.*")
    members = scratch.cut(keys.join(once, ["band", "key"]).withColumn("one", F.lit(1)))
    dealt = deal_pairs(members, ["band", "key"], "rep", "one", SKETCHES).select("rep", "band", "key", "pair")
    tasks = 1 + members.count() // SKETCHES
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("band", "key", "pair"), F.lit(tasks)))
    share = percent / 100
    least = math.floor(BANDS * ROWS * share - SPREAD * math.sqrt(BANDS * ROWS * share * (1 - share)))

    def compare(table: pa.Table) -> pa.Table:
        rep, band, key, pair = (table.column(c).to_numpy() for c in ("rep", "band", "key", "pair"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(rep), -1)
        order = np.lexsort((rep, pair, key, band))
        rep, band, key, pair = (x[order] for x in (rep, band, key, pair))
        edge = np.flatnonzero((np.diff(band) != 0) | (np.diff(key) != 0) | (np.diff(pair) != 0)) + 1
        edge = [0, *edge.tolist(), len(rep)]
        first = np.concatenate([a + alike(sketches[order[a:b]], least) for a, b in zip(edge[:-1], edge[1:])])
        linked = first != np.arange(len(rep))
        return pa.table({"id": rep[linked], "least": rep[first[linked]]})

    sketched = dealt.join(classes.select("rep", "sketch"), "rep")
    links = scratch.cut(sketched.groupBy("task").applyInArrow(compare, "id long, least long").distinct())
    groups = connected_components(links)
    scratch.close()
    return groups


def trie_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest index that each set is linked with, directly or through others.

    Sets x and y are linked when ``100 * |x & y| >= percent * |x | y|``.
    """
    n = len(sets)
    labels = np.arange(n)
    sizes = np.array([len(x) for x in sets], np.int64)
    if n < 2:
        return labels
    _, code, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    shared = int((df > 1).sum())  # n-grams of one set alone come last and count for no overlap
    code = rank[code]
    owner = np.repeat(np.arange(n), sizes)[code < shared]
    code = code[code < shared]
    order = np.argsort(code, kind="stable")
    holders, at = owner[order], np.searchsorted(code[order], np.arange(shared + 1))
    cuts = np.searchsorted(owner, np.arange(n + 1))
    paths = [np.sort(code[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    leaf = sorted(range(n), key=lambda i: paths[i].astype(">i8").tobytes())
    common = np.zeros(n + 1, np.int64)  # length of the path that a leaf shares with the one before it
    for i in range(1, n):
        x, y = paths[leaf[i - 1]], paths[leaf[i]]
        m = min(len(x), len(y))
        differ = np.flatnonzero(x[:m] != y[:m])
        common[i] = differ[0] if len(differ) else m
    lengths = np.array([len(paths[i]) for i in leaf])
    leaf_sizes = sizes[leaf]
    stack = [(0, n, 0, np.zeros(n, np.int32))]
    while stack:
        lo, hi, depth, overlap = stack.pop()
        path = paths[leaf[lo]]
        to = len(path) if hi - lo == 1 else int(common[lo + 1 : hi].min())
        if to > depth:
            held = [holders[at[g] : at[g + 1]] for g in path[depth:to]]
            overlap = overlap + np.bincount(np.concatenate(held), minlength=n).astype(np.int32)
        rest = int(lengths[lo:hi].max()) - to
        reach = np.flatnonzero((100 + percent) * (overlap + rest) >= percent * (sizes + int(leaf_sizes[lo:hi].min())))
        if hi - lo == 1:
            if len(reach) > 1:
                merge_labels(labels, np.append(reach, leaf[lo]))
        elif len(reach) > 1 and len(np.unique(labels[reach])) > 1:
            edges = [lo, *(np.flatnonzero(common[lo + 1 : hi] == to) + lo + 1), hi]
            stack += [(a, b, to, overlap) for a, b in zip(edges[:-1], edges[1:])]
    return labels


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document, linked by n-gram Jaccard.

    ``docs`` has ``doc_id`` (long, distinct) and ``text``; other columns are left
    aside.  Words are taken in lower case (A-Z only).  A text with fewer than ``size``
    words has its whole sequence as its one n-gram; a null, empty or blank text has an
    empty set and is linked with nothing.  ``component_id`` is the smallest ``doc_id``
    that links reach, the document's own included.  Repeated ids count as one document
    for links but keep their rows.
    """
    scratch = Scratch()
    profiles = scratch.cut(set_profiles(docs, size))
    classes = scratch.cut(
        profiles.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    groups = similar_groups(classes, percent)
    groups = groups.withColumnRenamed("component_id", "group").join(classes.select(F.col("rep").alias("id"), "n_shingles"), "id")
    dealt = deal_pairs(groups, ["group"], "id", "n_shingles", GROUP_GRAMS).select("id", "group", "pair")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams, first in _sets(batch.column("text"), size):
                n = len(first) - 1
                lists = pa.LargeListArray.from_arrays(pa.array(first.astype(np.int64)), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, n) for c in ("id", "group", "pair")), lists.cast(pa.list_(pa.int64()))], ["id", "group", "pair", "grams"])

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        grams = table.column("grams").combine_chunks()
        offsets, values = grams.offsets.to_numpy(), grams.values.to_numpy().view(np.uint64)
        labels = trie_links([values[offsets[i] : offsets[i + 1]] for i in order], percent)
        return pa.table({"id": ids[order], "least": ids[order][labels]})

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(dealt, "id")
    linked = (
        texts.select("id", "group", "pair", "text")
        .mapInArrow(gather, "id long, group long, pair long, grams array<long>")
        .groupBy("group", "pair")
        .applyInArrow(link, "id long, least long")
    )
    components = connected_components(linked)
    class_of = classes.join(components, classes.rep == components.id, "left").select("set_id", "n_shingles", F.coalesce("component_id", "rep").alias("component_id"))
    result = profiles.drop("bands", "sketch").join(class_of, ["set_id", "n_shingles"], "left")
    scratch.close(profiles, classes)
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
