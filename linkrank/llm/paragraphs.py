"""Paragraphs that stand in several documents, word for word or with some words changed.

Each distinct paragraph gets MinHash keys: every key joins the least hashes of ``ROWS`` random orders
of its ``SHINGLE``-word shingles, and there are ``BANDS`` of them.  Paragraphs with a key in common are
compared word by word, and those that are similar, directly or through others, form a cluster.

With a share ``j`` of their shingles in common, two paragraphs have a key in common with a chance of
``1 - (1 - j**ROWS)**BANDS``: 98 % if every sixteenth word was changed, over 99.9 % if it was every thirtieth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.parts import deal_pairs
from linkrank.llm.words import hash_runs, mix, split_words
from linkrank.session import Scratch

BANDS, ROWS, SHINGLE = 10, 3, 3
#: Paragraphs with fewer words are left alone.
LEAST_WORDS = 19
#: A longer paragraph ends after each word whose hash this number divides, so that copies are cut alike.
LONG, CUT = 400, 128
#: Similar: so much of all five-word shingles in common, or so much of the longer one's words in the same order.
SAME_SHINGLES, SAME_WORDS = 0.8, 0.93
#: Words that one task compares with each other.
BLOCK_WORDS = 200_000

_RANDOM = np.random.default_rng(5).integers(1, 1 << 62, (BANDS * ROWS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(content, doc_id, at, words)`` of every paragraph: a hash of all its words, where it starts, and a hash of each."""
    for batch in batches:
        for words in split_words(batch.column("text")):
            if not len(words.start):
                continue
            hashes = words.hashes(lower=True)
            line = np.cumsum(words.data == 10)[words.start]
            opens = np.concatenate([[True], line[1:] != line[:-1]])
            opens[words.first[:-1][np.diff(words.first) > 0]] = True
            begin = np.flatnonzero(opens)
            long = np.repeat(np.diff(begin, append=len(hashes)) > LONG, np.diff(begin, append=len(hashes)))
            opens[1:] |= long[1:] & (hashes[:-1] % CUT == 0)
            begin = np.flatnonzero(opens)
            size = np.diff(begin, append=len(hashes))
            content = hash_runs(hashes, begin)
            kept = size >= LEAST_WORDS
            row = np.searchsorted(words.first, begin[kept], "right") - 1
            ids = batch.column("doc_id").slice(words.row).take(pa.array(row))
            small = hashes[np.repeat(kept, size)].astype(np.uint32).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size[kept])]).astype(np.int32)), pa.array(small))
            at = pa.array((begin[kept] - words.first[row]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(content[kept].view(np.int64)), ids, at, lists], ["content", "doc_id", "at", "words"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, content)`` for every band of a paragraph."""
    for batch in batches:
        lists = batch.column("words")
        if not len(lists):
            continue
        words = lists.flatten().to_numpy().astype(np.uint64)
        start = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())[:-1]])
        odd = _RANDOM[:SHINGLE, 0]
        grams = mix(sum(words[k : len(words) - SHINGLE + 1 + k] * odd[k] for k in range(SHINGLE)))
        # The last shingles of a paragraph reach into the next one, and are given the value of its first.
        grams = np.concatenate([grams, np.zeros(SHINGLE - 1, np.uint64)])
        for k in range(1, SHINGLE):
            grams[np.append(start[1:], len(words)) - k] = grams[start]
        keys = []
        for band in range(BANDS):
            key = np.full(len(start), band, np.uint64)
            for a, b in _RANDOM[band * ROWS : (band + 1) * ROWS]:
                key = mix(key + np.minimum.reduceat(mix(grams * a + b), start))
            keys.append(key)
        content = np.tile(batch.column("content").to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(content)], ["key", "content"])


def common_words(a: list[int], b: list[int]) -> int:
    """The most words that both have in the same order."""
    places: dict[int, int] = {}
    for i, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << i
    # A bit is 0 where one more word of ``b`` is matched (bit-parallel longest common subsequence).
    every = free = (1 << len(b)) - 1
    for word in a:
        met = free & places.get(word, 0)
        free = (free + met | free - met) & every
    return len(b) - free.bit_count()


def _grams(words: list[int]) -> set[tuple[int, ...]]:
    return set(zip(*(words[k:] for k in range(5))))


def similar(a: list[int], b: list[int], grams_a: set, grams_b: set) -> bool:
    """Whether two paragraphs are copies up to small changes.

    The order of words counts up to a thousand words; longer ones, which have no place to cut, go by shingles alone.
    """
    shared = len(grams_a & grams_b)
    if shared >= SAME_SHINGLES * (len(grams_a) + len(grams_b) - shared):
        return True
    longer = max(len(a), len(b))
    return min(len(a), len(b)) >= SAME_WORDS * longer and longer <= 1000 and common_words(a, b) >= SAME_WORDS * longer


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(a, b)`` for paragraphs that are similar, from groups ``(group, pair)`` that come in a row.

    A member is compared only with those that no other has led to yet, which leaves all clusters whole.
    """

    def compare(words: dict[int, list[int]]) -> list[tuple[int, int]]:
        grams = {c: _grams(w) for c, w in words.items()}
        found, left = [], set(words)
        while left:
            reached = [left.pop()]
            while reached and left:
                a = reached.pop()
                near = [b for b in left if similar(words[a], words[b], grams[a], grams[b])]
                found += [(a, b) for b in near]
                left.difference_update(near)
                reached += near
        return found

    now, members, found = None, {}, []
    for batch in batches:
        for group, pair, content, words in zip(*(batch.column(c).to_pylist() for c in ("group", "pair", "content", "words"))):
            if (group, pair) != now:
                found += compare(members)
                now, members = (group, pair), {}
            members[content] = words
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
        found = []
    found = compare(members)
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, first_word, end_word)`` of paragraphs that are similar to one in a document with a smaller id.

    A paragraph is a line of ``LEAST_WORDS`` words or more; A-Z count as a-z.  ``kept`` is the smallest id in its
    cluster, whose own paragraphs stay.  Null ids and texts give nothing.
    """
    scratch = Scratch()
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_paragraphs, "content long, doc_id long, at int, words array<int>")
    rows = scratch.cut(rows)
    places = rows.select("content", "doc_id", "at", F.size("words").alias("n"))
    distinct = scratch.cut(rows.select("content", "words").dropDuplicates(["content"]))
    keys = distinct.mapInArrow(_keys, "key long, content long")
    met = scratch.cut(keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key"))
    # Copies with few changes meet under most keys; groups with the same members are compared once.
    members = met.groupBy("key").agg(F.bit_xor(F.xxhash64("content")).alias("group"))
    groups = met.join(members, "key").select("group", "content").distinct()
    met = scratch.cut(groups.join(distinct.select("content", F.size("words").alias("n")), "content"))
    dealt = deal_pairs(met, ["group"], "content", "n", BLOCK_WORDS).select("group", "pair", "content").join(distinct, "content")
    links = dealt.repartition("group", "pair").sortWithinPartitions("group", "pair").mapInArrow(_links, "a long, b long")
    clusters = connected_components(scratch.cut(links.distinct()))
    named = places.join(clusters, F.col("content") == F.col("id"), "left").withColumn("cluster", F.coalesce("component_id", "content"))
    kept = named.groupBy("cluster").agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last")).where("kept < last").drop("last")
    found = named.join(kept, "cluster").where("doc_id > kept")
    result = scratch.cut(found.select("doc_id", "kept", F.col("at").alias("first_word"), (F.col("at") + F.col("n")).alias("end_word")))
    scratch.close(result)
    return result
