"""Passages that repeat across documents: similar paragraphs, and runs of words that are the same.

Paragraphs that are copies up to small changes are found by their MinHashes (see ``paragraphs``).  Other
passages start and end anywhere, so the runs to compare are chosen by content: one of
``RUN`` words starts wherever a word's hash is the least of some ``WINDOW`` words in a
row, which picks the same places in every copy of a passage.  Each run is kept where it
stands first in the document with the smallest id, and repeated in all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import free_name
from linkrank.llm.numbering import number_rows
from linkrank.llm.paragraphs import repeated_paragraphs
from linkrank.llm.words import mix, split_words
from linkrank.session import Scratch

#: Repeats of ``RUN + WINDOW - 1`` words are always found, shorter ones if a chosen run lies inside.
RUN, WINDOW = 19, 8

_ODD = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``WINDOW`` values in a row."""
    return pick.reduce([values[k : len(values) - WINDOW + 1 + k] for k in range(WINDOW)])


def run_starts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indexes of the words where a run starts, in texts whose words begin at ``first``."""
    n = len(hashes)
    if n < RUN:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = np.zeros(n + WINDOW - 1, np.uint64)
    least[WINDOW - 1 : n] = np.where(text[WINDOW - 1 :] == text[: 1 - WINDOW], _slide(hashes, np.minimum), 0)
    chosen = _slide(least, np.maximum) == hashes
    chosen[first[:-1][np.diff(first) > 0]] = True
    at = np.flatnonzero(chosen)
    return at[at + RUN <= first[text[at] + 1]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(content, doc_id, at)`` of every chosen run."""
    for batch in batches:
        for words in split_words(batch.column("text")):
            hashes = words.hashes(lower=True)
            at = run_starts(hashes, words.first)
            if not len(at):
                continue
            content = np.zeros(len(at), np.uint64)
            for k in range(RUN):
                content += hashes[at + k] * _ODD[k]
            row = np.searchsorted(words.first, at, "right") - 1
            ids = batch.column("doc_id").slice(words.row).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(mix(content).view(np.int64)), ids, pa.array((at - words.first[row]).astype(np.int32))], ["content", "doc_id", "at"])


def _join_spans(spans: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Make one of spans with equal ``by`` that overlap or have at most ``gap`` words between them."""
    order = Window.partitionBy(*by).orderBy("first_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_word") > reached + gap, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    least = [] if "kept" in by else [F.min("kept").alias("kept")]
    return numbered.groupBy(*by, "span").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), *least).drop("span")


def _words_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, side, place, near)`` of the ``wanted`` places.

    ``near`` has a hash of the next word after the place (``side`` 1) or before it (-1), of the
    next two, and so on, so that two places agree in as many words as they have hashes in common.
    """
    for batch in batches:
        wanted = batch.column("wanted")
        for words in split_words(batch.column("text")):
            hashes = words.hashes(lower=True)
            count = len(words.first) - 1
            lists = wanted.slice(words.row, count)
            flat = lists.flatten()
            if not len(flat):
                continue
            row = np.repeat(np.arange(count), lists.value_lengths().to_numpy(zero_copy_only=False))
            side, place = (flat.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("side", "place"))
            low, high = words.first[row], words.first[row + 1]
            at = low + place - (side < 0)
            total, near, there = np.zeros(len(at), np.uint64), [], []
            for k in range(WINDOW - 1):
                i = at + side * k
                there.append((i >= low) & (i < high))
                total = total + hashes[np.clip(i, 0, len(hashes) - 1)] * _ODD[k]
                near.append(mix(total + np.uint64(k)))
            there = np.array(there).T
            values = np.array(near).T[there].astype(np.uint32).view(np.int32)
            offsets = np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32)
            ids = batch.column("doc_id").slice(words.row).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(side.astype(np.int32)), pa.array(place.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["doc_id", "side", "place", "near"]
            )


def _extend(docs: DataFrame, spans: DataFrame, scratch: Scratch) -> DataFrame:
    """Move the ends of spans outwards while the words agree with those around the kept place.

    A longer repeat has a chosen run less than ``WINDOW`` words from each end, so no more words are compared.
    """
    # An end that another span of the document passes by as many words needs no comparison.
    passed_left = F.max("end_word").over(Window.partitionBy("doc_id").orderBy("first_word").rangeBetween(Window.unboundedPreceding, 1 - WINDOW)) >= F.col("first_word")
    passed_right = F.min("first_word").over(Window.partitionBy("doc_id").orderBy("end_word").rangeBetween(WINDOW - 1, Window.unboundedFollowing)) <= F.col("end_word")
    marked = spans.select("*", F.coalesce(passed_left, F.lit(False)).alias("left"), F.coalesce(passed_right, F.lit(False)).alias("right"))
    side = lambda passed, sign, place: F.when(~F.col(passed), F.struct(F.lit(sign).alias("side"), F.col(place).alias("place")))
    sides = F.explode(F.array_compact(F.array(side("left", -1, "first_word"), side("right", 1, "end_word"))))
    ends = scratch.cut(marked.select(*spans.columns, sides.alias("end")).select(*spans.columns, "end.*"))
    places = ends.select("doc_id", "side", "place").union(ends.select("kept", "side", F.col("place") + F.col("shift"))).distinct()
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("side", "place")).alias("wanted"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "wanted")
    around = scratch.cut(texts.mapInArrow(_words_around, "doc_id long, side int, place int, near array<int>").dropDuplicates(["doc_id", "side", "place"]))
    kept = around.select(F.col("doc_id").alias("kept"), "side", F.col("place").alias("kept_place"), F.col("near").alias("kept_near"))
    met = ends.withColumn("kept_place", F.col("place") + F.col("shift")).join(around, ["doc_id", "side", "place"]).join(kept, ["kept", "side", "kept_place"])
    more = F.size(F.array_intersect("near", "kept_near"))
    first = F.when(F.col("side") < 0, F.col("first_word") - more).otherwise(F.col("first_word"))
    end = F.when(F.col("side") > 0, F.col("end_word") + more).otherwise(F.col("end_word"))
    moved = met.select("doc_id", "kept", first.alias("first_word"), end.alias("end_word"))
    return moved.union(spans.select("doc_id", "kept", "first_word", "end_word"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, first_word, end_word, kept_doc_id)``: passages that another document keeps.

    ``docs`` has ``doc_id`` and ``text``; other columns are left aside.  Words count from
    0 and ``end_word`` is the first one after the passage; ``kept_doc_id`` is the smallest
    id of the documents that keep a part of it.  A passage is a whole paragraph that is similar
    to a kept one, or reaches as far as its words agree with the kept ones; two with a single
    word between them make one.  Letters A-Z and a-z count as equal.
    Passages within one document, and texts of fewer than ``RUN`` words, null ones
    included, give no row.
    """
    paragraphs = repeated_paragraphs(docs)
    scratch = Scratch()
    rows = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_runs, "content long, doc_id long, at int")
    shared = scratch.cut(rows.groupBy("content").agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last")).where("kept != last").drop("last"))
    met = scratch.cut(rows.join(shared, "content"))
    # Written first, so that the join below may split a run with very many copies over many tasks.
    places = scratch.cut(met.where("doc_id = kept").groupBy("content").agg(F.min("at").alias("kept_at")))
    copies = met.where("doc_id != kept").join(places, "content").select("doc_id", "at", "kept", (F.col("kept_at") - F.col("at")).alias("shift"))
    # Runs at the same distance from their kept places belong together.
    spans = _join_spans(copies.select("doc_id", "kept", "shift", F.col("at").alias("first_word"), (F.col("at") + RUN).alias("end_word")), ["doc_id", "kept", "shift"], 0)
    spans = _extend(docs, scratch.cut(spans), scratch)
    joined = _join_spans(spans.unionByName(paragraphs), ["doc_id"], 1)
    result = scratch.cut(joined.select("doc_id", "first_word", "end_word", F.col("kept").alias("kept_doc_id")))
    scratch.close(result)
    return result


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``, up to the next word; all rows and columns stay.

    Ids must differ; for other tables there is ``cut_repeats``.
    """
    name = free_name(docs, "cuts")
    cuts = passages.groupBy(F.col("doc_id").alias("id" + name)).agg(F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias(name))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = batch.schema.get_field_index("text")
            texts, spans = batch.column("text"), batch.column(name)
            out = texts.to_pylist()
            for words in split_words(texts):
                for i in range(len(words.first) - 1):
                    own = spans[words.row + i].as_py()
                    if own:
                        start = np.append(words.start[words.first[i] : words.first[i + 1]], words.offsets[i + 1]).tolist()
                        edges = [int(words.offsets[i]), *(start[min(x, len(start) - 1)] for s in own for x in (s["first_word"], s["end_word"])), int(words.offsets[i + 1])]
                        out[words.row + i] = b"".join(words.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
            columns = [pa.array(out, texts.type) if k == where else c for k, c in enumerate(batch.columns) if batch.schema.names[k] != name]
            yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != name])

    joined = docs.join(cuts, F.col("doc_id") == F.col("id" + name), "left").drop("id" + name)
    return joined.mapInArrow(cut, docs.schema)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has; all rows and columns stay.

    Rows with equal ids are documents of their own, in any order.  Rows without an id, and
    null or empty texts, stay as they are.
    """
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return without_passages(docs, repeated_passages(docs))
    scratch = Scratch()
    row, own, at = (free_name(docs, c) for c in ("row", "own_id", "number"))
    rows = scratch.cut(docs.withColumn(row, F.monotonically_increasing_id()))
    numbers = number_rows(rows.where("doc_id is not null").select("doc_id", row), [], ["doc_id", row], scratch).select(row, F.col("at").alias(at))
    named = scratch.cut(rows.join(numbers, row, "left").withColumnRenamed("doc_id", own).withColumnRenamed(at, "doc_id").drop(row))
    scratch.close(named)
    clean = without_passages(named, repeated_passages(named)).drop("doc_id").withColumnRenamed(own, "doc_id")
    return clean.select(*(f"`{c}`" for c in docs.columns))
