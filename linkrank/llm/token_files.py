"""Token files: the ids of all documents in order, packed in small blocks.

The folder is a Parquet table with one row per *segment*, a run of whole
documents of about ``SEGMENT`` ids (a longer document is a segment of its own).
A segment's ids are cut into blocks of ``BLOCK`` and stored as patched frames of
reference: the block's minimum is subtracted, the rest is packed at the width
that ``PACKED`` of the ids fit, and the ids that need more bits keep their lower
bits there and list their upper bits as exceptions.  ``block_at`` has the byte
where each block starts, so that a reader can go straight to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.word_table import word_table
from linkrank.llm.words import hash_spans, split_words

SEGMENT = 1 << 18
BLOCK = 1024
PACKED = 0.9
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_EXCEPTION = np.dtype([("at", "<u2"), ("high", "<u4")])
_FORMAT = "part int, start long, doc_ids array<long>, n_tokens array<int>, block_at array<int>, blocks binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Byte positions of the blocks, and the blocks."""
    n = -(-len(ids) // BLOCK)
    rows = np.concatenate([ids, np.full(n * BLOCK - len(ids), ids[-1] if len(ids) else 0, np.uint32)]).reshape(n, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    usual = np.partition(rest, int(PACKED * (BLOCK - 1)), axis=1)[:, int(PACKED * (BLOCK - 1))]
    width = np.where(usual > 0, np.frexp(usual.astype(np.float64))[1], 1)
    out: list[bytes] = [b""] * n
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        bits = (rest[own][:, :, None] >> np.arange(w, dtype=np.uint32)).astype(np.uint8) & 1
        body = np.packbits(bits.reshape(len(own), -1), axis=1)
        high = rest[own].astype(np.uint64) >> np.uint64(w)
        for i, k in enumerate(own):
            at = np.flatnonzero(high[i])
            exceptions = np.empty(len(at), _EXCEPTION)
            exceptions["at"], exceptions["high"] = at, high[i][at]
            out[k] = np.array([(least[k], w, len(at))], _HEAD).tobytes() + body[i].tobytes() + exceptions.tobytes()
    return np.concatenate([[0], np.cumsum([len(x) for x in out])])[:n], b"".join(out)


def unpack(block_at: np.ndarray, blocks: bytes, n: int) -> np.ndarray:
    """The first ``n`` ids of the blocks."""
    data = np.frombuffer(blocks, np.uint8)
    heads = data[block_at[:, None] + np.arange(_HEAD.itemsize)].copy().view(_HEAD)[:, 0] if len(block_at) else np.zeros(0, _HEAD)
    out = np.empty((len(block_at), BLOCK), np.uint32)
    for w in np.unique(heads["width"]).tolist():
        own = np.flatnonzero(heads["width"] == w)
        size = BLOCK * w // 8
        body = data[(block_at[own] + _HEAD.itemsize)[:, None] + np.arange(size)]
        bits = np.unpackbits(body, axis=1).reshape(len(own), BLOCK, w)
        # Two bytes or four at a time hold all bits of an id.
        wide = np.zeros((len(own), BLOCK, 32 if w > 16 else 16), np.uint8)
        wide[:, :, :w] = bits
        rest = np.packbits(wide, axis=2, bitorder="little").view("<u4" if w > 16 else "<u2")[:, :, 0].astype(np.uint32)
        for i, k in enumerate(own):
            if heads["exceptions"][k]:
                more = np.frombuffer(blocks, _EXCEPTION, heads["exceptions"][k], int(block_at[k]) + _HEAD.itemsize + size)
                rest[i, more["at"]] |= (more["high"].astype(np.uint64) << np.uint64(w)).astype(np.uint32)
        out[own] = rest + heads["least"][own][:, None]
    return out.reshape(-1)[:n]


def _units(words) -> tuple[np.ndarray, np.ndarray]:
    """Cuts at which byte-level encoding may start anew, and the first unit of each text.

    A unit is a word with the white space before it, or the white space that ends a
    text.  Where a word ends in white space beyond ASCII, the next one stays with it.
    """
    data, end = words.data, words.end
    cut = np.zeros(len(data) + 1, bool)
    cut[end] = True
    wide = end[data[end - 1] >= 0x80]
    last = [data[np.maximum(wide - k, 0)] for k in (1, 2, 3)]
    blank = (last[1] == 0xC2) & ((last[0] == 0xA0) | (last[0] == 0x85))
    blank |= (last[2] == 0xE1) & (last[1] == 0x9A) & (last[0] == 0x80)
    blank |= (last[2] == 0xE2) & (last[1] == 0x80) & ((last[0] <= 0x8A) | np.isin(last[0], (0xA8, 0xA9, 0xAF)))
    blank |= (last[2] == 0xE2) & (last[1] == 0x81) & (last[0] == 0x9F)
    blank |= (last[2] == 0xE3) & (last[1] == 0x80) & (last[0] == 0x80)
    cut[wide[blank]] = False
    cut[words.offsets[:-1]] = True
    start = np.flatnonzero(cut[:-1])
    return start, np.searchsorted(start, words.offsets)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode all texts and write their ids to ``path``, by ascending ``doc_id``.

    ``definition`` is the content of a byte-level tokenizer's JSON file.  Each
    document's ids end with ``end_id``; a null or empty text has that id alone.
    Null ids come first, repeated ones keep their rows, other columns are left aside.
    """

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, start = word_table(definition), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            doc_ids, counts, ids = (np.concatenate(x) for x in zip(*held))
            at, blocks = pack(ids)
            row = [part, start, pa.array(doc_ids, from_pandas=True).to_pylist(), counts, at, blocks]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            names = ["part", "start", "doc_ids", "n_tokens", "block_at", "blocks"]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names)

        for batch in batches:
            for words in split_words(batch.column("text")):
                begin, first = _units(words)
                ids, at = table.ids(hash_spans(words.data, begin), words.data, begin, np.append(begin, len(words.data))[1:])
                at = at[first]
                ids = np.insert(ids, at[1:], np.uint32(end_id))
                counts = np.diff(at) + 1
                at = np.concatenate([[0], np.cumsum(counts)])
                doc_ids = np.array(batch.column("doc_id").slice(words.row, len(counts)).to_pylist(), object)
                row = 0
                while row < len(counts):
                    stop = max(row + 1, int(np.searchsorted(at, at[row] + SEGMENT - sum(len(x[2]) for x in held), "right")) - 1)
                    held.append((doc_ids[row:stop], counts[row:stop], ids[at[row] : at[stop]]))
                    row = stop
                    if sum(len(x[2]) for x in held) >= SEGMENT // 2:
                        yield segment()
                        start += sum(len(x[2]) for x in held)
                        held = []
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(of_partition, _FORMAT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in a token folder.

    ``start`` is the number of ids of all documents before; ``ids`` has the document's
    own as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_FORMAT).parquet(path)
    ends = segments.select("part", (F.col("start") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("end"))
    sizes = ends.groupBy("part").agg(F.max("end").alias("size"))
    # One row per file that was written: a few thousand at most, whatever the corpus.
    before = sizes.select("part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, doc_ids, counts, block_at, blocks = (batch.column(c)[i] for c in ("start", "doc_ids", "n_tokens", "block_at", "blocks"))
                at = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
                ids = unpack(block_at.values.to_numpy(), blocks.as_py(), int(at[-1])).astype("<u4").tobytes()
                parts = pa.array([ids[4 * a : 4 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(at[:-1] + start.as_py()), parts], ["doc_id", "start", "ids"])

    placed = segments.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "doc_ids", "n_tokens", "block_at", "blocks").mapInArrow(of_batch, "doc_id long, start long, ids binary")
