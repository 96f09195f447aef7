"""Byte-pair encoding and decoding of documents with a word-based tokenizer file.

``encode`` splits texts into words, encodes each distinct word once and joins the
ids back by position; ``decode`` joins every id to its piece of text.  It is meant for
tokenizers that drop white space and mark the end of words, such as those whose
model has an ``end_of_word_suffix``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from linkrank.llm.word_table import tokenizer, word_table
from linkrank.llm.words import split_words


def encode(docs: DataFrame, definition: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, ids)`` and the ``carry`` columns of every document, without special tokens added.

    ``definition`` is the content of a tokenizer's JSON file.  Null, empty and blank
    texts have no ids.  Rows keep their number and order, and repeated ids are fine; other
    columns are left aside.
    """
    kind = json.loads(definition)
    if not kind["model"].get("end_of_word_suffix") or kind.get("post_processor"):
        raise ValueError("encode needs a tokenizer whose words end in a suffix and that adds nothing to a text")

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        for batch in batches:
            for words in split_words(batch.column("text")):
                ids, at = table.ids(words.hashes(), words.data, words.start, words.end)
                lists = pa.ListArray.from_arrays(pa.array(at[words.first].astype(np.int32)), pa.array(ids.view(np.int32)))
                own = [batch.column(c).slice(words.row, len(lists)) for c in ("doc_id", *carry)]
                yield pa.RecordBatch.from_arrays([own[0], lists, *own[1:]], ["doc_id", "ids", *carry])

    schema = StructType().add("doc_id", LongType()).add("ids", ArrayType(IntegerType()))
    for name in carry:
        schema = schema.add(docs.schema[name])
    return docs.select("doc_id", "text", *carry).mapInArrow(of_batch, schema)


@cache
def _pieces(definition: str) -> pa.Array:
    """The text of every id and a space; null where an id is not in use."""
    own = tokenizer(definition)
    top = max(own.get_vocab(with_added_tokens=True).values())
    texts = [own.id_to_token(i) for i in range(top + 1)]
    return pa.array([None if x is None else x + " " for x in texts], pa.large_string())


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids, text)``: the pieces of the ids with a space between them, special tokens included.

    This is what the tokenizer itself decodes when its file names no decoder.  No ids
    (or null) give an empty text; ids out of the vocabulary are left out.
    """
    if json.loads(definition).get("decoder"):
        raise ValueError("decode needs a tokenizer without a decoder of its own")

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(definition)
        for batch in batches:
            for row in range(0, len(batch), 500):
                own = batch.slice(row, 500)
                lists = own.column("ids")
                counts = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                ids = lists.flatten()
                valid = pc.and_(pc.less(ids, len(pieces)), pc.greater_equal(ids, 0))
                found = pieces.take(pc.if_else(valid, ids, None)).fill_null("")
                _, offsets, data = found.buffers()
                at = np.frombuffer(offsets, np.int64)[counts].tolist() if len(found) else [0] * len(counts)
                data = data.to_pybytes() if data is not None else b""
                texts = pa.array([data[a : max(a, b - 1)] for a, b in zip(at[:-1], at[1:])], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), lists, texts], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(of_batch, "doc_id long, ids array<int>, text string")
