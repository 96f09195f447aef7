"""Encoding against the tokenizer itself, and token files against what was written."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from linkrank.llm import bpe, token_files


def _definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of odd characters, white space and marks of the tokenizers."""
    rng = random.Random(2)
    bits = ["a", "The", " ", "  ", "\n", "\t", " ", " ", "　", "\x1c", "\x85", "é", "é", "́", "Σ", "ς", "İ", "ß", "’", "'s", "'LL", "12", "x9", "🙂", "漢字", "<|endoftext|>", "<|startoftext|>", "...", "”", "\r\n", "word", "\x0b", "​"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "\n\n", "word " * 30000, "z" * 5000]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(7 * i, texts[i]) for i in order]


def test_encode_and_decode_as_the_tokenizer(spark, rows):
    from tokenizers import Tokenizer

    definition = _definition("word_bpe_49k.json")
    own = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int")
    got = {r.doc_id: (r.ids, r.text) for r in bpe.decode(bpe.encode(docs, definition), definition).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, own.decode(ids, skip_special_tokens=False)), repr(text)[:200]


@pytest.mark.parametrize("segment", [1 << 18, 100])
def test_token_files_read_back(spark, rows, tmp_path, monkeypatch, segment):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT", segment)
    definition = _definition("byte_bpe_50k.json")
    own = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    token_files.write_tokens(docs, str(tmp_path / "tokens"), definition, 2)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    start = 0
    for i, text in sorted(rows):
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, ids), repr(text)[:200]
        start += len(ids)
    assert len(got) == len(rows)


def test_pack_keeps_every_id():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 5000):
        for top in (1, 2, 300, 70000, 1 << 32):
            ids = np.where(rng.random(n) < 0.05, rng.integers(0, top, n), rng.integers(0, max(1, top // 50), n)).astype(np.uint32)
            assert np.array_equal(token_files.unpack(*token_files.pack(ids), n), ids)


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(empty, str(tmp_path / "none"), _definition("byte_bpe_50k.json"), 2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []
    definition = _definition("word_bpe_49k.json")
    assert bpe.decode(bpe.encode(empty, definition), definition).collect() == []
