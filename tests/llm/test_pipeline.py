"""The stages from raw documents to token ids, over made-up documents with copies, junk and odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, source string, score string, stats int"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents 0 to 119: plain ones, every third junk; then two near copies, a shared passage and odd rows."""
    rng = random.Random(8)
    good = lambda n: _words(rng, n)
    junk = lambda: " ".join(w.upper() + "!!! $$$" for w in _words(rng, 30).split()) + " BUY IT NOW" * 20
    texts = {i: junk() if i % 3 == 2 else good(rng.randint(100, 320)) for i in range(120)}
    passage = good(80)
    texts[120] = texts[0] + " more"
    texts[121] = texts[0]
    texts[122] = f"{good(100)} {passage} {good(100)}"
    texts[123] = f"{good(100)} {passage} {good(100)}"
    rows = [(i, t, "ab"[i % 2], "s", 1) for i, t in texts.items()]
    rows += [(None, good(150), None, None, None), (124, None, "a", None, None), (1, texts[1], "b", "s", 1)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 2)) for i in range(90)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_each_stage_takes_effect(spark, tables):
    folder, texts, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = set(docs.columns)

    good = corpus_pipeline.keep_good(spark, docs, folder).cache()
    ids = {r.doc_id for r in good.collect()}
    assert set(good.columns) == whole and {r.score for r in good.collect()} <= {"s", None}
    assert {i for i in range(120) if i % 3 != 2} <= ids and not ids & {i for i in range(120) if i % 3 == 2}

    distinct = corpus_pipeline.keep_distinct(spark, good, folder).cache()
    left = [r.doc_id for r in distinct.collect()]
    assert set(distinct.columns) == whole and set(left) == ids - {120, 121} and None in left
    assert len(left) == len(set(left))

    cut = corpus_pipeline.cut_passages(spark, distinct, folder).cache()
    after = {r.doc_id: r.text for r in cut.collect()}
    assert set(cut.columns) == whole and cut.count() == distinct.count()
    assert after[122] == texts[122] and after[0] == texts[0]
    assert len(after[123].split()) < 225 and after[123].split()[:95] == texts[123].split()[:95]

    mixed = corpus_pipeline.mix_sources(spark, cut, folder)
    assert set(mixed.columns) == whole and {r.doc_id for r in mixed.collect()} <= set(after)


def test_one_row_of_each_group_stays(spark):
    rows = [(7, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "A b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (5, None)]
    left = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=str) == [(3, "a b c d e f"), (5, None), (None, "g h i j k l")]


def test_tokens_keep_the_order_of_training(spark, tmp_path):
    # Later files are larger, and large files are read first.
    rows = [(i * 7 % 50, "word " * (1 + i * i * 5), i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    docs.repartitionByRange(5, "n").sortWithinPartitions("n").write.parquet(f"{tmp_path}/mixed")
    tokens = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    assert [(r.position, r.doc_id) for r in tokens] == [(n, i) for i, _, n in rows]


def test_no_documents(spark, tables):
    folder, _, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
