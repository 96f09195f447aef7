"""Text counts against a plain model, and what classifiers learned on some labels say of other texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkrank.llm import decision_list, quality_ranking, text_stats

DOCS = "doc_id long, text string, score string, stats int"


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def _text(rng, good):
    """A made-up text: plain sentences, or shouting with symbols and repeated phrases."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 120))]
    if not good:
        words = [w.upper() + rng.choice(["!!!", " $$$", " #", ""]) for w in words[:40]] + ["BUY", "IT", "NOW"] * rng.randint(5, 20)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents 0 to 399 of alternating quality, with labels for all."""
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, _text(rng, i % 2 == 1), "x", 1) for i in range(400)], DOCS)
    return docs, spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")


def test_counts_match_a_plain_model(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a b", "a b c", "a a a a a", "a b c a b c", "x y z q x y z", "é ü 漢字 #*$%&|<> \U0001f600"]
    texts += ["l\nl\n\n \nl\r\nm", "\x1c a\x0bb\x0cc\r", "w " * 50_000, "long" * 50_000]
    texts += ["".join(rng.choices("ab  \n#", k=rng.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).drop("stats")
    got = {r.doc_id: tuple(r.stats[c] for c in text_stats.BASE) for r in text_stats.with_text_stats(docs).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}


def test_ranking_of_texts_held_out(spark, labelled):
    docs, labels = labelled
    ranking = quality_ranking.learn_ranking(docs, labels.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in quality_ranking.score_documents(docs, ranking).collect()}
    right = sum((scores[i] >= quality_ranking.ACCEPTED) == (i % 2 == 1) for i in range(200, 400))
    assert right >= 195
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a b"), (4, "! " * 100_000)], "doc_id long, text string")
    found = quality_ranking.score_documents(odd, ranking).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)


def test_ranking_learns_from_every_label(spark):
    """The only bad documents are the last hundred of 20,100, in the order of their hashes."""
    ids = [r.id for r in spark.range(20_100).orderBy(F.xxhash64("id"), "id").collect()]
    bad = set(ids[-100:])
    # Made-up texts.
    docs = spark.createDataFrame([(i, "BUY NOW $$$ !!!" if i in bad else "a plain line of text") for i in ids], "doc_id long, text string")
    ranking = quality_ranking.learn_ranking(docs, spark.createDataFrame([(i, int(i not in bad)) for i in ids], "doc_id long, quality int"))
    scored = quality_ranking.score_documents(docs, ranking)
    assert {r.doc_id for r in scored.where(F.col("score") < quality_ranking.ACCEPTED).collect()} == bad


def test_rules_on_texts_held_out(spark, labelled):
    docs, labels = labelled
    rules = decision_list.learn_rules(docs, labels.where("doc_id < 200"))
    assert rules and all(decision_list.describe(r) for r in rules)
    found = text_stats.with_text_stats(docs.select("doc_id", "text")).select("doc_id", decision_list.first_match(rules, text_stats.shares()).alias("rule"))
    right = sum((r.rule is None) == (r.doc_id % 2 == 1) for r in found.where("doc_id >= 200").collect())
    assert right >= 190


@pytest.mark.parametrize("which", ["false", "quality = 1", "quality = 0"])
def test_without_both_kinds_of_labels(spark, labelled, which):
    docs, labels = labelled
    few = labels.where(which)
    ranking = quality_ranking.learn_ranking(docs, few)
    scores = quality_ranking.score_documents(docs.limit(5), ranking).collect()
    assert all(r.score >= quality_ranking.ACCEPTED for r in scores)
    assert decision_list.learn_rules(docs, few) == []


def test_no_documents(spark, labelled):
    docs, labels = labelled
    none = docs.limit(0)
    assert decision_list.learn_rules(none, labels) == []
    assert quality_ranking.score_documents(none, quality_ranking.learn_ranking(none, labels)).collect() == []
