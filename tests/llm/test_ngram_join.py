"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkrank.llm import ngram_join


def _grams(text, size):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def _brute(rows, size, percent):
    sets = [(i, _grams(t, size)) for i, t in rows]
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    label = _components([i for i, _ in rows], links)
    return {i: (len(s), label[i]) for i, s in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: originals, copies with a few words changed, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two three", "one two\tthree ", "a a a a a a a", "a a a a a a"]
    rng.shuffle(texts)
    return [(10 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("limit", [6_000_000, 300])
def test_same_components_as_all_pairs(spark, rows, monkeypatch, limit):
    monkeypatch.setattr(ngram_join, "GROUP_GRAMS", limit)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, 4, 85).collect()}
    assert got == _brute(rows, 4, 85)


def test_trie_links_on_random_sets():
    rng = np.random.default_rng(3)
    for _ in range(30):
        base = rng.integers(0, 60, 40)
        sets = [np.unique(np.where(rng.random(40) < 0.06, rng.integers(0, 500, 40), base)).astype(np.uint64) for _ in range(25)]
        pairs = [(a, b) for a in range(25) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
        label = _components(range(25), pairs)
        assert [label[i] for i in range(25)] == list(ngram_join.trie_links(sets, 85))


def test_pages_of_one_template_stay_apart(spark):
    # Made-up pages: 60 % of the words are a template's; three pages have near copies.
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    template = words(120)
    pages = [template + words(80) for _ in range(600)]
    pages += [page[:-1] + words(1) for page in pages[:3]]
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    classes = ngram_join.set_profiles(docs, 5).withColumnRenamed("doc_id", "rep")
    groups = {r.id: r.component_id for r in ngram_join.similar_groups(classes, 80).collect()}
    assert groups == {i: i % 600 for i in (0, 1, 2, 600, 601, 602)}


def test_sketches_join_through_others():
    rows = np.zeros((6, 10), np.uint8)
    rows[1], rows[2, :4], rows[4, :8], rows[5] = 9, 5, 5, 9
    assert ngram_join.alike(rows, 6).tolist() == [0, 1, 0, 0, 0, 1]
    assert ngram_join.alike(rows[:1], 6).tolist() == [0]


def test_odd_documents(spark):
    # A very long text and its near copy, rows with equal ids, and one without an id.
    rng = random.Random(6)
    long = [rng.choice("abcdefgh") + str(rng.randrange(10_000)) for _ in range(300_000)]
    rows = [(5, " ".join(long)), (4, " ".join(long[1:])), (9, "a b c d e f"), (9, "g h i j k l"), (None, "A b c d e f"), (None, None)]
    found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(4, 4), (5, 4), (9, 9), (9, 9), (None, 9), (None, None)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.ngram_components(empty).collect() == []
