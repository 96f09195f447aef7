"""Keyword search and suggestions against plain Python over all titles."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest
import regex

from linkrank.operators.word_search import keyword_search, suggest_terms
from linkrank.plans import jobs


def fold(text):
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())


def split(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best_titles(requests, titles, links, k=10):
    texts = {page: [fold(w) for w in split(title)] for page, title in titles.items()}
    mean = sum(map(len, texts.values())) / len(texts)
    holders = Counter(w for text in texts.values() for w in set(text))
    rows = set()
    for request, term in requests.items():
        scores = {}
        for page, text in texts.items():
            for w in {fold(w) for w in split(term)} & set(text):
                n, f = holders[w], text.count(w)
                rarity = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
                scores[page] = scores.get(page, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * len(text) / mean)
        order = sorted(scores, key=lambda p: (-round(scores[p], 6), -links[p], p))[:k]
        rows |= {(request, term, i, p, titles[p], links[p]) for i, p in enumerate(order, 1)}
    return rows


def closest_words(terms, titles, k=5):
    pages = Counter(w for title in titles for w in set(split(title)))
    forms = {w: fold(w) for w in pages}
    rows = set()
    for term in terms:
        if term is None or any(term in title for title in titles):
            continue
        sought = fold(term)
        near = [(edits(sought, form), -pages[w], w) for w, form in forms.items() if abs(len(form) - len(sought)) <= 2]
        near = sorted((n for n in near if n[0] <= 2), key=lambda n: (n[0], n[1], n[2].encode()))[:k]
        rows |= {(term, i, w, d, -p) for i, (d, p, w) in enumerate(near, 1)}
    return rows


@pytest.mark.parametrize("folder", ["tiny_tables", "odd_tables"])
def test_both_searches_over_whole_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    titles = {r.id: r.title for r in jobs.read_titles(spark, tables).collect()}
    asked = {r.request_id: r.term for r in jobs.requests_table(spark, tables).collect()}
    if folder == "tiny_tables":
        links = Counter(r.dst for r in jobs.to_edges(spark, tables).collect())
        got = jobs.keyword_search(spark, tables).drop("score").collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == best_titles(asked, titles, links)
    got = jobs.suggest_terms(spark, tables).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == closest_words(set(asked.values()), list(titles.values()))


def test_case_accents_and_odd_terms(spark):
    titles = {1: "Café CAFÉ", 2: "café noir", 3: "", 4: "Straße", 5: "x", 6: "noir " * 2000}
    asked = {1: "CAFÉ", 2: "noir café noir", 3: "café noir", 4: None, 5: " -- ", 6: "STRASSE", 7: "unknown"}
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 6)], "src bigint, dst bigint")
    table = spark.createDataFrame(list(titles.items()), "id bigint, title string")
    requests = spark.createDataFrame(list(asked.items()), "request_id bigint, term string")
    got = {tuple(r) for r in keyword_search(requests, table, edges).drop("score").collect()}
    assert got == best_titles(asked, titles, Counter([2, 2, 6]))
    assert keyword_search(requests, table.limit(0), edges).count() == 0
    assert keyword_search(requests.limit(0), table, edges).count() == 0


def test_short_and_long_suggestions(spark):
    titles = ["ab", "a", "abc abd", "Abcdefgh", "x" * 3000, "élan", "bcdefgh"]
    terms = ["q", "qr", "abX", "abcdefgh", "x" * 3001 + "y", "elan", "bdcefgh", "nothing like it"]
    table = spark.createDataFrame(list(enumerate(titles)), "id bigint, title string")
    got = suggest_terms(spark.createDataFrame([(t,) for t in terms], "term string"), table)
    assert {tuple(r) for r in got.collect()} == closest_words(terms, titles)
