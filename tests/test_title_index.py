"""Titles matched through runs of characters against a plain substring search."""

from __future__ import annotations

import pytest

from linkrank.operators import search
from linkrank.operators.search import root_set_batch


@pytest.mark.parametrize("direct", [0, 1000])
def test_every_title_that_contains_a_term_is_found(spark, monkeypatch, direct):
    monkeypatch.setattr(search, "DIRECT_TERMS", direct)
    titles = ["", "a", "ab", "abc", "xabcx", "aaaa aaaa", "𝒳abé", "é", "é", "ABC", "a b", " ", "long " * 3000 + "end", "abc"]
    terms = ["", "a", "ab", "abc", "abcx", "aaaaa", "a a", "𝒳a", "𝒳abé", "é", "́", "B", "g end", "nowhere", "zz", " ", "abc", None]
    table = spark.createDataFrame(list(enumerate(titles)), "id bigint, title string")
    got = root_set_batch(table, spark.createDataFrame([(t,) for t in terms], "term string"))
    want = sorted((t, i) for t in {t for t in terms if t is not None} for i, title in enumerate(titles) if t in title)
    assert sorted((r.term, r.id) for r in got.collect()) == want
