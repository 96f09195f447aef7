"""The filter of web addresses against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from linkrank.llm import url_filter
from linkrank.llm.url_filter import EDGE, ORDER, Rule

RULES = [Rule(True, "org"), Rule(False, "a.org", "/x/"), Rule(True, "a.org", "/x/y")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, Host string")
    return url_filter.judge_urls(pages, rules)


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("https://WWW.A.org/x/?q#f", "www.a.org", "/x/", "a.org/x/"),
        ("http://a.org/x/yes", "a.org", "/x/yes", "a.org/x/y"),
        ("http://ba.org/x/", "ba.org", "/x/", "org/"),
        ("http://a.org", "a.org", "", None),
        ("http://a.org?x://b.org/", "a.org", "", None),
        ("ftp://É.ORG/É#/x", "É.org", "/É", "org/"),
        ("a.org/x/", "", "", None),
        ("://", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_parts_and_rules(spark, url, host, path, rule):
    page = spark.createDataFrame([(url,)], "url string").select(*url_filter.host_and_path(url_filter.F.col("url")))
    found = page.toDF("host", "path").select("host", "path", url_filter.matching_rule(RULES, url_filter.F.col("host"), url_filter.F.col("path")).rule)
    assert tuple(found.first()) == (host, path, rule)


def chance(counts: Counter, gram: str, characters: int) -> float:
    """The mixed chance of the last character after the others."""
    if not gram:
        return 1 / characters
    follow = [n for g, n in counts.items() if len(g) == len(gram) and g[:-1] == gram[:-1]]
    return (counts[gram] + (len(follow) + 1) * chance(counts, gram[1:], characters)) / (sum(follow) + len(follow) + 1)


def grams(text: str) -> list[str]:
    padded = EDGE * ORDER + text + EDGE
    return [padded[i : i + ORDER + 1] for i in range(len(text) + 1)]


def test_scores_follow_the_models(spark):
    texts = [("good.org/news", True), ("good.org/new", True), ("bad.com/win", False), ("ünïcode.net/🙂", None), ("", None)]
    frame = spark.createDataFrame([(i, t, a) for i, (t, a) in enumerate(texts)], "text_id long, text string, allow boolean")
    scores = dict(map(tuple, url_filter.score_texts(frame, url_filter.learn_models(frame)).collect()))
    counts = {a: Counter(g[i:] for t, own in texts if own is a for g in grams(t) for i in range(ORDER + 1)) for a in (True, False)}
    characters = len({c for t, _ in texts for c in t + EDGE})
    for i, (text, _) in enumerate(texts):
        gains = [math.log(chance(counts[True], g, characters) / chance(counts[False], g, characters)) for g in grams(text)]
        assert scores[i] == pytest.approx(sum(gains) / len(gains), abs=1e-6)


def test_unknown_hosts_are_judged_by_what_they_look_like(spark):
    # Made-up addresses; those of one kind share their words, not their hosts.
    urls = [f"https://{kind}{i}.{end}/{word}/{i}" for i in range(60) for kind, end, word in (("paper", "org", "research"), ("lucky", "com", "jackpot"))]
    asked = ["https://new.net/research/7", "https://new.net/jackpot/7"] * 3
    rows = judged(spark, [*urls, *asked, None, "https://new.net/" + "long/" * 20_000], [Rule(True, "org"), Rule(False, "com")]).orderBy("page_id").collect()
    assert len(rows) == 128 and rows[0].Host == "kept" and rows[0].host_ == "paper0.org"
    assert [r.verdict for r in rows[:120]] == ["allow", "block"] * 60
    assert [r.verdict for r in rows[120:126]] == ["allow", "block"] * 3
    assert {r.verdict for r in rows[126:]} <= {"allow", "block"}


def test_without_examples_or_rows(spark):
    assert judged(spark, []).count() == 0
    assert [r.verdict for r in judged(spark, ["https://new.net/"], []).collect()] == ["allow"]
