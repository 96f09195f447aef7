"""Repeated passages planted in random texts."""

from __future__ import annotations

import random

from linkrank.llm import passages


def test_planted_passages(spark):
    # Made-up texts: three passages stand in many documents, one of them with a changed word.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijk") for _ in range(5))
    text = lambda n: [word() for _ in range(n)]
    planted = [text(52), text(80), text(60)]
    docs, holders, begins = {}, {0: [], 1: [], 2: []}, {}
    for i in range(120):
        body = text(rng.randint(0, 150))
        if i % 3 == 0:
            k = i // 3 % 3
            passage = list(planted[k])
            if k == 2 and i % 2:
                passage[30] = word()
            at = begins[i] = rng.randint(0, len(body))
            body = body[:at] + passage + body[at:]
            holders[k].append(i)
        docs[i] = rng.choice([" ", "\n", "  "]).join(body)
    docs |= {200: None, 201: "", 202: "same " * 90, 203: "Same\n" * 70, 204: "only here " * 60}
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, cuts string")
    found = passages.repeated_passages(rows)
    got = {}
    for r in found.collect():
        got.setdefault(r.doc_id, []).append(r)
    want = {i: h[0] for h in holders.values() for i in h[1:]} | {203: 202}
    assert {i: {r.kept_doc_id for r in rs} for i, rs in got.items()} == {i: {k} for i, k in want.items()}
    clean = {r.doc_id: r.text for r in passages.without_passages(rows, found).collect()}
    assert len(clean) == len(docs)
    for i, t in docs.items():
        if i not in want:
            assert clean[i] == t
    for k, h in holders.items():
        middle = " ".join(planted[k][20:26])
        assert [i for i in h if middle in " ".join(clean[i].split())] == h[:1]
        for i in h[1:]:
            assert [(r.first_word, r.end_word) for r in got[i]] == [(begins[i], begins[i] + len(planted[k]))]
            left = docs[i].split()
            assert clean[i].split() == left[: begins[i]] + left[begins[i] + len(planted[k]) :]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    found = passages.repeated_passages(empty)
    assert found.collect() == [] and passages.without_passages(empty, found).collect() == []


def test_rows_with_equal_ids_are_cut_apart(spark):
    # Made-up texts: two different ones have the id 5, and only one of them repeats the passage of document 2.
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice("abcdefghijk") for _ in range(6)) for _ in range(n))
    passage, other, lone = text(60), text(90), text(70)
    rows = [(5, f"{text(60)} {passage}", 1), (5, other, 2), (2, passage, 3), (5, other, 4), (None, passage, 5), (None, lone, 6), (7, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    clean = {r.row: (r.doc_id, r.text) for r in passages.cut_repeats(docs).collect()}
    assert len(clean) == len(rows)
    assert clean[1][0] == 5 and clean[1][1].split() == rows[0][1].split()[:60]
    assert sorted(len(clean[i][1].split()) for i in (2, 4)) == [0, 90]
    assert all(clean[n] == (i, t) for i, t, n in rows if n in (3, 5, 6, 7))


def test_copies_meet_whatever_else_shares_a_phrase(spark):
    # Made-up texts: all share five words; each pair of documents shares 27 words more around them.
    rng = random.Random(3)
    text = lambda n: ["".join(rng.choice("abcdefghijk") for _ in range(6)) for _ in range(n)]
    phrase, docs = text(5), []
    for _ in range(150):
        passage = text(11) + phrase + text(11)
        docs += [text(rng.randint(5, 40)) + passage + text(rng.randint(5, 40)) for _ in range(2)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    found = {r.doc_id: r.kept_doc_id for r in passages.repeated_passages(rows).collect()}
    assert found == {i: i - 1 for i in range(1, 300, 2)}
