"""Similar paragraphs against a comparison of all pairs."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

from linkrank.llm import paragraphs


def made_up(rng, n):
    return ["".join(rng.choice("abcdefghijk") for _ in range(5)) for _ in range(n)]


def changed(rng, words, every):
    return [made_up(rng, 1)[0] if i % every == every // 2 else w for i, w in enumerate(words)]


def test_common_words():
    rng = random.Random(1)
    longest = lambda a, b: len(b) if not a and not b else table(a, b)[-1][-1]

    def table(a, b):
        rows = [[0] * (len(b) + 1)]
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(max(row[-1], rows[-1][j + 1], rows[-1][j] + (x == y)))
            rows.append(row)
        return rows

    for _ in range(200):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 90))] for _ in range(2))
        assert paragraphs.common_words(a, b) == longest(a, b)


def test_recall_against_all_pairs(spark):
    # Made-up documents of a paragraph from one of 60 families and two of their own; copies differ in some words.
    rng = random.Random(4)
    families = [made_up(rng, rng.randint(20, 160)) for _ in range(60)]
    docs = []
    for i in range(400):
        own = changed(rng, families[i % 60], rng.choice([16, 20, 30, 1000]))
        docs.append([made_up(rng, rng.randint(1, 60)), own, made_up(rng, 18)])
    rows = spark.createDataFrame([(i, "\n".join(" ".join(p) for p in d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = {(r.doc_id, r.first_word, r.end_word): r.kept for r in paragraphs.repeated_paragraphs(rows).collect()}
    same = lambda a, b: sum(m.size for m in SequenceMatcher(None, a, b, False).get_matching_blocks()) >= 0.93 * max(len(a), len(b))
    want = {}
    for i, d in enumerate(docs):
        if any(same(docs[j][1], d[1]) for j in range(i % 60, i, 60)):
            want[i, len(d[0]), len(d[0]) + len(d[1])] = i % 60
    assert set(found) - set(want) == set() or all(found[x] == x[0] % 60 for x in set(found) - set(want))
    assert len(set(found) & set(want)) >= 0.97 * len(want) > 200


def test_every_eighteenth_word_changed(spark):
    rng = random.Random(6)
    paragraph = made_up(rng, 120)
    texts = [" ".join(made_up(rng, 9)) + "\n" + " ".join(changed(rng, paragraph, 18)).upper() + "\n" for _ in range(20)]
    rows = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (50, None), (51, ""), (52, "word " * 100_000)], "doc_id long, text string")
    found = sorted(map(tuple, paragraphs.repeated_paragraphs(rows).collect()))
    assert found == [(i, 0, 9, 129) for i in range(1, 20)]
