"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import pytest

from linkrank.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, silent=()) -> tuple[list, list]:
    talks: dict = {c: [] for c in silent}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(v)) for c, v in talks.items()}
    members: dict = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    below: dict = {n: [] for n in members}
    for node in members:
        if node:
            below[node[:-1]].append(node)
    totals: dict = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[k][0] for k in below[node]) or 1, own + sum(totals[k][1] for k in below[node]))
    nodes = [(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), *totals[n]) for n, m in members.items()]
    return sorted(nodes, key=str), sorted((len(t), min(members[t]), c) for c, t in talks.items())


def check(spark, rows, silent=None):
    turns = spark.createDataFrame(rows, SCHEMA)
    every = None if silent is None else turns.select("conv_id").union(spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    trie = build_trie(turns, every)
    nodes, ends = expected(rows, silent or ())
    assert sorted(map(tuple, trie.nodes.drop("node").collect()), key=str) == nodes
    names = trie.nodes.select("node", trie.nodes.conv_id.alias("name"), "depth")
    assert sorted(map(tuple, trie.ends.join(names, "node").select("depth", "name", "conv_id").collect())) == ends


def talk(conv, *texts, start=0):
    return [(conv, start + i, "user" if i % 2 == 0 else "assistant", t, "x") for i, t in enumerate(texts)]


def test_branches_and_totals(spark):
    # Made-up turns.
    check(spark, talk(3, "a", "bé", "c") + talk(1, "a", "bé", "d", "e") + talk(2, "a", "bé") + talk(9, "z") + talk(4, "a", "bé", "c"), silent=[7, 8])


def test_one_very_long_conversation(spark):
    check(spark, talk(1, *("t" * (i % 5) for i in range(300))) + talk(2, *("t" * (i % 5) for i in range(129))) + talk(3, *("t" * (i % 5) for i in range(128)), "other"))


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (1, 2, "", "a", "x"), (2, 0, "", "", "x"), (None, 0, "user", "lost", "x")]
    check(spark, rows + [(3, 5, "user", "long " * 50_000, "x"), (4, 6, "user", "long " * 50_000, "x"), (5, 1, "b", "tie", "x"), (5, 1, "a", "tie", "x")])


@pytest.mark.parametrize("silent", [[], [5, 6]])
def test_without_turns(spark, silent):
    check(spark, [], silent)
