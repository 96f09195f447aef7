"""Formatted conversations read back as they were."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linkrank.llm import chat


def test_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    rng = random.Random(1)
    bits = ["[INST]", "[/INST]", "</s>", "[REPLY]", "\\", "[", "<", "]", "[ROLE]", "[/ROLE]", "\n", "é🙂", " ", "$1", "ok"]
    text = lambda: "".join(rng.choice(bits) for _ in range(rng.randint(0, 8)))
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool", "[ROLE]"]), text()) for _ in range(rng.randint(1, 6))] for i in range(200)}
    talks[-1] = [("user", None), (None, "x"), ("assistant", "")]
    rows = [(c, t, r, x, "") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments string"))
    got = out.select("conv_id", chat.read_turns(chat.formatted_text()).alias("turns"), chat.learned_text().alias("learned")).collect()
    assert len(got) == len(talks)
    for r in got:
        turns = [(a or "", b or "") for a, b in talks[r.conv_id]]
        assert [(t.role, t.text) for t in r.turns] == turns
        assert r.learned == "".join(b for a, b in turns if a == "assistant")


def test_turn_order(spark):
    orders = {1: "sua", 2: "uaua", 3: "au", 4: "uu", 5: "usa", 6: "ux", 7: "u", 8: "xa"}
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    rows = [(c, i, names[k], "t") for c, order in orders.items() for i, k in enumerate(order)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r.conv_id: r.first_error for r in out.collect()} == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: 2, 7: None, 8: 1}


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(empty).where(F.col("conv_id") > 0).collect() == []
