"""Link-line parsing: accepted shapes, rejected shapes and their reasons."""

from __future__ import annotations

import pytest
from conftest import line_rows

from linkrank.sources.links import parse_link_lines

ACCEPTED = [
    ("1: 2 3 4", 1, [2, 3, 4]),
    ("4:", 4, []),
    ("4", 4, []),
    ("4: ", 4, []),
    ("1:2  3", 1, [2, 3]),
    ("1: 2 2", 1, [2, 2]),
    ("1: 2:3", 1, [2]),
    ("1::2", 1, []),
    ("-1: +2", -1, [2]),
    (" 5: 1", 5, [1]),
    ("1: 3000000000", 1, [3000000000]),
    ("  7 :   8   9  ", 7, [8, 9]),
    ("9223372036854775807: -9223372036854775808", 9223372036854775807, [-9223372036854775808]),
    ("0: 0", 0, [0]),
]

REJECTED = [
    ("1: x", "bad_target"),
    ("1: 2.5", "bad_target"),
    ("1: 2\t3", "bad_target"),
    ("1: 2,3", "bad_target"),
    ("1: 99999999999999999999", "bad_target"),
    ("1: 9223372036854775808", "bad_target"),
    ("1: +", "bad_target"),
    ("1: 5-3", "bad_target"),
    ("1: -", "bad_target"),
    (":", "empty_source"),
    ("  : 4", "empty_source"),
    ("5;3", "bad_source"),
    ("x: 1", "bad_source"),
    ("1.0: 2", "bad_source"),
    ("\t1: 2", "bad_source"),
    ("-", "bad_source"),
    ("99999999999999999999: 1", "bad_source"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [text for text, *_ in ACCEPTED] + [text for text, _ in REJECTED] + ["", "   "]
    return parse_link_lines(line_rows(spark, lines))


def test_accepted_shapes(parsed):
    got = {r.line_no: (r.src, list(r.dsts)) for r in parsed.adjacency.collect()}
    want = {i + 1: (src, dsts) for i, (_, src, dsts) in enumerate(ACCEPTED)}
    assert got == want


def test_rejected_shapes_have_reasons(parsed):
    got = {r.line: r.reason for r in parsed.quarantine.collect()}
    assert got == dict(REJECTED)


def test_blank_lines_are_neither(parsed):
    assert parsed.blank.count() == 2


def test_kinds_partition_the_input(parsed):
    total = parsed.classified.count()
    assert parsed.adjacency.count() + parsed.quarantine.count() + parsed.blank.count() == total


def test_link_ends_mark_dangling_lines(parsed):
    ends = parsed.link_ends.collect()
    assert sum(1 for r in ends if r.dst is None) == sum(1 for _, _, d in ACCEPTED if not d)
    assert sum(1 for r in ends if r.dst is not None) == sum(len(d) for _, _, d in ACCEPTED)


def test_long_line(spark):
    # made-up portal line with many targets, including repeats
    targets = [str(i % 997) for i in range(20000)]
    parsed = parse_link_lines(line_rows(spark, ["5: " + " ".join(targets)]))
    (row,) = parsed.adjacency.collect()
    assert row.src == 5 and len(row.dsts) == 20000 and row.dsts[:3] == [0, 1, 2]


def test_line_ends_inside_a_line_are_no_digits_and_no_blanks(spark):
    # Made-up lines that hold a stray line end.
    from linkrank.functions.parsing import is_blank
    from linkrank.sources.links import parse_link_lines

    lines = ["12\r", "5\r: 3", "7: 3\r", "\r", " ", " ", "8: 9"]
    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file string, line_no bigint, line string")
    assert [r.src for r in parse_link_lines(rows).adjacency.collect()] == [8]
    assert [r.line for r in rows.where(is_blank(rows.line)).collect()] == [" "]


def test_links_alone_need_no_titles(spark, tmp_path):
    from linkrank.plans import jobs

    rows = spark.createDataFrame([("f", 1, "1: 2 3")], "file string, line_no bigint, line string")
    rows.write.parquet(str(tmp_path / "link_lines.parquet"))
    assert jobs.to_edges(spark, str(tmp_path)).count() == 2


def test_a_line_is_split_and_read_once(spark, capsys):
    lines = line_rows(spark, ["1: 2 3"])
    parse_link_lines(lines).link_ends.explain()
    plan = capsys.readouterr().out
    # Once for the source and once for the targets.
    assert plan.count("array<bigint>)") == 1 and plan.count(", :, ") == 2
