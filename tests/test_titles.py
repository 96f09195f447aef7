"""Title numbering across files, for line tables and for text files."""

from __future__ import annotations

from linkrank.sources.lines import read_text_lines
from linkrank.sources.titles import number_titles, read_titles


def test_numbering_orders_files_then_lines(spark):
    rows = [("b.txt", 1, "b1"), ("a.txt", 2, "a2"), ("a.txt", 1, "a1"), ("c.txt", 1, ""), ("b.txt", 2, "b2")]
    table = number_titles(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    assert sorted((r.id, r.title) for r in table.titles.collect()) == [
        (1, "a1"), (2, "a2"), (3, "b1"), (4, "b2"), (5, ""),
    ]
    assert sorted(tuple(r) for r in table.ranges().collect()) == [
        ("a.txt", 2, 1, 2), ("b.txt", 2, 3, 4), ("c.txt", 1, 5, 5),
    ]


def test_numbering_with_gaps_in_line_numbers(spark):
    rows = [("a", 10, "x"), ("a", 3, "y"), ("a", 70000, "z"), ("b", 5, "w"), ("a", 65536, "v")]
    table = number_titles(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    assert sorted((r.id, r.title) for r in table.titles.collect()) == [
        (1, "y"), (2, "x"), (3, "v"), (4, "z"), (5, "w"),
    ]


def test_text_files_split_into_many_partitions(spark, tmp_path):
    folder = tmp_path / "titles"
    folder.mkdir()
    sizes = {"t0.txt": 37, "t1.txt": 5000, "t2.txt": 1, "t3.txt": 900}
    expected = []
    for name in sorted(sizes):
        lines = [f"{name} title {i}" + (" pad" * (i % 7)) for i in range(sizes[name])]
        (folder / name).write_text("\n".join(lines))
        expected.extend(lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, str(folder))
        titles = number_titles(lines).titles.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.id, r.title) for r in titles) == [(i + 1, t) for i, t in enumerate(expected)]


def test_text_files_are_numbered_by_their_real_names(spark, tmp_path):
    # "a b" sorts before "a!b", but "a%20b" would sort after it
    for name, text in {"a!b+.txt": "second\n", "a b.txt": "first\n"}.items():
        (tmp_path / name).write_text(text)
    titles = read_titles(spark, str(tmp_path)).titles
    assert [r.title for r in titles.orderBy("id").collect()] == ["first", "second"]
