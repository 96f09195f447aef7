"""The link graph under a stream of updates equals the one that all updates at once give."""

from __future__ import annotations

import os

from conftest import line_rows

from linkrank.plans import jobs
from linkrank.sources.links import parse_link_lines, updated_lines
from linkrank.streaming.link_updates import current_links, malformed_updates, start_link_updates

SCHEMA = "file string, line_no long, version long, line string"


def read(df):
    return sorted((r.file, r.line_no, r.src, tuple(r.dsts)) for r in df.collect())


def land(spark, rows, folder, name):
    """Let one more file of updates arrive."""
    made = os.path.join(folder, f"made-{name}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(made)
    (part,) = [f for f in os.listdir(made) if f.endswith(".parquet")]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.rename(os.path.join(made, part), os.path.join(folder, "landing", f"{name}.parquet"))


def test_late_repeated_and_removed_lines(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")
    lines = line_rows(spark, [f"{i}: {i + 1}" for i in range(1, 41)])
    apply = lambda: start_link_updates(spark, lines, f"{folder}/landing", out).awaitTermination()
    land(spark, [("f1", 1, 3, "1: 7 7"), ("f1", 2, 2, None), ("f1", 3, 2, "3: x"), ("new", 1, 2, "9:")], folder, "a")
    apply()
    want = {("f1", i, i, (i + 1,)) for i in range(4, 41)} | {("f1", 1, 1, (7, 7)), ("new", 1, 9, ())}
    assert read(current_links(spark, out)) == sorted(want)
    apply()  # nothing new
    assert read(current_links(spark, out)) == sorted(want)
    # Older versions after newer ones, a copy, and a line that comes back.
    land(spark, [("f1", 1, 2, "1: 99"), ("f1", 2, 1, "2: 99"), ("f1", 3, 2, "3: x"), ("f1", 4, 2, "also bad"), ("f1", 4, 3, " ")], folder, "b")
    apply()
    want -= {("f1", 4, 4, (5,))}
    assert read(current_links(spark, out)) == sorted(want)
    # Enough lines for a merge into the base, then late ones once more.
    land(spark, [("f1", i, 2, f"{i}: 0") for i in range(10, 30)], folder, "c")
    apply()
    assert "batch=2" in " ".join(os.listdir(f"{out}/base"))
    land(spark, [("f1", 2, 3, "2: 5"), ("f1", 1, 1, "1: 99"), ("f1", 11, 1, None)], folder, "d")
    apply()
    want = {x for x in want if not 10 <= x[1] < 30} | {("f1", i, i, (0,)) for i in range(10, 30)} | {("f1", 2, 2, (5,))}
    assert read(current_links(spark, out)) == sorted(want)
    bad = {(r.file, r.line_no, r.version, r.line) for r in malformed_updates(spark, out).collect()}
    assert bad == {("f1", 3, 2, "3: x"), ("f1", 4, 2, "also bad")} and malformed_updates(spark, out).count() == 2


def test_any_order_and_batch_size(spark, tiny_tables, tmp_path):
    lines, updates = (spark.read.parquet(f"{tiny_tables}/{t}.parquet") for t in ("link_lines", "link_updates"))
    want = read(parse_link_lines(updated_lines(lines, updates)).adjacency)
    assert read(jobs.link_update_stream(spark, tiny_tables)) == want
    rows = [tuple(r) for r in updates.select("file", "line_no", "version", "line").orderBy("version", ascending=False).collect()]
    for i in range(3):
        land(spark, rows[i::3], str(tmp_path), f"u{i}")
    start_link_updates(spark, lines, f"{tmp_path}/landing", f"{tmp_path}/out", max_files_per_trigger=1).awaitTermination()
    assert read(current_links(spark, f"{tmp_path}/out")) == want


def test_without_updates(spark, tiny_tables, tmp_path):
    lines = spark.read.parquet(f"{tiny_tables}/link_lines.parquet")
    land(spark, [], str(tmp_path), "none")
    start_link_updates(spark, lines, f"{tmp_path}/landing", f"{tmp_path}/out").awaitTermination()
    assert read(current_links(spark, f"{tmp_path}/out")) == read(jobs.read_adjacency(spark, tiny_tables))
