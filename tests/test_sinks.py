"""Result folders: text formats, sort order across part files, and refusal to overwrite."""

from __future__ import annotations

import os

import pytest
from conftest import graph_from_lines

from linkrank.functions.text import score_text
from linkrank.plans.topic_search import HITS, topic_search

LINKS = ["1: 2 3 4", "2: 1 3 4", "3: 2", "4:", "5: 5", "6: 7", "7: 6"]
TITLES = ["a", "b", "c", "d", "ab", "e", "f, with comme"]


def read_folder(path):
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as handle:
                lines.extend(handle.read().splitlines())
    return lines


def test_writes_four_folders(spark, tmp_path):
    out = str(tmp_path / "out")
    assert topic_search(graph_from_lines(spark, LINKS, TITLES), "a").write(out) is True
    assert sorted(read_folder(f"{out}/RootSet")) == ["(1,a)", "(5,ab)"]
    assert sorted(read_folder(f"{out}/BaseSet")) == ["1", "2", "3", "4", "5"]
    authority = read_folder(f"{out}/AuthorityScores")
    assert authority[:2] in (["(a,0.375)", "(b,0.375)"], ["(b,0.375)", "(a,0.375)"])
    assert authority[-1] == "(d,0.0)"
    assert sorted(authority) == sorted(read_folder(f"{out}/HubScores"))
    assert os.path.isdir(f"{out}/Quarantine")


def test_title_with_comma_is_written_verbatim(spark, tmp_path):
    out = str(tmp_path / "out")
    topic_search(graph_from_lines(spark, LINKS, TITLES), "e").write(out)
    assert sorted(read_folder(f"{out}/RootSet")) == ["(6,e)", "(7,f, with comme)"]


def test_refuses_existing_folders_before_writing(spark, tmp_path):
    out = tmp_path / "out"
    (out / "HubScores").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        topic_search(graph_from_lines(spark, LINKS, TITLES), "a").write(str(out))
    assert not (out / "RootSet").exists()


def test_hits_folders_are_sorted_by_each_score(spark, tmp_path):
    out = str(tmp_path / "out")
    topic_search(graph_from_lines(spark, LINKS, TITLES), "a", HITS).write(out)
    for folder in ("AuthorityScores", "HubScores"):
        values = [float(line.rsplit(",", 1)[1][:-1]) for line in read_folder(f"{out}/{folder}")]
        assert values == sorted(values, reverse=True)


def test_score_text_follows_java_doubles(spark):
    rows = spark.createDataFrame([(0.375,), (1.0,), (1.0e-4,), (9 / 399,), (None,)], "x double")
    got = [r.t for r in rows.select(score_text(rows.x).alias("t")).collect()]
    assert got == ["0.375", "1.0", "1.0E-4", repr(9 / 399), "NaN"]
