"""The command-line job over plain text files."""

from __future__ import annotations

import os

from linkrank.__main__ import main


def read_folder(path):
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as handle:
                lines.extend(handle.read().splitlines())
    return lines


def test_text_files_end_to_end(spark, tmp_path):
    links = tmp_path / "links"
    titles = tmp_path / "titles"
    links.mkdir()
    titles.mkdir()
    # a seven-page graph split over two files each, with a blank line and a
    # malformed line added
    (links / "a.txt").write_text("1: 2 3 4\n2: 1 3 4\n\n3: 2\n")
    (links / "b.txt").write_text("4:\n5: 5\n6: 7\n7: 6\n1: x")
    (titles / "a.txt").write_text("a\nb\nc\n")
    (titles / "b.txt").write_text("d\nab\ne\nf")
    out = str(tmp_path / "out")
    assert main([str(links), str(titles), "a", out]) == 0
    assert sorted(read_folder(f"{out}/RootSet")) == ["(1,a)", "(5,ab)"]
    assert sorted(read_folder(f"{out}/BaseSet")) == ["1", "2", "3", "4", "5"]
    assert read_folder(f"{out}/AuthorityScores")[-1] == "(d,0.0)"
    quarantined = spark.read.parquet(f"{out}/Quarantine").collect()
    assert [(r.line, r.reason) for r in quarantined] == [("1: x", "bad_target")]
    assert main([str(links), str(titles), "A", str(tmp_path / "none")]) == 1
    assert not (tmp_path / "none").exists()
