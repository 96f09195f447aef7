"""Dataset manifests against hash trees built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from linkrank.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(row: list[str]) -> list[list[str]]:
    out = [row]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def beside(tree: list[list[str]], at: int) -> str:
    out = ""
    for row in tree[:-1]:
        start = at // 8 * 8
        out += "".join(row[start:at] + row[at + 1 : start + 8])
        at //= 8
    return out


def expected(rows) -> list[tuple]:
    groups: dict = {}
    for key, group, text in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf(key, group, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([x[2] for x in sorted(groups[g])]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    return sorted((x, trees[g][-1][0], top[-1][0], beside(trees[g], i) + beside(top, k)) for k, g in enumerate(names) for i, x in enumerate(trees[g][0]))


def proofs_of(spark, rows, asked=None):
    frame = spark.createDataFrame(rows, "key long, kind string, text string")
    columns = [F.col(c) for c in ("key", "kind", "text")]
    built = manifest.build_manifest(frame.withColumn("digest", manifest.row_digest(*columns)), "kind", "key")
    return manifest.prove(built, None if asked is None else built.groups.leaves.where(asked))


def read(proofs) -> list[tuple]:
    text = lambda c: manifest.hex_text(F.col(c))
    return sorted(map(tuple, proofs.select(text("digest"), text("subroot"), text("root"), manifest.siblings()).collect()))


# Made up: groups of 70, 9, 8 and 1 rows, repeated keys, nulls, a repeated row, texts with digits and colons, a long one.
ROWS = [(i * 7 % 70, "many", f"{i}:text") for i in range(70)]
ROWS += [(i, None, "é" * i) for i in range(8)] + [(None, None, None)]
ROWS += [(5, "", "same"), (5, "", "same"), (5, "", "other"), *((i, "", None) for i in range(5))]
ROWS += [(1, "ß", "long " * 100_000)]


def test_digests_and_proofs(spark):
    assert read(proofs_of(spark, ROWS)) == expected(ROWS)


def test_many_groups(spark):
    rows = [(i, f"g{i % 20}", "x") for i in range(45)]
    assert read(proofs_of(spark, rows)) == expected(rows)


def test_one_row_is_its_own_root(spark):
    assert read(proofs_of(spark, [(1, "a", "b")])) == [(leaf(1, "a", "b"),) * 3 + ("",)]


def test_no_rows(spark):
    assert read(proofs_of(spark, [])) == []


def test_asked_rows_alone(spark):
    got = read(proofs_of(spark, ROWS, "kind = 'many' AND key % 9 = 4 OR kind = 'ß'"))
    wanted = {leaf(*r) for r in ROWS if r[1] == "ß" or r[1] == "many" and r[0] % 9 == 4}
    assert got == [x for x in expected(ROWS) if x[0] in wanted] and len(got) == 8


def test_changed_rows_miss_the_root(spark):
    proofs = proofs_of(spark, ROWS)
    changed = manifest.row_digest(F.col("key"), F.col("kind"), F.when(F.col("key") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    rows = proofs.select("key", "text", (manifest.fold(changed) == F.col("root")).alias("same")).collect()
    assert all(r.same == (r.key is None or r.key % 2 == 1 or r.text is None or r.text.upper() == r.text) for r in rows)
