"""Counts that describe the quality of a text, in built-in Spark functions only.

Words are maximal runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; a null text has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.sizing import for_join

WORD = r"[^\x20\x09-\x0D]+"
_WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"  # none has a meaning inside a character class
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares that classifiers learn from; see ``shares``.
SHARES = ["words", "word_length", "symbols", "dup_lines", "repeat_words", "distinct_words", "capitals", "shouts"]


def n_words(text: Column) -> Column:
    """Number of words, as a long."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _count(text: Column, characters: str) -> Column:
    """How many characters of a regular expression's class the text has."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("long")


def with_text_stats(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """Adds the column ``into``: a struct of ``BASE`` and of the counts that ``shares`` needs.

    ``word_chars`` are the code points in words, ``n_symbols`` the characters of
    ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words that lie in a run of three words found twice or more.
    """
    own = docs.columns
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # Each step is used more than once in the next, so Spark keeps it as a column of its own.
    step = docs.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"), whole.alias("t"))
    words = F.array_remove(F.split("t", r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(_WHITE)) != "")
    step = step.select("row", "t", words.alias("w"), lines.alias("l"))
    runs = F.when(
        F.size("w") >= 3, F.transform(F.slice("w", 1, F.size("w") - 2), lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)))
    ).otherwise(F.array().cast("array<long>"))
    step = step.select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        _count(F.col("t"), SYMBOLS).alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        F.size("l").cast("long").alias("n_lines"),
        F.size(F.array_distinct("w")).cast("long").alias("n_distinct_words"),
        _count(F.col("t"), "A-Z").alias("n_capitals"),
        _count(F.col("t"), "!").alias("n_shouts"),
        runs.alias("runs"),
    )
    counts = [c for c in step.columns if c not in ("row", "runs")]
    ranked = F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).otherwise(F.array().cast("array<struct<h:long,i:int>>"))
    step = step.select("row", *counts, ranked.alias("ranked"))
    twice = F.filter(
        "ranked",
        lambda x, j: F.coalesce(x.h == F.get("ranked", j + 1).h, F.lit(False)) | F.when(j > 0, x.h == F.get("ranked", j - 1).h).otherwise(False),
    )
    step = step.select("row", *counts, F.sort_array(F.transform(twice, lambda x: x.i)).alias("at"))
    covered = F.aggregate(F.transform("at", lambda i, j: F.least(F.lit(3), F.coalesce(F.get("at", j + 1) - i, F.lit(3)))), F.lit(0).cast("long"), lambda a, x: a + x)
    # A filter on the stats stays above explode; pushed below, it would hold every step many times over.
    found = step.select("row", F.explode(F.array(F.struct(*counts, covered.alias("n_repeat_words")))).alias("stats"))
    return found.select(*(F.col("row").getField(c).alias(c) for c in own), F.col("stats").alias(into))


def shares(stats: str = "stats") -> list[Column]:
    """The ``SHARES`` of a text with these stats, all finite, for a text without words as well."""
    get = lambda c: F.col(stats).getField(c)
    part = lambda a, b: get(a) / F.greatest(get(b), F.lit(1))
    return [
        F.log1p(get("n_words")),
        part("word_chars", "n_words"),
        part("n_symbols", "n_words"),
        part("n_dup_lines", "n_lines"),
        part("n_repeat_words", "n_words"),
        part("n_distinct_words", "n_words"),
        part("n_capitals", "word_chars"),
        part("n_shouts", "n_words"),
    ]


def labelled_shares(docs: DataFrame, labels: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """``(doc_id, label, x)`` of all labelled documents, or of at most ``most``; ``x`` holds the ``SHARES``.

    If not all are taken, it is those with the smallest hash of their id, so runs agree.  Rows
    without an id or a label are left aside.
    """
    taken = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    taken = F.broadcast(taken.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)) if most is not None else for_join(taken)
    texts = docs.select("doc_id", "text").join(taken, "doc_id")
    return with_text_stats(texts).select("doc_id", "label", F.array(*shares()).alias("x"))
