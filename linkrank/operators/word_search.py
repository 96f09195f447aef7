"""Search by words: titles that fit a request best, and corrections for terms that no title holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.words import folded, folded_words, words
from linkrank.operators.quality import in_link_counts
from linkrank.operators.sizing import sized
from linkrank.session import cut_lineage

# BM25: how soon repeated words stop to count, and how much long titles lose.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# Most letters to insert, delete or replace between a term and a suggested word.
MOST_EDITS = 2


def keyword_search(requests: DataFrame, titles: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles that fit the words of each request best, by BM25.

    ``requests`` holds distinct ``request_id, term`` rows.  Words compare
    without case or accent composition; their order and repetition in a term
    play no part.  Equal scores (to 6 decimals) are ordered by in-links, then
    id.  Output ``request_id, term, position, id, title, score, in_links``;
    null terms and terms without words give no rows.
    """
    asked = cut_lineage(requests.withColumn("query", F.array_sort(F.array_distinct(folded_words(F.col("term"))))).where(F.size("query") > 0))
    # Requests with the same words share one search.
    wanted = sized(asked.select("query").distinct().select("query", F.explode("query").alias("word")))
    texts = cut_lineage(titles.select("id", folded_words(F.col("title")).alias("words")))
    size = texts.agg(F.count("*").alias("titles"), F.avg(F.size("words")).alias("length")).first()
    if not size.titles or not wanted.rows:
        return asked.join(titles, F.lit(False)).select("request_id", "term", F.lit(0).alias("position"), "id", "title", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("in_links"))

    sought = sized(wanted.frame.select("word").distinct())
    found = texts.select("id", F.size("words").alias("length"), F.explode("words").alias("word")).join(sought.for_join(), "word", "left_semi")
    held = cut_lineage(found.groupBy("id", "length", "word").agg(F.count("*").alias("times")))
    holders = held.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (size.titles - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    longer = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size.length)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * longer)
    # One row per searched word, no more than ``wanted`` has.
    rated = sized(wanted.frame.join(holders, "word")).for_join()
    scores = held.join(rated, "word").groupBy("query", "id").agg(F.round(F.sum(weight), 6).alias("score"))

    # Only titles whose score can reach the first k need their in-links.
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    near = sized(scores.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k).drop("rank"))
    pages = near.for_join()
    links = in_link_counts(edges.join(pages.select(F.col("id").alias("dst")), "dst", "left_semi"))
    counted = near.frame.join(links, "id", "left").fillna(0, ["in_links"])
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.desc("in_links"), "id")
    tops = counted.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    named = titles.join(sized(tops).for_join(), "id")
    return asked.join(named, "query").select("request_id", "term", "position", "id", "title", "score", "in_links")


def _pieces(word: Column, length: Column) -> Column:
    """A word cut into ``MOST_EDITS + 1`` pieces: ``length`` of the word, ``part``, ``text``.

    Of one piece more than there are edits, at least one survives them all.
    """
    parts = MOST_EDITS + 1
    start = lambda part: F.floor(length * part / parts).cast("int")
    return F.array(*[
        F.struct(length.alias("length"), F.lit(i).alias("part"), F.substring(word, start(F.lit(i)) + 1, start(F.lit(i + 1)) - start(F.lit(i))).alias("text"))
        for i in range(parts)
    ])


def _places(term: Column, length: Column, shifts: Sequence[int]) -> Column:
    """Every piece that a word within ``MOST_EDITS`` of ``term`` can share with it, in the form of ``_pieces``."""
    parts = MOST_EDITS + 1
    options = []
    for more in shifts:
        size = length + more
        start = lambda part: F.floor(size * part / parts).cast("int")
        for i in range(parts):
            for shift in shifts:
                first, end = start(F.lit(i)) + shift, start(F.lit(i + 1)) + shift
                piece = F.struct(size.alias("length"), F.lit(i).alias("part"), F.substring(term, first + 1, end - first).alias("text"))
                options.append(F.when((size > 0) & (first >= 0) & (end <= length), piece))
    return F.array_distinct(F.array_compact(F.array(*options)))


def suggest_terms(terms: DataFrame, titles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` closest words of titles for each of ``terms``: ``term, position, word, distance, pages``.

    ``distance`` counts the letters to insert, delete or replace, case and
    accent composition aside; words beyond ``MOST_EDITS`` are no suggestion.
    Equally close words are ordered by the titles that hold them, then by text.
    """
    vocabulary = titles.select(F.explode(F.array_distinct(words(F.col("title")))).alias("word")).groupBy("word").agg(F.count("*").alias("pages"))
    known = vocabulary.withColumn("form", folded(F.col("word")))
    asked = cut_lineage(terms.select("term", folded(F.col("term")).alias("sought")))
    shifts = range(-MOST_EDITS, MOST_EDITS + 1)
    places = sized(asked.select("term", "sought", F.explode(_places(F.col("sought"), F.char_length("sought"), shifts)).alias("piece")))
    pieces = known.select("word", "form", "pages", F.explode(_pieces(F.col("form"), F.char_length("form"))).alias("piece"))
    near = pieces.join(places.for_join(), "piece").withColumn("distance", F.levenshtein("sought", "form", MOST_EDITS)).where(F.col("distance") >= 0)
    order = Window.partitionBy("term").orderBy("distance", F.desc("pages"), "word")
    ranked = near.select("term", "word", "distance", "pages").distinct().withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select("term", "position", "word", "distance", "pages")
