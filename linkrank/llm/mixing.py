"""Mixing sources to target weights along a curriculum, in DataFrame operations only.

Each source has a weight that changes in a straight line from the start of
training to its end.  The mean weights share out all words; a source gives at most
``MOST`` times its own words, and what it cannot give goes to the others by weight.
A source's documents stand in a random but fixed order and are read from the
start, again and again, until its target is reached.  The share of the target read
so far, put through the inverse of the weight's running integral, is the document's
position in training, from 0 to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.text_stats import n_words

#: Weights at the start and the end; sources take them in turn, by name.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MOST = 3
#: Documents that an average slice of a source holds, at most, once there are more than 1,024 slices.
SLICE = 16_384


def source_targets(sizes: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE, most: int = MOST) -> DataFrame:
    """``(source, source_size, target, tilt)`` from ``(source, size)`` rows.

    Sources are ordered by code point with null last, and take the weights of
    ``schedule`` in turn.  ``tilt`` is how much the weight changes, as a share of its sum.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The windows below hold one row per source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.get(F.array(*map(F.lit, values)), turn % len(schedule))
    weighted = totals.select("*", pick([(a + b) / 2 for a, b in schedule]).alias("weight"), pick([(b - a) / (a + b) for a, b in schedule]).alias("tilt"))
    # Sources reach their limit in the order of limit by weight; from the first that doesn't, none does.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * most
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(upto), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = weighted.select("*", (limit * open_weight <= left * F.col("weight")).alias("full"))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(everything), F.lit(0))
    fair = F.col("weight") * rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("full"), limit.cast("double")).otherwise(fair).alias("target"), "tilt")


def _position(read: Column, tilt: Column) -> Column:
    """Where in training a source has given the share ``read`` of its target."""
    linear = 1 - tilt
    return F.when(tilt == 0, read).otherwise((F.sqrt(linear * linear + 4 * tilt * read) - linear) / (2 * tilt))


def mix(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), schedule: tuple[tuple[float, float], ...] = SCHEDULE, most: int = MOST) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  The result has the struct ``doc``
    with the ``carry`` columns, ``size`` in words (null text: 0), ``source_size``,
    ``target`` of the source, ``taken`` words (repeats counted; the last document that a
    source gives is taken in part), ``before`` (words of the source that stand before it)
    and ``tilt``.  Every row of ``docs`` is kept; nothing taken is 0.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carry)).alias("doc"), "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(17)).alias("h"), F.col("doc_id").alias("id")
    )
    # Running sums go over slices of a source, so that a large one is spread over many tasks.  A slice is a
    # range of hashes, so their number doesn't change the order.
    bits = max(10, (docs.count() // SLICE).bit_length())
    rows = rows.withColumn("slice", F.shiftright("h", 64 - bits))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(by_slice), F.lit(0)).alias("offset"))
    sources = source_targets(slices.select("source", F.col("slice_size").alias("size")), schedule, most)
    offsets = offsets.alias("o").join(sources.alias("s"), F.col("o.source").eqNullSafe(F.col("s.source"))).drop(F.col("s.source"))
    # Structs are equal where both hold null.  Window and join deal rows by the same columns, so texts move once.
    rows, offsets = (x.withColumn("of", F.struct("source")).drop("source") for x in (rows, offsets))
    within = Window.partitionBy("of", "slice").orderBy("h", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    met = rows.join(offsets, ["of", "slice"])
    before = F.col("before") + F.col("offset")
    words = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), words - rounds * F.col("source_size") - before))
    return met.select("doc", "size", "source_size", "target", (rounds * F.col("size") + part).alias("taken"), before.alias("before"), "tilt")


def first_position(mixed: DataFrame) -> Column:
    """Where in training a document of ``mix`` is first read; null if it never is."""
    return F.when(F.col("taken") > 0, _position(F.least(F.lit(1.0), F.col("before") / F.col("target")), F.col("tilt")))


def mixed_documents(docs: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE, most: int = MOST) -> DataFrame:
    """The documents in the order of training, each as often as the mix takes it.

    Has the columns of ``docs``.  A document taken in part counts if that is half of it or more.
    """
    rows = mix(docs, tuple(docs.columns), schedule, most).where("taken > 0")
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    rows = rows.where(times > 0).select("*", F.explode(F.sequence(F.lit(0), times - 1)).alias("turn"))
    read = F.least(F.lit(1.0), (F.col("before") + F.col("turn") * F.col("source_size")) / F.col("target"))
    ordered = rows.select("doc", _position(read, F.col("tilt")).alias("position"), "before").orderBy("position", "before")
    return ordered.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns))
