"""Distributed numbering, ranking and top-k.

A global ``row_number()`` or ``rank()`` window with no partition moves every
row into one task.  These helpers number and rank without that funnel:

* ``number_within`` cuts the order key into fixed-width blocks, counts rows per
  block, turns the counts into offsets with a window over the (small) block
  table, and numbers rows inside each block, a group that can never exceed
  the block width;
* ``rank_desc`` ranks distinct score values, not rows, in ranges with running
  offsets, and joins the rank back; a hot score value shared by many rows is a
  single row of that table;
* ``top_k_with_ties`` uses ``rank() <= k``, which Spark plans with a partial
  per-task group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkrank.session import cut_lineage

BLOCK_BITS = 16


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value; keeps one copy of the keys."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(*[right[k].alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def number_within(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    out_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its ``part_cols`` group.

    Rows are ordered by ``order_col``, an integral key unique within a group.
    No task ever holds more than ``2**block_bits`` rows of one group at once.
    """
    part_cols = list(part_cols)
    keyed = df.withColumn("__blk", F.shiftright(F.col(order_col), block_bits))
    counts = keyed.groupBy(*part_cols, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    earlier = (
        Window.partitionBy(*part_cols)
        .orderBy("__blk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *part_cols, "__blk", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off")
    )
    inside = Window.partitionBy(*part_cols, "__blk").orderBy(order_col)
    return (
        join_on_keys(keyed, offsets, [*part_cols, "__blk"])
        .withColumn(out_col, F.col("__off") + F.row_number().over(inside))
        .drop("__blk", "__off")
    )


def rank_desc(df: DataFrame, score_col: str, out_col: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col`` = 1 + number of rows of the same ``by`` group with a higher score.

    Null scores rank after every non-null score and tie with each other.
    The distinct scores are range-partitioned and written with their range's
    number; rows are then counted within each range, and only the ranges'
    totals run through one window per group.
    """
    by = list(by)
    order = F.col(score_col).desc_nulls_last()
    counts = df.groupBy(*by, score_col).agg(F.count(F.lit(1)).alias("__n"))
    ranges = cut_lineage(counts.repartitionByRange(*by, order).withColumn("__range", F.spark_partition_id()))

    def before(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    totals = ranges.groupBy(*by, "__range").agg(F.sum("__n").alias("__total"))
    offsets = totals.select(*by, "__range", F.coalesce(F.sum("__total").over(before(*by).orderBy("__range")), F.lit(0)).alias("__offset"))
    within = F.coalesce(F.sum("__n").over(before(*by, "__range").orderBy(order)), F.lit(0))
    ranks = join_on_keys(ranges.withColumn("__within", within), offsets, [*by, "__range"]).select(
        *by, score_col, (F.col("__offset") + F.col("__within") + 1).alias(out_col)
    )
    return join_on_keys(df, ranks, [*by, score_col])


def position_desc(
    df: DataFrame,
    score_col: str,
    id_col: str,
    out_col: str = "position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col``: the 1-based place in the order score descending (nulls last), then id."""
    ranked = rank_desc(df, score_col, "__rank", by)
    numbered = number_within(ranked, [*by, score_col], id_col, "__tie_pos")
    return numbered.withColumn(out_col, F.col("__rank") + F.col("__tie_pos") - 1).drop(
        "__rank", "__tie_pos"
    )


def top_k_with_ties(df: DataFrame, score_col: str, k: int, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly higher score) is at most ``k``."""
    window = Window.partitionBy(*by).orderBy(F.col(score_col).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, score_col: str, id_col: str, k: int, out_col: str = "position") -> DataFrame:
    """The first ``k`` rows by score descending (nulls last), then id, numbered 1..k."""
    order = [F.col(score_col).desc_nulls_last(), F.col(id_col).asc()]
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out_col, F.row_number().over(Window.orderBy(*order)))
