"""Places of rows within their groups, without a task that holds a whole group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import Scratch


def number_rows(rows: DataFrame, by: list[str], order: list[str], scratch: Scratch, ties: list[str] | None = None) -> DataFrame:
    """Add ``at``, the place from 0 of a row among those with equal ``by``, and ``size``, their number.

    Rows are dealt to tasks by ranges of ``by`` and ``order``, so a group of any size is spread
    over many tasks.  ``ties`` orders rows that are equal in both; those share a task.  Nulls
    come first.  Rows are written once, so that a repeated task can't number them anew.
    """
    keys = [*by, *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, *(ties or []))
    placed = scratch.cut(sorted_rows.withColumn("seq", F.monotonically_increasing_id()))
    task = F.shiftrightunsigned("seq", 33).alias("task")
    # One row per task that wrote, whatever the number of rows.
    tasks = placed.groupBy(task).agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = tasks.select("task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    placed = placed.withColumn("task", task).join(F.broadcast(shift), "task").withColumn("seq", F.col("seq") + F.col("shift")).drop("task", "shift")
    if not by:
        return placed.withColumnRenamed("seq", "at")
    groups = placed.groupBy(*(F.col(c).alias(f"{c}__of") for c in by)).agg(F.min("seq").alias("first"), F.count("*").alias("size"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"{c}__of")) for c in by))
    return placed.join(groups, same).withColumn("at", F.col("seq") - F.col("first")).drop("seq", "first", *(f"{c}__of" for c in by))
