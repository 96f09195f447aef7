"""Column expressions that format result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_text(score: Column) -> Column:
    """A double as Java prints it: ``0.375``, ``1.0``, ``1.0E-4``; ``NaN`` for null.

    Spark's own cast uses the JVM's shortest round-trip form, switching to
    ``d.dddE-n`` below 0.001.
    """
    return F.coalesce(score.cast("string"), F.lit("NaN"))


def pair_line(first: Column, second: Column) -> Column:
    """``(first,second)`` with no quoting, the text form of a pair."""
    return F.concat(F.lit("("), first, F.lit(","), second, F.lit(")"))
