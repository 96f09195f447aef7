"""Size-checked broadcasting of node sets.

A root set, base set or score vector is usually small next to the link
table, but nothing bounds it: a term that matches most titles has a base set
as large as the graph.  Such a set is materialised once, counted, and only
then marked for broadcast when its row count is under a fixed bound.  Beyond
the bound it joins as an ordinary shuffle join, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import cut_lineage

# Largest node set (rows) that is broadcast to every task; a set of 64-bit
# ids of this size builds a hash relation of roughly 100 MB.
BROADCAST_ROWS = 4_000_000
# Most numbers that stand for a set of ids in every task, each for up to 64 ids.
PACKED_ROWS = 1_000_000


@dataclass(frozen=True)
class Sized:
    """A materialised frame and its row count."""

    frame: DataFrame
    rows: int

    def for_join(self, limit: int = BROADCAST_ROWS) -> DataFrame:
        """The frame, hinted for broadcast when it has at most ``limit`` rows."""
        return F.broadcast(self.frame) if self.rows <= limit else self.frame

    @cached_property
    def packed(self) -> Sized:
        """The set of ``id`` as ``__word, __bits``: one row for all members among 64 ids in a row."""
        bit = F.expr("shiftleft(1L, cast(id & 63 AS int))")
        return sized(self.frame.groupBy(F.shiftright("id", 6).alias("__word")).agg(F.bit_or(bit).alias("__bits")))

    def keep(self, df: DataFrame, column: str, limit: int = PACKED_ROWS) -> DataFrame:
        """The rows of ``df`` whose ``column`` is an ``id`` of this set, which is sent to every task packed.

        Pages are numbered densely, so a large set takes a small part of the room of its ids.
        """
        if self.packed.rows > limit:
            return df.join(self.frame.select(F.col("id").alias(column)), column, "left_semi").select(*df.columns)
        met = df.join(F.broadcast(self.packed.frame), F.shiftright(column, 6) == F.col("__word"))
        return met.where(f"(shiftrightunsigned(__bits, cast({column} & 63 AS int)) & 1L) = 1L").select(*df.columns)

    @property
    def empty(self) -> bool:
        return self.rows == 0


def sized(df: DataFrame) -> Sized:
    """Materialise ``df`` in the checkpoint folder and count it."""
    frame = cut_lineage(df)
    return Sized(frame, frame.count())


def for_join(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise and count ``df``; hint it for broadcast when it is small enough."""
    return sized(df).for_join(limit)


def among(df: DataFrame, column: str, nodes: DataFrame | Sized) -> DataFrame:
    """The rows of ``df`` whose ``column`` is an ``id`` of ``nodes``."""
    if isinstance(nodes, Sized):
        return nodes.keep(df, column)
    return df.join(nodes.select(F.col("id").alias(column)), column, "left_semi").select(*df.columns)
