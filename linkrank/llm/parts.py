"""Splitting of large groups, so that comparing their members never fills one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_pairs(rows: DataFrame, by: list[str], node: str, weight: str, limit: int) -> DataFrame:
    """Give each row its part of its group and one copy for every pair of parts it belongs to.

    Groups are the rows with equal ``by``; one whose ``weight`` adds up to more than
    ``limit`` is cut into parts by a hash of ``node``.  Rows with equal ``by`` and
    ``pair`` make one task; together the tasks of a group see any two members, in two
    different parts or (``pair`` of a part with itself) in the same one.  Adds ``part``
    and ``pair``.
    """
    large = rows.groupBy(by).agg(F.ceil(F.sum(weight) / limit).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    part = F.pmod(F.xxhash64(node), parts)
    other = F.sequence(F.lit(0).cast("long"), parts - 1)
    pairs = F.transform(other, lambda o: F.least(part, o) * parts + F.greatest(part, o))
    return rows.join(large, by, "left").select(*rows.columns, part.alias("part"), F.explode(pairs).alias("pair"))
