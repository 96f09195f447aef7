"""Row-multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("link_lines", "title_lines", "search_requests", "link_updates", "part", "lineitem")


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def row_multiset(rows, columns, digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def compare(spark_df, reference: pd.DataFrame, digits: int = 9) -> list[str]:
    """Differences between the two results as readable lines (empty when equal)."""
    columns = list(spark_df.columns)
    problems = []
    if list(reference.columns) != columns:
        problems.append(f"columns differ: spark {columns} vs reference {list(reference.columns)}")
        return problems
    got = row_multiset([r.asDict() for r in spark_df.collect()], columns, digits)
    ref_rows = reference.astype(object).where(pd.notnull(reference), None).to_dict("records")
    want = row_multiset(ref_rows, columns, digits)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs reference {len(want)}")
    from collections import Counter

    got_count, want_count = Counter(got), Counter(want)
    missing = list((want_count - got_count).elements())
    extra = list((got_count - want_count).elements())
    if missing:
        problems.append(f"{len(missing)} reference rows missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected rows, e.g. {extra[:3]}")
    return problems
