"""Text sinks: the four result folders of a topic search.

Each writer produces a folder of text part files and fails if the folder
already exists.  Pairs print as ``(a,b)`` with no quoting.  Score folders are
written from a total sort, so reading the part files in order gives scores
that never increase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import pair_line, score_text

ROOT_SET = "RootSet"
BASE_SET = "BaseSet"
AUTHORITY_SCORES = "AuthorityScores"
HUB_SCORES = "HubScores"


def _write_lines(lines: DataFrame, path: str, fmt: str = "text") -> None:
    writer = lines.write.mode("errorifexists")
    if fmt == "text":
        writer.text(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown output format {fmt!r}; use 'text' or 'parquet'")


def root_set_lines(root: DataFrame) -> DataFrame:
    """``(id,title)`` per root page, column ``line``."""
    return root.select(pair_line(F.col("id").cast("string"), F.col("title")).alias("line"))


def base_set_lines(base: DataFrame) -> DataFrame:
    """One bare decimal id per base page, column ``line``."""
    return base.select(F.col("id").cast("string").alias("line"))


def score_lines(ranked: DataFrame, score_col: str) -> DataFrame:
    """``(title,score)`` lines, highest score first (nulls last, as ``NaN``), column ``line``."""
    ordered = ranked.orderBy(F.col(score_col).desc_nulls_last(), F.col("id").asc())
    return ordered.select(pair_line(F.col("title"), score_text(F.col(score_col))).alias("line"))


def write_root_set(root: DataFrame, out: str, fmt: str = "text") -> None:
    """Write ``out/RootSet``."""
    _write_lines(root_set_lines(root) if fmt == "text" else root, f"{out}/{ROOT_SET}", fmt)


def write_base_set(base: DataFrame, out: str, fmt: str = "text") -> None:
    """Write ``out/BaseSet``."""
    _write_lines(base_set_lines(base) if fmt == "text" else base, f"{out}/{BASE_SET}", fmt)


def write_authority_scores(ranked: DataFrame, out: str, score_col: str = "authority", fmt: str = "text") -> None:
    """Write ``out/AuthorityScores`` from a titled score frame, sorted across part files."""
    data = score_lines(ranked, score_col) if fmt == "text" else ranked
    _write_lines(data, f"{out}/{AUTHORITY_SCORES}", fmt)


def write_hub_scores(ranked: DataFrame, out: str, score_col: str = "hub", fmt: str = "text") -> None:
    """Write ``out/HubScores`` from a titled score frame, sorted across part files."""
    data = score_lines(ranked, score_col) if fmt == "text" else ranked
    _write_lines(data, f"{out}/{HUB_SCORES}", fmt)
