"""Title source: a page's id is the position of its title line.

All title lines are ordered by file name (binary string order), then by line
number; the id is the 1-based position in that order.  Blank lines use up an
id and titles are kept verbatim.

Numbering needs only a per-file table (line count, smallest and largest line
number): a file whose line numbers have no gaps is numbered with arithmetic
alone, so the title text is never shuffled.  Only files with gaps fall back to
the block numbering of :func:`linkrank.operators.ordering.number_within`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.ordering import number_within
from linkrank.session import cut_lineage
from linkrank.sources.lines import load_lines


def file_ranges(lines: DataFrame) -> DataFrame:
    """Per file: ``file, lines, first_id, last_id, first_line_no, gap_free``.

    The window over files runs on one row per file, never on the lines.
    """
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(
        "file",
        "lines",
        (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1).alias("first_id"),
        "first_line_no",
        (F.col("last_line_no") - F.col("first_line_no") + 1 == F.col("lines")).alias("gap_free"),
    ).withColumn("last_id", F.col("first_id") + F.col("lines") - 1)


@dataclass(frozen=True)
class TitleTable:
    """Numbered titles ``(id, title)`` and the per-file id ranges behind them."""

    titles: DataFrame
    files: DataFrame

    def count(self) -> DataFrame:
        """A one-row frame ``n_titles``: ids 1..n_titles have a title."""
        return self.files.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("n_titles"))

    def ranges(self) -> DataFrame:
        """``file, lines, first_id, last_id`` per title file."""
        return self.files.select("file", "lines", "first_id", "last_id")


def number_titles(lines: DataFrame) -> TitleTable:
    """Number ``(file, line_no, line)`` title rows into ``(id, title)``.

    The small per-file table is materialised once, which also tells whether
    any file has gaps in its line numbers.
    """
    files = cut_lineage(file_ranges(lines))
    offsets = files.select("file", "first_id", "first_line_no")
    if files.where(~F.col("gap_free")).limit(1).count() == 0:
        titles = lines.join(offsets, "file").select(
            (F.col("first_id") + F.col("line_no") - F.col("first_line_no")).alias("id"),
            F.col("line").alias("title"),
        )
    else:
        titles = number_within(lines, ["file"], "line_no", "pos").join(offsets, "file").select(
            (F.col("first_id") + F.col("pos") - 1).alias("id"),
            F.col("line").alias("title"),
        )
    return TitleTable(titles=titles, files=files)


def read_titles(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> TitleTable:
    """Read title files (text or a Parquet line table) and number them."""
    return number_titles(load_lines(spark, path, fmt))
