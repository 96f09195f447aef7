"""Line sources: every input reaches the engine as ``(file, line_no, line)`` rows.

Two physical forms are accepted:

* a line table (Parquet) that already holds ``file``, ``line_no`` and ``line``;
* plain text files, one record per line.

Text files are numbered per file on the executors.  Spark packs file splits
by size, not by file order, so the line number of a row is rebuilt from the
split it came from: ``(file, split start, position within split)`` orders the
lines of a file, and a small per-split table of counts turns that into exact
1-based line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import cut_lineage

LINE_COLUMNS = ("file", "line_no", "line")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Parsing is CPU-bound per byte, and a small table stored as one file with
    a couple of row groups would otherwise be parsed by a couple of tasks.
    A large input already has more splits than cores and is left alone, so
    the raw text is never shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table with columns ``file``, ``line_no``, ``line``."""
    return spread(spark.read.parquet(path).select(*LINE_COLUMNS))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``(file, line_no, line)``; ``line_no`` is 1-based per file.

    The raw rows are materialised once in the shared checkpoint folder so that
    the split-position ids used to number them are read back unchanged.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    raw = cut_lineage(raw)
    splits = raw.groupBy("file", "split_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    earlier = Window.partitionBy("file").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Spark gives paths as they stand in a URL; files are named and ordered by their real names.
    splits = splits.select(
        "file",
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("name"),
        "split_start",
        "first_seq",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    return raw.join(splits, ["file", "split_start"]).select(
        F.col("name").alias("file"),
        (F.col("before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )


def load_lines(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Load lines from a Parquet line table or from text files.

    ``fmt`` is ``'parquet'`` or ``'text'``; when omitted, a path ending in
    ``.parquet`` is read as a line table and anything else as text.
    """
    if fmt is None:
        first = path if isinstance(path, str) else path[0]
        fmt = "parquet" if first.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown line format {fmt!r}; use 'parquet' or 'text'")
