"""From raw documents to training tokens, in stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm import bpe, mixing, ngram_join, passages, quality_ranking
from linkrank.llm.columns import free_name
from linkrank.llm.queries import read_definition, table
from linkrank.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects; a null text is judged as an empty one, each repeated row alike."""
    ranking = quality_ranking.learn_ranking(docs, table(spark, tables_dir, "labels"))
    score = free_name(docs, "score")
    return quality_ranking.score_documents(docs, ranking, score).where(F.col(score) >= quality_ranking.ACCEPTED).drop(score)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that of the smallest id, or one without an id if no other is there."""
    row, kept = free_name(docs, "row"), free_name(docs, "kept")
    rows = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = ngram_join.ngram_components(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = rows.select("doc_id", row).join(groups, row).groupBy("component_id").agg(F.min_by(row, order).alias(kept)).select(kept)
    return rows.join(first, F.col(row) == F.col(kept), "left_semi").drop(row)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has as well.

    Rows with equal ids are documents of their own; those without an id, and null or empty texts, stay as they are.
    """
    return passages.cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, in the order of training.

    Null is a source of its own.  Texts without a word are never taken.
    """
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, one row for each time the mix takes it, in the order of training.

    ``docs`` is a written table whose files, by number, hold that order; ``position`` counts its rows from 0.
    """
    source = docs.metadataColumn("_metadata")
    rows = docs.select("doc_id", "text", source["file_name"].alias("file"), source["row_index"].alias("row"))
    # The window holds one row per file.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg((F.max("row") + 1).alias("size")).select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    ordered = rows.join(F.broadcast(files), "file").select("doc_id", "text", (F.col("offset") + F.col("row")).alias("position")).orderBy("position")
    return bpe.encode(ordered, read_definition("word_bpe_49k.json"), ("position",))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("substring dedup", cut_passages),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
