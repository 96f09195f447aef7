"""Text preparation jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

The folder holds ``documents``, ``embeddings``, ``pages`` and ``labels`` as Parquet.
Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``
unless ``tokenizers`` names another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import bpe, decision_list, embedding_dedup, license_scan, mixing, ngram_join, passages, quality_ranking, text_stats, token_files, url_filter
from linkrank.session import temporary_folder

#: Id that ends each document in token files.
END_ID = 2

#: Web addresses whose verdict is known.
URL_RULES = [
    url_filter.Rule(True, "org"),
    url_filter.Rule(False, "example.org", "/es/"),
    url_filter.Rule(False, "example.org", "/en/1"),
    url_filter.Rule(True, "com", "/fr/"),
    url_filter.Rule(False, "com", "/de/"),
]


def read_definition(name: str, tokenizers: str | None = None) -> str:
    """The content of a tokenizer's JSON file, read once on the machine that plans the job."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), 0.95)


def ngram_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.ngram_components(table(spark, tables_dir, "documents"), size=4, percent=85)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, in the order of training."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    rows = mixed.select("doc.doc_id", "size", "source_size", "target", "taken", mixing.first_position(mixed).alias("position"))
    return rows.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def packed_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from the token files written."""
    path = temporary_folder(spark, "tokens")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path, read_definition("byte_bpe_50k.json", tokenizers), END_ID)
    tokens = token_files.read_tokens(spark, path)
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text decoded from them."""
    definition = read_definition("word_bpe_49k.json", tokenizers)
    tokens = bpe.decode(bpe.encode(table(spark, tables_dir, "documents"), definition), definition)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def page_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every web page: its own notice's, or that of the nearest directory above."""
    return license_scan.scan_licences(license_scan.notices(table(spark, tables_dir, "pages")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that a document repeats from one with a smaller id."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that describe every document, and whether fixed rules and a learned decision list keep it.

    ``rule`` is the number of the learned rule that a document meets.
    """
    docs = table(spark, tables_dir, "documents")
    rules = decision_list.learn_rules(docs, table(spark, tables_dir, "labels"))
    counts = [F.col("stats").getField(c).alias(c) for c in text_stats.BASE]
    found = text_stats.with_text_stats(docs.select("doc_id", "text")).select("doc_id", *counts, decision_list.first_match(rules, text_stats.shares()).alias("rule"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *text_stats.BASE, failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")


def held_out() -> Column:
    """Whether a document's label is kept from learning: every fifth id by checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ranking = quality_ranking.learn_ranking(docs, table(spark, tables_dir, "labels").where(~held_out()))
    scored = quality_ranking.score_documents(docs, ranking)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality_ranking.ACCEPTED).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every web page's address, by rule or by the models learned from them."""
    judged = url_filter.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
