"""Answer search requests as they arrive.

Requests are read as a stream and de-duplicated by ``request_id`` in
streaming state that survives restarts.  No watermark is used: a redelivered
copy is dropped however late it comes, and ``requested_at`` plays no part.
Each micro-batch answers its new requests with the batch topic search over
the links and titles, which are read whole and materialised once.

Few requests arrive next to the links, so the state has one partition per core at most:
opening and saving a partition takes far longer than looking up its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.plans.batch_search import TOP_K, batch_topic_search
from linkrank.plans.topic_search import LinkGraph
from linkrank.session import Scratch, setting
from linkrank.streaming.batches import read_batches, stream_source, write_batch

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
REQUEST_SCHEMA = "request_id bigint, term string, requested_at timestamp"
ANSWER_SCHEMA = "request_id bigint, term string, id bigint, title string, score double, rank int"


def answer_batch(graph: LinkGraph, answers: str, k: int):
    """The ``foreachBatch`` function writing one batch of answers."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # Written once, else every use of the batch runs the de-duplication again.  A stream's own
        # session plans without adaptive execution, so the session of the links reads it back.
        scratch = Scratch()
        try:
            requests = scratch.cut(batch, graph.edges.sparkSession)
            write_batch(batch_topic_search(graph, requests, k), answers, batch_id)
        finally:
            scratch.close()

    return run


def start_request_stream(
    spark: SparkSession,
    source: str,
    graph: LinkGraph,
    out: str,
    k: int = TOP_K,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start answering requests arriving as Parquet files under ``source``."""
    prepared = graph.materialized()
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fresh = reader.parquet(stream_source(spark, source)).dropDuplicates(["request_id"])
    writer = (
        fresh.writeStream.foreachBatch(answer_batch(prepared, f"{out}/answers", k))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism)
    with setting(spark, SHUFFLE_PARTITIONS, str(partitions)):
        return writer.start()


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    """All answers written so far: ``request_id, term, id, title, score, rank``."""
    return read_batches(spark, f"{out}/answers", ANSWER_SCHEMA)
