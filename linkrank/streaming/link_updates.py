"""The parsed link graph kept current while changed, removed and new link lines arrive.

Updates ``(file, line_no, version, line)`` are parsed as they arrive.  The stream's state holds the
newest version of every line that was ever updated, removed ones included, so an older version or
a copy that arrives late changes nothing.  Each micro-batch writes the lines it touched into a folder of its
own; a batch that is run again after a failure replaces that folder.

The current table is the newest *base* (at first the snapshot) with all lines touched since put in
place of its own.  Once those are more than ``MERGE_SHARE`` of the base, a batch merges them into a new
base.  The cost of a batch thus follows the number of changed lines, not the size of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.parsing import MALFORMED, classify_lines
from linkrank.sources.links import ADJACENCY_COLUMNS, parse_link_lines
from linkrank.streaming.batches import batch_folder, latest_batch_id, read_batches, stream_source, write_batch
from linkrank.streaming.ingest import ADJACENCY_SCHEMA

UPDATE_SCHEMA = "file string, line_no bigint, version bigint, line string"
CHANGE_SCHEMA = (
    "file string, line_no bigint, newest struct<version: bigint, src: bigint, dsts: array<bigint>>, "
    "malformed array<struct<version: bigint, line: string, reason: string>>"
)
#: Changed lines, as a share of the base's, from which they are merged into it.
MERGE_SHARE = 0.25
KEY = ["file", "line_no"]
#: The snapshot stands before the first batch.
SNAPSHOT = -1


def _newest(updates: DataFrame) -> DataFrame:
    """The newest version of each line (``src`` is null unless it holds a source), and all malformed ones."""
    newest = F.struct("version", "src", "dsts")
    malformed = F.when(F.col("line").isNotNull() & (F.col("status") == MALFORMED), F.struct("version", "line", "reason"))
    return classify_lines(updates).groupBy(*KEY).agg(F.max(newest).alias("newest"), F.collect_set(malformed).alias("malformed"))


def _changes(spark: SparkSession, out: str, after: int, upto: int | None) -> DataFrame:
    """The newest state of each line that a batch after ``after`` has touched: ``file, line_no, newest``."""
    rows = read_batches(spark, f"{out}/changes", CHANGE_SCHEMA, None if upto is None else upto + 1, after)
    return rows.groupBy(*KEY).agg(F.max("newest").alias("newest"))


def _current(spark: SparkSession, out: str, base: int, upto: int | None = None) -> DataFrame:
    changes = _changes(spark, out, base, upto)
    rows = spark.read.schema(ADJACENCY_SCHEMA).parquet(batch_folder(f"{out}/base", base))
    kept = rows.join(changes.select(*KEY), KEY, "left_anti")
    return kept.unionByName(changes.select(*KEY, "newest.src", "newest.dsts").where("src is not null"))


def _publish(spark: SparkSession, out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/changes", batch_id)
        base = latest_batch_id(spark, f"{out}/base", before=batch_id)
        changed = read_batches(spark, f"{out}/changes", CHANGE_SCHEMA, batch_id + 1, base).count()
        if changed > MERGE_SHARE * spark.read.parquet(batch_folder(f"{out}/base", base)).count():
            write_batch(_current(spark, out, base, batch_id), f"{out}/base", batch_id)

    return run


def start_link_updates(
    spark: SparkSession, lines: DataFrame, source: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start applying the updates that arrive under ``source`` to the link lines of a first snapshot.

    ``lines`` (``file, line_no, line``) is read when ``out`` is new and parsed once; a stream that
    starts again on the same ``out`` goes on where it stopped.
    """
    if latest_batch_id(spark, f"{out}/base") is None:
        write_batch(parse_link_lines(lines).adjacency.select(*ADJACENCY_COLUMNS), f"{out}/base", SNAPSHOT)
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    newest = _newest(reader.parquet(stream_source(spark, source)))
    writer = newest.writeStream.outputMode("update").foreachBatch(_publish(spark, out)).option("checkpointLocation", f"{out}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_links(spark: SparkSession, out: str) -> DataFrame:
    """The adjacency table after the last finished batch: ``file, line_no, src, dsts``."""
    return _current(spark, out, latest_batch_id(spark, f"{out}/base"))


def malformed_updates(spark: SparkSession, out: str) -> DataFrame:
    """Every malformed update that has arrived: ``file, line_no, version, line, reason``."""
    return read_batches(spark, f"{out}/changes", CHANGE_SCHEMA).select(*KEY, F.explode("malformed").alias("m")).select(*KEY, "m.*").distinct()
