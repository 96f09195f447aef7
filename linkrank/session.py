"""Session helpers: where lineage cuts and streaming state live.

Iterative jobs (HITS) and streaming jobs need a folder that every executor
can reach.  The folder is the one the cluster names in
``spark.checkpoint.dir`` (or the one already set on the SparkContext); the
library never invents a machine-local folder of its own.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or raise if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all "
        "executors (for example on HDFS or object storage)"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the checkpoint folder for one job's own files."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkrank-{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path for files that are removed when the Python process ends."""
    path = scratch_path(spark, purpose)
    _AT_EXIT[path] = spark
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The table survives the loss of any executor (unlike a local checkpoint),
    is computed by exactly one job (an RDD checkpoint of an uncached plan
    computes it twice), and gives the planner true sizes for later joins.
    It is removed when the Python process ends, as results may read it until then.
    """
    return _write(df, _AT_EXIT)


def _write(df: DataFrame, made: dict[str, SparkSession], reader: SparkSession | None = None) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    made[path] = spark
    with _shuffles_removed(spark):
        df.write.parquet(path)
    return (reader or spark).read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run jobs under another value of a session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _shuffles_removed(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let Spark delete a job's shuffle files when it ends: its result is a table, and nothing reads them again."""
    return setting(spark, SHUFFLE_CLEANUP, "true")


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made, on whatever file system holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


class Scratch:
    """Tables that one job needs only for a while, such as the vectors of earlier rounds.

    ``cut`` materialises a frame, to be read by the session ``reader`` if given;
    ``close`` deletes every table made so far
    except those behind the frames named in ``keep``, which live on until the
    process ends.
    """

    def __init__(self) -> None:
        self._made: list[tuple[str, DataFrame]] = []

    def cut(self, df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
        made: dict[str, SparkSession] = {}
        try:
            frame = _write(df, made, reader)
        finally:
            # A job that fails half-way leaves nothing behind either.
            _AT_EXIT.update(made)
        self._made += [(path, frame) for path in made]
        return frame

    def close(self, *keep: DataFrame) -> None:
        for path, frame in self._made:
            if not any(frame is kept for kept in keep):
                _remove(_AT_EXIT.pop(path), path)
        self._made = []


_AT_EXIT: dict[str, SparkSession] = {}


@atexit.register
def _remove_at_exit() -> None:
    for path, spark in _AT_EXIT.items():
        # The session may have ended first, and its JVM with it.
        with contextlib.suppress(Exception):
            _remove(spark, path)
