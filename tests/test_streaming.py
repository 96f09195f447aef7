"""Streaming jobs: each line or request counted once across batches and restarts."""

from __future__ import annotations

import os

from linkrank.plans import jobs
from linkrank.session import setting
from linkrank.streaming.requests import ANSWER_SCHEMA, read_answers, start_request_stream


def split_into_files(spark, source, folder, parts, seed=3):
    """Write ``source`` rows as ``parts`` single Parquet files holding random shares of the lines."""
    df = spark.read.parquet(source)
    pieces = df.randomSplit([1.0] * parts, seed)
    files = []
    for i, piece in enumerate(pieces):
        target = os.path.join(folder, f"part{i:02d}")
        piece.coalesce(1).write.parquet(target)
        (name,) = [n for n in os.listdir(target) if n.endswith(".parquet")]
        files.append(os.path.join(target, name))
    return files


def rows(df, *cols):
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect())


def test_request_stream_answers_each_request_once(spark, tiny_tables, tmp_path):
    requests = spark.read.parquet(f"{tiny_tables}/search_requests.parquet")
    folder = tmp_path / "requests"
    # the same batch delivered twice: every request arrives again later
    requests.write.parquet(str(folder))
    out = str(tmp_path / "answers")
    graph = jobs.link_graph(spark, tiny_tables)
    start_request_stream(spark, str(folder), graph, out).awaitTermination()
    requests.write.mode("append").parquet(str(folder))
    start_request_stream(spark, str(folder), graph, out).awaitTermination()
    got = read_answers(spark, out)
    want = jobs.batch_topic_search(spark, tiny_tables)
    cols = ("request_id", "term", "id", "title", "score", "rank")
    assert rows(got, *cols) == rows(want, *cols)


def test_few_requests_take_few_tasks(spark, tiny_tables, tmp_path, monkeypatch):
    planned = []

    def answer(graph, requests, k):
        planned.append((requests.sparkSession.conf.get("spark.sql.adaptive.enabled"), requests.count()))
        return spark.createDataFrame([], ANSWER_SCHEMA)

    monkeypatch.setattr("linkrank.streaming.requests.batch_topic_search", answer)
    requests = spark.read.parquet(f"{tiny_tables}/search_requests.parquet")
    cores = spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.shuffle.partitions", str(5 * cores)):
        graph = jobs.link_graph(spark, tiny_tables)
        start_request_stream(spark, f"{tiny_tables}/search_requests.parquet", graph, str(tmp_path)).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(5 * cores)
    assert planned == [("true", requests.select("request_id").distinct().count())]
    parts = [name for name in os.listdir(tmp_path / "_checkpoint" / "state" / "0") if name.isdigit()]
    assert len(parts) == cores
