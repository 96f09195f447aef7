"""Near-duplicate vectors by cosine, through randomly rotated binary codes.

Each vector is normalised and turned by two or more random rotations; the signs of
the turned vector are its code, and how far code and vector agree is stored as its
correction factor.  Vectors whose codes agree on a run of bits meet in a bucket; the
number of runs follows from ``MISS``, the chance that two vectors right at the
threshold never meet.  Only codes travel to all buckets.  A vector follows to those
where its code is within ``SPREAD`` standard deviations of one that it hasn't met in
an earlier run.  There, code and correction factor give an unbiased estimate of each
cosine and a bound on its error: only pairs whose bound reaches the threshold are
computed exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components, merge_labels
from linkrank.llm.parts import deal_pairs
from linkrank.session import Scratch

MISS = 1e-4
BUCKET = 128  # vectors that an average bucket holds
TASK = 8192  # vectors of one bucket that one task compares
SPREAD = 5.0
STRIP = 512
_CODED = "id long, copies long, dim int, vector array<double>, code binary, factor double, keys array<long>"


def _rotation(dim: int, bits: int) -> np.ndarray:
    """Random rotations side by side, enough for ``bits`` columns, scaled to keep lengths."""
    rng = np.random.default_rng(dim)
    turns = max(2, -(-bits // dim))
    return np.hstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(turns)]) / math.sqrt(turns)


def runs_of_bits(n: int, least: float) -> tuple[int, int]:
    """Bits in a run, and how many runs, for ``n`` vectors and a cosine of ``least``."""
    bits = min(40, max(3, round(math.log2(max(n, 1) / BUCKET))))
    same = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-same))


def _keys(signs: np.ndarray, bits: int, runs: int) -> np.ndarray:
    """One integer for each vector and run, from its code."""
    return signs[:, : bits * runs].reshape(len(signs), runs, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _bits(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    """The first ``width`` bits of each code, a row each."""
    return np.unpackbits(np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1), axis=1)[:, :width]


def _pairs(scores: np.ndarray, floor: np.ndarray | float, at: int, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a strip's rows, from ``at`` on, with later ones whose score reaches the floor.

    Where a task holds two parts of a bucket, only pairs across them count.
    """
    a, b = np.nonzero(scores >= floor)
    a, b = a + at, b + at
    fit = (b > a) & ((part[a] != part[b]) if part.min() != part.max() else True)
    a, b = a[fit], b[fit]
    for some in range(0, len(a), 1 << 17):
        yield a[some : some + (1 << 17)], b[some : some + (1 << 17)]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vec_id, embedding``.

    Two vectors are linked when their cosine is at least ``least`` (above 0).
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the vector with that id.
    Vectors that are null, empty, zero, or hold null or non-finite numbers are linked with
    nothing, and so are vectors of different lengths.  Equal vectors are linked.
    Rows with equal ids are vectors of their own.  One without an id is linked and counted
    like others, but names no component: where no linked vector has an id,
    ``component_id`` is null and all are kept.  Other columns are left aside.
    """
    scratch = Scratch()
    vector = F.col("embedding").cast("array<double>")
    sound = F.size("embedding") > 0
    sound &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, vector).alias("vector"))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    classes = scratch.cut(classes.withColumn("id", F.monotonically_increasing_id()))
    bits, runs = runs_of_bits(classes.count(), least)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths, offsets, values = lists.value_lengths().to_numpy(), lists.offsets.to_numpy(), lists.values.to_numpy()
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                unit = values[offsets[own][:, None] + np.arange(dim)]
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                turned = unit @ _rotation(dim, bits * runs)
                signs = turned > 0
                columns = [
                    batch.column("id").take(pa.array(own)),
                    batch.column("copies").take(pa.array(own)),
                    pa.array(np.full(len(own), dim, np.int32)),
                    pa.FixedSizeListArray.from_arrays(pa.array(unit.ravel()), int(dim)).cast(pa.list_(pa.float64())),
                    pa.array([x.tobytes() for x in np.packbits(signs, axis=1)], pa.binary()),
                    pa.array(np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])),
                    pa.FixedSizeListArray.from_arrays(pa.array(_keys(signs, bits, runs).ravel()), runs).cast(pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "dim", "vector", "code", "factor", "keys"])

    def compare_codes(key: tuple, table: pa.Table) -> pa.Table:
        """The vectors of a bucket whose code is near one that they meet here first."""
        run, dim = key[0].as_py(), key[1].as_py()
        part = table.column("part").to_numpy()
        n, width = len(part), _rotation(dim, bits * runs).shape[1]
        signs = _bits(table.column("code"), width)
        keys, codes = _keys(signs, bits, runs)[:, :run], signs.astype(np.float32) * 2 - 1
        # Each bit differs with the chance angle / pi.
        differ = math.acos(least) / math.pi
        floor = width - 2 * (width * differ + SPREAD * math.sqrt(width * differ * (1 - differ)))
        near = np.zeros(n, bool)
        for at in range(0, n, STRIP):
            for x, y in _pairs(codes[at : at + STRIP] @ codes[at:].T, floor, at, part):
                new = ~(keys[x] == keys[y]).any(axis=1)
                near[x[new]] = near[y[new]] = True
        return table.select(["id", "run", "dim", "key", "part", "pair"]).filter(pa.array(near))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        run, dim = key[0].as_py(), key[1].as_py()
        ids, copies, part = (table.column(c).to_numpy() for c in ("id", "copies", "part"))
        n = len(ids)
        unit = table.column("vector").chunk(0).flatten().to_numpy().reshape(n, dim)
        turned = (unit @ _rotation(dim, bits * runs)).astype(np.float32)
        width = turned.shape[1]
        signs = _bits(table.column("code"), width)
        keys = _keys(signs, bits, runs)[:, :run]
        factor = table.column("factor").to_numpy()
        codes = (signs.astype(np.float32) * 2 - 1) / math.sqrt(width)
        # With cosine c, the estimate is off by at most sqrt(1 - c^2) times the tangent between code and vector.
        bound = least - np.sqrt(np.maximum(0, 1 - factor**2)) / factor * math.sqrt(max(0, 1 - least**2)) - 1e-5
        floor = (bound * factor).astype(np.float32)[:, None]
        labels, links = np.arange(n), np.zeros(n, np.int64)
        for at in range(0, n, STRIP):
            for x, y in _pairs(codes[at : at + STRIP] @ turned[at:].T, floor[at : at + STRIP], at, part):
                hit = np.einsum("ij,ij->i", unit[x], unit[y]) >= least
                x, y = x[hit], y[hit]
                new = ~(keys[x] == keys[y]).any(axis=1)  # else an earlier run has counted the pair
                np.add.at(links, x[new], copies[y[new]])
                np.add.at(links, y[new], copies[x[new]])
                for i in np.unique(x):
                    merge_labels(labels, np.append(y[x == i], i))
        met = np.flatnonzero((links > 0) | (labels != np.arange(n)))
        return pa.table({"id": ids[met], "links": links[met], "least": ids[labels[met]]})

    coded = scratch.cut(classes.select("id", "copies", "vector").mapInArrow(encode, _CODED))
    met = coded.select("id", "dim", "code", F.posexplode("keys").alias("run", "key"), F.lit(1).alias("one"))
    bucket = ["run", "dim", "key", "pair"]
    dealt = deal_pairs(met, bucket[:3], "id", "one", TASK)
    near = dealt.groupBy(bucket).applyInArrow(compare_codes, "id long, run int, dim int, key long, part long, pair long")
    whole = near.join(coded.select("id", "copies", "vector", "code", "factor"), "id")
    found = scratch.cut(whole.groupBy(bucket).applyInArrow(compare, "id long, links long, least long"))
    components = connected_components(found.select("id", "least"))
    linked = classes.select("id", "least_id").join(components, "id")
    named = linked.groupBy("component_id").agg(F.min("least_id").alias("name"))
    of_class = scratch.cut(found.groupBy("id").agg(F.sum("links").alias("links")).join(linked.join(named, "component_id").select("id", "name"), "id"))
    scratch.close(classes, of_class)
    links = F.coalesce("links", F.lit(0).cast("long")) + F.coalesce(F.col("copies") - 1, F.lit(0).cast("long"))
    joined = rows.join(classes.join(of_class, "id", "left"), "vector", "left")
    result = joined.select("vec_id", links.alias("n_links"), F.coalesce("name", "least_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
