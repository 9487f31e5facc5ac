"""Near-duplicate embeddings: iterative quantisation, multi-index Hamming tables, exact reranking.

Rotations learned from a bounded sample turn vectors into balanced binary codes.  The codes are
cut into chunks, one per table; vectors that agree on a chunk meet in a bucket, where
their cosine is computed from the original vectors in double precision.

Chunks have about as many bits as it takes to give each vector a bucket of its own, so buckets stay small as the
table grows; the number of tables follows from the wanted recall.  Equal vectors are compared once, and a
pair that meets in several tables is counted in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import components, draw, key_runs, meet_in_buckets, settle, table

MIN_COSINE = 0.98
SAMPLE_VECTORS = 5000
RECALL = 0.998  # expected for a pair exactly at the threshold; closer pairs are found more surely
BLOCK = 1000


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """Iterative quantisation: the rotation that brings unit vectors close to the corners of a cube."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    spread = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(steps):
        u, _, vt = np.linalg.svd(spread.T @ np.where(spread @ turn > 0, 1.0, -1.0))
        turn = u @ vt
    return axes @ turn


def _as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash_chunks(rotations: np.ndarray, tables: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            codes = _as_matrix(pa.chunked_array([b.column(3)])) @ rotations > 0
            keys = codes[:, :tables * bits].reshape(b.num_rows, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
            offsets = np.arange(0, keys.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                                             ["label", "id", "copies", "vector", "chunks"])

    return run


def _compare(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in key_runs(batches, ["bucket", "first", "second"]):
            x = _as_matrix(rows["vector"])
            chunks = rows["chunks"].combine_chunks().flatten().to_numpy().reshape(len(x), -1)
            ids, copies, own, first, second, tables = (
                rows[c].to_numpy() for c in ("id", "copies", "own", "first", "second", "number"))
            out = []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                near = x[lo:hi] @ x[lo:hi].T >= min_cosine
                np.fill_diagonal(near, False)
                if first[lo] != second[lo]:
                    near &= own[lo:hi, None] != own[None, lo:hi]
                if not near.any():
                    continue
                for t in range(tables[lo]):  # pairs that an earlier table has found already
                    near &= chunks[lo:hi, t, None] != chunks[None, lo:hi, t]
                at = np.flatnonzero(near.any(1))
                root = np.arange(hi - lo)
                while True:  # the smallest linked position, until nothing changes
                    low = np.minimum(root, np.where(near, root[None, :], hi - lo).min(1))
                    low = low[low]
                    if (low == root).all():
                        break
                    root = low
                out.append((ids[lo + at], near[at] @ copies[lo:hi], ids[lo + root[at]]))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["id", "links", "other"])

    return run


def _link_members(members: DataFrame, min_cosine: float, sample: int) -> DataFrame:
    """(label, same, vector, n_links, component_id) of the distinct vectors among ``members``, which all have one length."""
    distinct = settle(members.groupBy("label", "same", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    drawn = draw(distinct, "id", sample).select("vector").toArrow()
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    bits = min(62, max(4, math.ceil(math.log2(most + 1))))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - agree))
    x = _as_matrix(drawn["vector"])
    rotations = np.concatenate([learn_rotation(x, seed) for seed in range(-(-tables * bits // x.shape[1]))], 1)
    kinds = dict(distinct.dtypes)
    coded = distinct.select("label", "id", "copies", "vector").mapInArrow(
        _hash_chunks(rotations, tables, bits), f"label {kinds['label']}, id long, copies long, vector {kinds['vector']}, chunks array<long>")
    buckets = settle(coded).select("label", "id", "copies", "vector", "chunks", F.posexplode("chunks").alias("number", "chunk")).select(
        F.xxhash64("label", "number", "chunk").alias("bucket"), "id", "copies", "vector", "chunks", "number")
    found = settle(meet_in_buckets(buckets, "bucket", "id", BLOCK).mapInArrow(_compare(min_cosine), "id long, links long, other long"))
    return settle(distinct.select("label", "same", "vector", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))), "id", "left").select(
        "label", "same", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))


def link_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: vectors of one label and length with a cosine of ``min_cosine`` or more are linked.

    Rows with a NULL label, and vectors that are NULL, empty, zero or hold NULL or non-finite components, link with nothing.
    """
    rows = rows.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("vector", lambda v: v != 0)
    usable = rows.where(F.col("label").isNotNull() & finite & F.col("vec_id").isNotNull())
    nothing = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    placed = []
    for size in sizes:  # each length has rotations of its own
        members = settle(usable.where(F.size("vector") == size["size"]).select("label", "vec_id", F.xxhash64("vector").alias("same"), "vector"))
        placed.append(members.join(_link_members(members, min_cosine, sample), ["label", "same", "vector"]).select(
            "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))
    if not placed:
        return nothing
    found = settle(reduce(DataFrame.union, placed))
    return found.union(nothing.join(found.select("vec_id"), "vec_id", "left_anti"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, within each label."""
    return link_vectors(table(spark, data_dir, "embeddings"))
