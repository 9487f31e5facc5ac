"""Compressing vectors to short codes by product quantisation in exact integer arithmetic.

Components become integers, and each vector is cut into equal parts with a codebook of their own.
Every round assigns each part to the nearest entry of its codebook and moves the entries to the
floored means of their parts.  All distances are exact, so codes and codebooks don't depend on
how the rows are partitioned or on the BLAS library: integers are broken into limbs so small that
a float64 matrix product of two limbs stays below 2^53, and the products are recombined in int64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import settle, table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
_BLOCK = 2048  # rows whose distances are held at once
_SALTS = 32

# For each vector length: one codebook per part, each an int64 matrix (entry, position within the part).
Codebooks = dict[int, list[np.ndarray]]


def limbs(x: np.ndarray, width: int) -> tuple[list[np.ndarray], int]:
    """Float64 matrices and a number of bits with x = sum of limb i shifted left by i times the bits.

    The products of two limbs, summed over ``width`` positions, stay below 2^53.
    """
    bits = (53 - width.bit_length()) // 2
    out = []
    while int(np.abs(x).max(initial=0)) >> bits:
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)], bits


def exact_dots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The int64 dot products of the rows of two integer matrices, computed with float64 BLAS."""
    left, bits = limbs(x, x.shape[1])
    right, _ = limbs(y, x.shape[1])
    out = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            product = (a @ b.T).astype(np.int64)
            out += product << (bits * (i + j)) if i + j else product
    return out


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the nearest entry (the first of equally near ones) and its squared distance."""
    picks, errors = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
    norms = (book * book).sum(1)
    for at in range(0, len(x), _BLOCK):
        rows = x[at:at + _BLOCK]
        far = exact_dots(rows, book)
        far *= -2
        far += norms
        far += (rows * rows).sum(1)[:, None]
        best = far.argmin(1)
        picks[at:at + _BLOCK], errors[at:at + _BLOCK] = best, far[np.arange(len(rows)), best]
    return picks, errors


def _integers(vectors: pa.Array, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the length, the rows' positions and their integer components, padded to whole parts.

    Components are held within bounds that keep the squared distance of two vectors below 2^63.
    """
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = flat.reshape(len(rows), size) if len(rows) == len(sizes) else flat[starts[rows][:, None] + np.arange(size)]
        limit = isqrt((2**63 - 1) // (4 * max(1, int(size))))
        whole = np.zeros((len(rows), -(-int(size) // PARTS) * PARTS), np.int64)
        whole[:, :size] = np.clip(np.floor(x * scale), -limit, limit)
        yield int(size), rows, whole


def _parts(x: np.ndarray) -> list[np.ndarray]:
    return np.split(x, PARTS, axis=1)


def _sums(books: Codebooks, scale: int):
    """Per task: how many parts each entry has, and their components' sums, by position in the flattened codebooks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {size: [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in book] for size, book in books.items()}
        for batch in batches:
            for size, _, x in _integers(batch.column(0), scale):
                for part, book, into in zip(_parts(x), books[size], total[size]):
                    picks, _ = nearest(part, book)
                    order = np.argsort(picks, kind="stable")
                    used, first = np.unique(picks[order], return_index=True)
                    into[used, 0] += np.bincount(picks, minlength=len(book))[used]
                    if part.shape[1]:
                        into[used, 1:] += np.add.reduceat(part[order], first, axis=0)
        for size, sums in total.items():
            flat = np.concatenate([s.ravel() for s in sums])
            at = np.flatnonzero(flat)
            yield pa.record_batch([pa.array(np.full(len(at), size, np.int32)), pa.array(at), pa.array(flat[at])], ["size", "slot", "total"])

    return run


def _moved(books: Codebooks, sums: pa.Table) -> Codebooks:
    """Each entry at the floored mean of its parts; entries without parts stay."""
    sizes, slots, totals = (sums[c].to_numpy() for c in ("size", "slot", "total"))
    out = {}
    for size, book in books.items():
        flat = np.zeros(sum(len(b) * (b.shape[1] + 1) for b in book), np.int64)
        mine = sizes == size
        flat[slots[mine]] = totals[mine]
        moved, at = [], 0
        for b in book:
            seen = flat[at:at + len(b) * (b.shape[1] + 1)].reshape(len(b), -1)
            at += seen.size
            moved.append(np.where(seen[:, :1] > 0, seen[:, 1:] // np.maximum(seen[:, :1], 1), b))
        out[size] = moved
    return out


def usable(rows: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is neither NULL nor holds NULL or non-finite components."""
    return rows.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)))


def learn_codebooks(rows: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """Codebooks for the vectors of each length among usable ``rows``; they start from the smallest ``vec_id``s.

    Every round reads all rows and brings one sum per codebook component to the driver.
    """
    books: Codebooks = {}
    for length in sorted(r[0] for r in rows.select(F.size("embedding")).distinct().collect()):
        first = rows.where(F.size("embedding") == length).select("vec_id", "embedding").orderBy(
            F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
        (_, _, x), = _integers(first["embedding"].combine_chunks(), scale)
        books[length] = _parts(x)
    for _ in range(rounds if books else 0):
        sums = rows.select("embedding").mapInArrow(_sums(books, scale), "size int, slot long, total long")
        books = _moved(books, sums.groupBy("size", "slot").agg(F.sum("total").alias("total")).toArrow())
    return books


def codebook_hash(book: list[np.ndarray]) -> str:
    """The SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(v) for part in book for v in part.ravel().tolist()).encode()).hexdigest()


def encode(rows: DataFrame, books: Codebooks, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) of usable ``rows``: two hex digits per part, and the squared distance."""
    hashes = {size: codebook_hash(book) for size, book in books.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, errors, names = np.zeros(b.num_rows, "S8"), np.zeros(b.num_rows, np.int64), np.empty(b.num_rows, object)
            for size, at, x in _integers(b.column(2), scale):
                found = [nearest(part, book) for part, book in zip(_parts(x), books[size])]
                digits = np.stack([picks for picks, _ in found], 1).astype(np.uint8).tobytes().hex().encode()
                codes[at], errors[at], names[at] = np.frombuffer(digits, "S8"), sum(e for _, e in found), hashes[size]
            yield pa.record_batch([b.column(0), b.column(1), pa.array(codes.astype(str).tolist(), pa.string()), pa.array(errors), pa.array(names, pa.string())],
                                  ["vec_id", "label", "code", "error", "codebooks_sha256"])

    kinds = dict(rows.dtypes)
    return rows.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long, codebooks_sha256 string")


def compress(rows: DataFrame) -> DataFrame:
    """Codes of all vectors, with each one's error and the error of all vectors of its label together.

    Left out are rows whose vector is NULL or holds NULL or non-finite components.  Vectors of different
    lengths have codebooks of their own; a length that can't be cut into equal parts is filled up with zeros.
    Repeated rows and ids each count; rows without a label are one group.  A label's error too large for a
    long is NULL.
    """
    rows = usable(rows.select("vec_id", "label", "embedding"))
    coded = settle(encode(rows, learn_codebooks(rows)))
    # A label can hold many rows: they are spread over salts, and the few sums are copied to each.
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).select(
        F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    meets = F.col("label").eqNullSafe(F.col("of")) & (F.pmod(F.xxhash64("vec_id", "code"), F.lit(_SALTS)) == F.col("salt"))
    return coded.join(totals, meets).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(table(spark, data_dir, "embeddings"))
