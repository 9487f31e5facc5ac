"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Two documents are linked when their fingerprints differ in at
most ``radius`` bits, and linked documents form groups.

The fingerprints are sharded so that a search needs only the few shards that can
hold an answer: the 64 bits are cut into ``radius + 2`` pieces, and two
fingerprints within the radius agree on at least two whole pieces.  Each shard
holds the fingerprints that agree on one pair of pieces, as a BK-tree.  The trees
grow with the corpus, so they travel to the tasks by shuffle instead of as a
broadcast, and a large shard is split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import components, key_runs, meet_in_buckets, settle, table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a missing text or one without words."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in b.column(1).cast(pa.binary()).to_pylist()),
                               np.uint64, b.num_rows)
            yield pa.record_batch([b.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


class BKTree:
    """Fingerprints under parents, each child filed by its bit distance to the parent."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, int, dict]] = []

    def add(self, bits: int, item: int) -> None:
        new = (bits, item, {})
        if self.nodes:
            at = self.nodes[0]
            while (child := at[2].get(d := (at[0] ^ bits).bit_count())) is not None:
                at = child
            at[2][d] = new
        self.nodes.append(new)

    def near(self, bits: int, radius: int) -> Iterator[int]:
        """Items within ``radius`` bits, following only edges that can lead to one."""
        todo = self.nodes[:1]
        while todo:
            value, item, children = todo.pop()
            d = (value ^ bits).bit_count()
            if d <= radius:
                yield item
            if len(children) <= 2 * radius:
                todo += [c for at, c in children.items() if abs(at - d) <= radius]
            else:
                todo += [children[at] for at in range(d - radius, d + radius + 1) if at in children]


def _link_shards(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in key_runs(batches, ["shard", "first", "second"]):
            bits, ids = (rows[c].to_numpy() for c in ("bits", "id"))
            bits, ids, own = bits.view(np.uint64).tolist(), ids.tolist(), rows["own"].to_numpy().tolist()
            first, second = rows["first"].to_numpy(), rows["second"].to_numpy()
            a, b = [], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                root = list(range(hi - lo))

                def top(i: int) -> int:
                    while root[i] != i:
                        root[i] = i = root[root[i]]
                    return i

                tree, split = BKTree(), first[lo] != second[lo]
                for i in range(lo, hi):
                    if not split or own[i] == first[lo]:
                        if not split:
                            for j in tree.near(bits[i], radius):
                                root[top(i - lo)] = top(j - lo)
                        tree.add(bits[i], i)
                for i in range(lo, hi) if split else ():
                    if own[i] == second[lo]:
                        for j in tree.near(bits[i], radius):
                            root[top(i - lo)] = top(j - lo)
                for i in range(hi - lo):
                    if (t := top(i)) != i:
                        a.append(ids[lo + i])
                        b.append(ids[lo + t])
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
                          block: int = 2000) -> DataFrame:
    """(doc_id, bits, component_id): each document's fingerprint and the smallest doc_id of its group.

    Documents without words (NULL, empty or blank text) share fingerprint 0 and so
    one group.  Rows that share a doc_id share a group.  Rows with a NULL doc_id
    are returned in a group of their own fingerprint's documents.
    """
    prints = settle(fingerprints(docs, shingle_words))
    distinct = settle(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    pieces = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(i) for p in pair for i in p) for pair in combinations(pieces, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = distinct.where("id is not null").select("id", "bits", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("shard"))
    links = meet_in_buckets(shards, "shard", "id", block).select(
        "shard", "first", "second", "own", "bits", "id").mapInArrow(_link_shards(radius), "a long, b long")
    found = components(links).withColumnRenamed("component", "component_id")
    groups = settle(distinct.join(found, "id", "left").select(
        "bits", F.coalesce("component_id", "id").alias("component_id")))
    return prints.join(groups, "bits", "left").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group, the one with the smallest doc_id; all columns stay as they are.

    Every row is numbered, so repeated rows and rows with a NULL doc_id are copies like any other,
    and different texts under one doc_id stay apart.
    """
    rows = settle(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, radius)
    grouped = settle(groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row"))
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    extra = settle(grouped.select("row").join(first.select("first.row"), "row", "left_anti"))
    return rows.join(extra, "row", "left_anti").select("doc.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: doc_id, fingerprint (16 hex digits), component_id."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
