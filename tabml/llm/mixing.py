"""Mixing sources to target weights by Pfair scheduling.

The documents of each source are cut into blocks.  Time runs in slots of one block;
the k-th block of a source with weight w may not run before slot floor((k-1)/w) and
must have run by slot ceil(k/w).  Earliest deadline first then keeps every source
within less than one block of its share at every moment.

Releases and deadlines follow from the exact weights, so the bound holds however many blocks
there are.  One task works through the slots and holds one block of each source at a
time.  When a source runs out, the others share its slots by their weights: no document is lost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.common import row_key, settle, table

BLOCK_DOCS = 16
BATCH_SLOTS = 100_000
WHOLE = 1 << 60  # weights are whole parts of this, too fine for their rounding to add up


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[tuple[str, int]]:
    """(source, block) of each slot in turn, by earliest deadline first among the released blocks."""
    done = dict.fromkeys(blocks, 0)
    left = set(blocks)
    while left:
        whole = sum(weights[s] for s in left)
        share = {s: max(1, int(weights[s] / whole * WHOLE)) if whole else 1 for s in left}
        total = sum(share.values())
        waiting = [(0, -(-total // n), s, 1) for s, n in share.items()]  # release, deadline, source, block
        heapq.heapify(waiting)
        ready: list[tuple[int, str, int]] = []
        now = 0
        while len(left) == len(share):
            while waiting and waiting[0][0] <= now:
                _, deadline, s, k = heapq.heappop(waiting)
                heapq.heappush(ready, (deadline, s, k))
            _, s, k = heapq.heappop(ready)
            yield s, done[s]
            now += 1
            done[s] += 1
            if done[s] == blocks[s]:
                left.remove(s)
            heapq.heappush(waiting, (k * total // share[s], -(-(k + 1) * total // share[s]), s, k + 1))


def _slots(blocks: Mapping[str, int], weights: Mapping[str, float], at_once: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            plan, start = schedule(blocks, weights), 0
            while part := list(islice(plan, at_once)):
                sources, numbers = zip(*part)
                yield pa.record_batch([pa.array(sources, pa.string()), pa.array(numbers, pa.int64()),
                                       pa.array(range(start, start + len(part)), pa.int64())], ["source", "block", "slot"])
                start += len(part)

    return run


def numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, source, number): the documents of each source in a seeded random order, counted from 0.

    Rows are ranged by (source, hash), so a large source spreads over many tasks; each
    task counts its own rows and adds what lies before it.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                        F.xxhash64("doc_id", F.lit(7)).alias("order"))
    ranged = keyed.repartitionByRange("source", "order", "doc_id").sortWithinPartitions("source", "order", "doc_id")
    ranged = settle(ranged.withColumn("row", F.monotonically_increasing_id()).drop("order"))
    part = F.shiftright("row", 33).alias("part")
    parts = ranged.groupBy("source", part).agg(F.count("*").alias("rows"), F.min("row").alias("first")).collect()
    before: dict[str, int] = {}
    offsets = []
    for p in sorted(parts, key=lambda p: (p["source"], p["part"])):  # one row per source and task
        offsets.append((p["source"], p["part"], before.get(p["source"], 0) - p["first"]))
        before[p["source"]] = before.get(p["source"], 0) + p["rows"]
    known = docs.sparkSession.createDataFrame(offsets, "source string, part long, shift long")
    return ranged.withColumn("part", part).join(F.broadcast(known), ["source", "part"]).select(
        "doc_id", "source", (F.col("row") + F.col("shift")).alias("number"))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, block: int = BLOCK_DOCS,
        slots: int = BATCH_SLOTS) -> DataFrame:
    """(doc_id, source, block, position): the place of every document in the mixed order.

    ``weights`` gives each source's share of the mix.  Without it sources are weighted by the
    square root of their document counts, which lifts small sources.  A source without a
    weight gets the smallest one.  NULL counts as a source named "".  Read in the order of
    ``position``, every prefix holds the sources in their target shares, as long as they last.
    The schedule is written ``slots`` slots at a time.
    """
    rows = settle(numbered(docs))
    counts = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count("*").alias("n")).collect()}
    if weights is None:
        weights = {s: n ** 0.5 for s, n in counts.items()}
    wanted = {s: weights.get(s, min(weights.values())) for s in counts}
    plan = settle(docs.sparkSession.range(0, 1, 1, 1).mapInArrow(
        _slots({s: -(-n // block) for s, n in counts.items()}, wanted, slots), "source string, block long, slot long"))
    placed = rows.withColumn("block", F.floor(F.col("number") / block)).join(plan, ["source", "block"])
    return placed.select("doc_id", "source", "block", (F.col("slot") * block + F.col("number") % block).alias("position"))


def mixed_documents(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The documents with their ``position`` in the mix, called ``mix_position`` if they have a column ``position`` already.

    Rows are told apart by id and text, so those without an id have a place too; rows equal in both share one.
    """
    name = "mix_position" if "position" in docs.columns else "position"
    order = settle(mix(docs.select(row_key().alias("doc_id"), "source"), weights).groupBy(F.col("doc_id").alias("_key")).agg(
        F.min("position").alias("_position")))
    return docs.join(order.hint("shuffle_hash"), row_key() == order["_key"], "left").select(*[docs[c] for c in docs.columns], order["_position"].alias(name))


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that weights sources by the square root of their size."""
    return mix(table(spark, data_dir, "documents"))
