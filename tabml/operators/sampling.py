"""Deterministic samples, splits and folds.

Every shuffle is an order by a seeded hash of the id (ties by id), so results
do not depend on partitioning and can be recomputed in any SQL engine.  Ranks
in that order come from bucketed running totals (``global_rank``), never from
a window over the whole table.  Splits and folds need only the few rows at which
a part begins (``rows_at_ranks``): every row then finds its part by itself.
"""

from __future__ import annotations

import bisect
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.hashing import seeded_hash
from tabml.operators.ordered import global_rank
from tabml.sources.survey import ID


# Hashes have 32 bits; rows are first counted by the leading ones.
HASH_BITS, LEADING_BITS = 32, 12


def hash_name(seed: int = 42) -> str:
    """The column in which rows can bring their seeded hash along."""
    return f"_hash_{seed}"


def with_hash(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Add the seeded hash of the id, so that a stored table holds it and splits needn't compute it again."""
    return rows.withColumn(hash_name(seed), seeded_hash(ID, seed))


def _hash_of(rows: DataFrame, seed: int) -> Column:
    return F.col(hash_name(seed)) if hash_name(seed) in rows.columns else seeded_hash(ID, seed)


def rows_at_ranks(rows: DataFrame, ranks: dict, group: Column, seed: int) -> dict[object, list[tuple[int, int]]]:
    """Per group, the (seeded hash, id) at the wanted zero-based ranks in that order; ranks beyond its rows are left out.

    One aggregate counts the rows by the first bits of their hash. Only rows that share these bits with a wanted one are ordered.
    """
    keyed = rows.select(group.alias("_c"), F.coalesce(_hash_of(rows, seed), F.lit(0)).alias("_h"), F.col(ID).alias("_id")).withColumn(
        "_b", F.shiftright("_h", HASH_BITS - LEADING_BITS))
    sizes: dict[object, list[tuple[int, int]]] = {}
    for r in keyed.groupBy("_c", "_b").count().orderBy("_b").collect():
        sizes.setdefault(r["_c"], []).append((r["_b"], r["count"]))
    wanted = []
    for c, found in sizes.items():
        ends = list(itertools.accumulate(n for _, n in found))
        for rank in ranks.get(c, []):
            if rank < ends[-1]:
                i = bisect.bisect_right(ends, rank)
                wanted.append((c, found[i][0], rank - ends[i] + found[i][1] + 1))
    if not wanted:
        return {}
    places = rows.sparkSession.createDataFrame(wanted, keyed.select("_c", "_b").withColumn("_r", F.lit(1)).schema)
    near = keyed.join(F.broadcast(places.select("_c", "_b").distinct()), ["_c", "_b"])
    ranked = near.withColumn("_r", F.row_number().over(Window.partitionBy("_c", "_b").orderBy("_h", "_id")))
    at: dict[object, list[tuple[int, int]]] = {}
    for r in ranked.join(F.broadcast(places), ["_c", "_b", "_r"]).collect():
        at.setdefault(r["_c"], []).append((r["_h"], r["_id"]))
    return {c: sorted(found) for c, found in at.items()}


def parts_begun(starts: list[tuple[int, int]]) -> Column:
    """How many of the ``starts``, as (seeded hash, id), come before a row, whose hash is in ``_h``, or are that row."""
    h = F.col("_h")
    return sum((F.coalesce((h > at) | ((h == at) & (F.col(ID) >= first)), F.lit(False)).cast("int") for at, first in starts), F.lit(0))


def id_ranked(rows: DataFrame, name: str = "rank") -> DataFrame:
    """Add a zero-based rank by id."""
    return global_rank(rows, [ID], None, name)


def stride_sample(rows: DataFrame, every: int = 50) -> DataFrame:
    """Rows whose zero-based rank by id is a multiple of ``every``: (id, rank)."""
    return id_ranked(rows.select(ID)).filter(F.col("rank") % every == 0)


def first_by_hash(rows: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """The first min(n, N) rows by (seeded hash, id): a sample without replacement."""
    return rows.withColumn("_h", seeded_hash(ID, seed)).orderBy("_h", ID).limit(n).drop("_h")


def holdout_parts(rows: DataFrame, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``part``: the first max(1, ⌊share·N⌋) rows by hash are 'validation'.  Ids are unique; no row is shuffled."""
    cut = max(1, int(share * rows.count()))
    starts = rows_at_ranks(rows, {0: [cut]}, F.lit(0), seed).get(0, [])
    part = F.when(parts_begun(starts) == 0, "validation").otherwise("train")
    return rows.withColumn("_h", _hash_of(rows, seed)).withColumn("part", part).drop("_h")


def fold_starts(size: int, k: int) -> list[int]:
    """The zero-based ranks at which parts 1..k-1 begin when ``size`` rows are cut into k parts, the first (size mod k) one row longer."""
    q, longer = divmod(size, k)
    return [j * q + min(j, longer) for j in range(1, k)]


def stratified_folds(rows: DataFrame, label: str = "y", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``: within each class, rows by hash cut in order into k parts.

    Ids are unique; rows without a class are left out.  No row is shuffled.
    """
    sizes = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    starts = rows_at_ranks(rows, {c: fold_starts(n, k) for c, n in sizes.items()}, F.col(label), seed)
    fold = F.lit(0)
    for c, at in starts.items():
        fold = F.when(F.col(label) == c, parts_begun(at)).otherwise(fold)
    return rows.where(F.col(label).isNotNull()).withColumn("_h", _hash_of(rows, seed)).withColumn("fold", fold.cast("int")).drop("_h")
