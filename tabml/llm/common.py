"""Shared steps: written intermediates, runs of equal keys, split buckets, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.sources.outputs import new_work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read, and gives Spark
    the true size of the rows for its choice of joins.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc: str = "") -> Column:
    """Tells documents apart by id and text, so that a missing or repeated doc_id does no harm."""
    return F.xxhash64(f"{doc}doc_id", f"{doc}text")


def draw(rows: DataFrame, row_id: str, n: int) -> DataFrame:
    """At most ``n`` rows for training, those with the smallest hashes of ``row_id``.

    Only hashes low enough to hold about twice ``n`` rows are sorted, so tasks send little however many there are.
    """
    share = min(1.0, 2 * n / max(1, rows.count()))
    order = F.xxhash64(row_id)
    return rows.where(order <= F.lit(min((1 << 63) - 1, int((2 * share - 1) * 2.0 ** 63)))).orderBy(order, row_id).limit(n)


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by integer ``keys``: tables of whole runs of equal keys, with the bounds of the runs."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        if rest and all(new[k][new.num_rows - 1].equals(rest[0][k][0]) for k in keys):
            rest.append(new)
            continue
        rows = pa.concat_tables([*rest, new])
        bounds = _bounds(rows, keys)
        last = int(bounds[-2])
        if last:
            yield rows.slice(0, last), bounds[:-1]
        rest = [rows.slice(last)]
    if rest:
        rows = pa.concat_tables(rest)
        yield rows, _bounds(rows, keys)


def _bounds(rows: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(rows.num_rows - 1, bool)
    for k in keys:
        col = rows[k].to_numpy()
        change |= col[1:] != col[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [rows.num_rows]])


def meet_in_buckets(rows: DataFrame, bucket: str, row_id: str, block: int) -> DataFrame:
    """Deal the rows of each bucket into groups in which every two of them meet exactly once.

    A bucket of more than ``block`` rows is cut into blocks, and each pair of
    blocks becomes a group of its own, so no task holds a whole large bucket.
    Adds ``own`` (the row's block), ``first`` and ``second`` (the group's blocks):
    in a group of two blocks only rows of different blocks are to be compared.
    Buckets of a single row are left out.  The result is sorted by group.
    """
    sizes = settle(rows.groupBy(bucket).count().where("count > 1").select(
        F.col(bucket), F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    dealt = rows.join(sizes, bucket).withColumn(
        "own", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
    group = [bucket, "first", "second"]
    return dealt.drop("other", "blocks").repartition(*group).sortWithinPartitions(*group)


def components(links: DataFrame) -> DataFrame:
    """Connected components of (a, b) links: (id, component), the smallest id that each linked id reaches.

    Every id is pointed at the smallest neighbour known so far, in alternating
    steps over the larger and the smaller ends of the links, until all point at
    a root.  The number of steps grows with the logarithm of the longest chain.
    Links to itself and links with NULL are ignored.
    """
    edges = settle(links.where("a != b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    while True:
        lowest = settle(edges.groupBy("hi").agg(F.min("lo").alias("root")))
        parents = lowest.select(F.col("hi").alias("lo"), "root")
        if edges.count() == lowest.count() and edges.join(parents, "lo", "left_semi").isEmpty():
            return lowest.select(F.col("hi").alias("id"), F.col("root").alias("component")).union(
                lowest.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct())
        raised = settle(edges.join(parents, "lo", "left").select(
            "hi", F.coalesce("root", "lo").alias("lo")).distinct())
        lowest = settle(raised.groupBy("hi").agg(F.min("lo").alias("root")))
        edges = settle(raised.join(lowest, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        )).alias("e")).select("e.*").where("hi != lo").distinct())
