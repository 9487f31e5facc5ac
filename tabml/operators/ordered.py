"""Running totals and ranks in a global order, without a one-task window.

A window ordered over a whole table (or over a group as large as the table)
runs in a single task.  These helpers cut each group into buckets by
approximate quantiles of the sort key, total every bucket, turn the few bucket
totals into offsets, and run the window only inside each bucket.  The bucket
count grows with the largest group, so each window task stays near
``rows_per_bucket`` rows.  Ties in the sort key always share a bucket, so the
result equals one big ordered window exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
# Per-group side tables (bucket bounds, offsets, totals) are broadcast up to this many rows.
MAX_BROADCAST_ROWS = 200_000


def _bucket_count(df: DataFrame, group_cols: list[str], rows_per_bucket: int) -> tuple[int, int]:
    """(buckets per group, number of groups), from one aggregate."""
    if group_cols:
        r = df.groupBy(*group_cols).count().agg(F.max("count"), F.count(F.lit(1))).first()
        largest, groups = r[0], r[1]
    else:
        largest, groups = df.count(), 1
    largest = int(largest or 0)
    return max(1, math.ceil(largest / rows_per_bucket)), int(groups or 0)


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most MAX_BROADCAST_ROWS rows (known
    from an earlier count), else unmarked so the join shuffles instead."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    sum_cols: list[str],
    descending: bool = False,
    rows_per_bucket: int | None = None,
    ordering: list[Column] | None = None,
    bucket_key: Column | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` for each c in ``sum_cols``: the sum of c over the rows of
    the same group that come before this row or are this row, in the order of
    ``order_cols`` (all ascending, or all descending).

    The first order column must be numeric; it alone decides the bucket.  A
    mixed order can be given as ``ordering`` together with a numeric
    ``bucket_key`` that never decreases along that order.
    The per-group bucket bounds and offsets are broadcast while they are small
    (groups such as features, models or folds); beyond ``MAX_BROADCAST_ROWS``
    they are joined with a shuffle instead.
    """
    if bucket_key is not None:
        key = bucket_key
    else:
        key = F.col(order_cols[0]).cast("double")
        key = -key if descending else key
    gcols = list(group_cols) if group_cols else ["_grp"]
    work = df if group_cols else df.withColumn("_grp", F.lit(0))
    work = work.withColumn("_key", key)

    if ordering is None:
        ordering = [(F.col(c).desc() if descending else F.col(c).asc()) for c in order_cols]
    buckets, groups = _bucket_count(work, gcols, rows_per_bucket or ROWS_PER_BUCKET)
    if buckets == 1:  # no group needs to be cut
        whole = Window.partitionBy(*gcols).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return work.select(*df.columns, *[F.sum(c).over(whole).alias(f"cum_{c}") for c in sum_cols])

    probs = [i / buckets for i in range(1, buckets)]
    bounds = work.groupBy(*gcols).agg(
        F.array_sort(
            F.array_distinct(F.percentile_approx("_key", probs, 10 * buckets))
        ).alias("_bounds")
    )
    work = work.join(small(bounds, groups * buckets), gcols, "left").withColumn(
        "_bucket",
        F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("_key"))), F.lit(0)),
    ).drop("_bounds")

    totals = work.groupBy(*gcols, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*gcols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *gcols,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    inside = Window.partitionBy(*gcols, "_bucket").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = work.join(small(offsets, groups * buckets), [*gcols, "_bucket"], "inner").select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}") for c in sum_cols],
    )
    return out


def global_rank(
    df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None, name: str = "rank"
) -> DataFrame:
    """Add a zero-based row number ``name`` in ``order_cols`` order within each group.

    Rows must be unique in (group_cols, order_cols) for the rank to be well defined.
    """
    one = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(one, list(group_cols or []), order_cols, ["_one"])
    return ranked.withColumn(name, F.col("cum__one") - 1).drop("_one", "cum__one")
