"""Column profiles of a wide answer table.

Each profile unpivots the answer columns into ``(feature, value)`` pairs and
aggregates by feature, so one scan serves every column and the job count does
not grow with the width.  The per-(feature, value) count table is the shared
intermediate: distinct counts, modes, levels, histograms and exact quantiles
all come from it, and it is never larger than the number of distinct answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.missing import is_missing, nan_to_null
from tabml.operators.ordered import running_totals
from tabml.sources.survey import ID

# Survey codes for unsure, refused, none and not-asked answers, in the two-,
# three- and four-digit families, plus the one-digit 7 and 9.
CODED_VALUES = (7, 9, 77, 88, 99, 555, 777, 888, 999, 7777, 8888, 9999)


def feature_position(features: list[str]) -> Column:
    """1-based position of ``feature`` in the list, as an int column."""
    return F.array_position(F.array(*[F.lit(c) for c in features]), F.col("feature")).cast("int")


def long_values(rows: DataFrame, features: list[str], keep_nan: bool = False) -> DataFrame:
    """``(respondent_id, feature, value)`` for every cell, NULLs kept.

    NaN becomes NULL unless ``keep_nan``.
    """
    long = rows.unpivot([ID], features, "feature", "value")
    if keep_nan:
        return long
    return long.select(ID, "feature", nan_to_null("value").alias("value"))


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different values of each column of a batch, with their counts; NULL and NaN together as NULL."""
    for b in batches:
        for i, column in enumerate(b.columns):
            cells = column.to_numpy(zero_copy_only=False).astype(float)
            value, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.full(len(n), i), pa.int32()), "value": pa.array(value, from_pandas=True), "n": n})


def value_count_table(rows: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, value, n, position)``; value NULL counts every missing cell.

    Each batch of rows is counted column by column, so Spark adds up counts of values instead of single cells.
    """
    cells = rows.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(features)])
    counts = cells.mapInArrow(_batch_counts, "i int, value double, n long").groupBy("i", "value").agg(F.sum("n").alias("n"))
    names = F.array(*[F.lit(c) for c in features]).cast("array<string>")
    return counts.select(F.element_at(names, F.col("i") + 1).alias("feature"), "value", "n", (F.col("i") + 1).alias("position"))


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, mean and squared deviations of the values present in each column of a batch."""
    for b in batches:
        for i, column in enumerate(b.columns):
            cells = column.to_numpy(zero_copy_only=False).astype(float)
            cells = cells[~np.isnan(cells)]
            if len(cells):
                mean = cells[0] + (cells - cells[0]).mean()
                yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "n": [len(cells)], "mean": [mean], "ss": [((cells - mean) ** 2).sum()]})


def means_and_deviations(rows: DataFrame, features: list[str]) -> list[tuple[float, float]]:
    """Mean and population standard deviation of each column's values; 0 and 0 without values."""
    cells = rows.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(features)])
    parts = cells.mapInArrow(_batch_moments, "i int, n long, mean double, ss double").persist()
    means = {r["i"]: r["mean"] for r in parts.groupBy("i").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean")).collect()}
    every = F.element_at(F.array(*[F.lit(float(means.get(i, 0.0))) for i in range(len(features))]), F.col("i") + 1)
    spread = {r["i"]: r["v"] for r in parts.groupBy("i").agg(
        (F.sum(F.col("ss") + F.col("n") * F.pow(F.col("mean") - every, 2)) / F.sum("n")).alias("v")).collect()}
    parts.unpersist()
    return [(means.get(i, 0.0), math.sqrt(spread.get(i, 0.0))) for i in range(len(features))]


def column_stats(rows: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: n_rows, n_missing, n_nan, count, min, max, mean,
    std (population), var (sample), n_coded, position.

    ``rows`` may still hold NaN; it counts as missing and is tallied in n_nan.
    """
    long = long_values(rows, features, keep_nan=True)
    v = nan_to_null("value")
    stats = long.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.sum(is_missing("value").cast("long")).alias("n_missing"),
        F.sum((F.isnan("value") & F.col("value").isNotNull()).cast("long")).alias("n_nan"),
        F.count(v).alias("count"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.var_samp(v).alias("var"),
        F.sum(v.isin(*CODED_VALUES).cast("long")).alias("n_coded"),
    )
    return stats.withColumn("position", feature_position(features)).fillna(0, ["n_coded"])


def level_profile(value_counts: DataFrame) -> DataFrame:
    """Per feature, over its distinct non-missing values (levels): n_levels,
    lmin, lmax, integral (all within 1e-6 of an integer), binary (exactly two
    levels, each rounding half-to-even to 0 or 1).  Features with no values
    have n_levels 0."""
    levels = value_counts.filter(F.col("value").isNotNull())
    prof = levels.groupBy("feature").agg(
        F.count("*").alias("n_levels"),
        F.min("value").alias("lmin"),
        F.max("value").alias("lmax"),
        F.bool_and(F.abs(F.col("value") - F.bround("value")) < 1e-6).alias("integral"),
        F.bool_and(F.bround("value").isin(0.0, 1.0)).alias("zero_one"),
    )
    base = value_counts.select("feature", "position").distinct()
    return base.join(prof, "feature", "left").select(
        "feature",
        "position",
        F.coalesce("n_levels", F.lit(0)).cast("long").alias("n_levels"),
        "lmin",
        "lmax",
        F.coalesce("integral", F.lit(False)).alias("integral"),
        ((F.col("n_levels") == 2) & F.col("zero_one")).alias("binary"),
    )


def kind_expr(max_levels: int = 20, max_span: float = 6) -> Column:
    """Semantic kind from a level profile; the first matching rule wins."""
    n = F.col("n_levels")
    return (
        F.when(n == 0, "nominal")
        .when(F.coalesce(F.col("binary"), F.lit(False)), "binary")
        .when((n <= max_levels) & F.col("integral") & (F.col("lmax") - F.col("lmin") <= max_span), "ordinal")
        .when(n <= max_levels, "nominal")
        .otherwise("continuous")
    )


def feature_kinds(value_counts: DataFrame) -> DataFrame:
    """``(feature, position, n_levels, kind)`` from a value-count table."""
    prof = level_profile(value_counts)
    return prof.select("feature", "position", "n_levels", kind_expr().alias("kind"), "lmin", "lmax")


def order_statistics(value_counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The value at each wanted zero-based rank.

    ``value_counts`` holds ``(feature, value, n)`` for non-missing values and
    ``wanted`` holds ``(feature, k)`` (a few ranks per feature).  Ranks come from
    bucketed running totals, so no feature is sorted in a single task.
    """
    cum = running_totals(value_counts.select("feature", "value", "n"), ["feature"], ["value"], ["n"])
    hit = (F.col("c.cum_n") - F.col("c.n") <= F.col("w.k")) & (F.col("w.k") < F.col("c.cum_n"))
    return (
        cum.alias("c")
        .join(F.broadcast(wanted.alias("w")), (F.col("c.feature") == F.col("w.feature")) & hit, "inner")
        .select(F.col("w.feature").alias("feature"), F.col("w.k").alias("k"), F.col("c.value").alias("value"))
    )


def exact_quantiles(value_counts: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Interpolated quantiles per feature (NumPy's default ``linear`` rule).

    For n values and probability p the position is p·(n − 1); the result lies
    between the order statistics on either side of it.  Returns ``feature`` and
    one column per name in ``probs``; features without values are absent.
    """
    vc = value_counts.filter(F.col("value").isNotNull()).select("feature", "value", "n")
    spark = value_counts.sparkSession
    # One row per feature, and a few per feature and quantile: the driver places and interpolates them.
    spots = {r["feature"]: [p * (r["n"] - 1) for p in probs.values()] for r in vc.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    ranks = sorted({(f, int(end(pos))) for f, at in spots.items() for pos in at for end in (math.floor, math.ceil)})
    found = order_statistics(vc, spark.createDataFrame(ranks, "feature string, k long")).collect() if ranks else []
    at_rank = {(r["feature"], r["k"]): r["value"] for r in found}

    def between(feature: str, pos: float) -> float:
        low, high = at_rank[feature, math.floor(pos)], at_rank[feature, math.ceil(pos)]
        return low + (pos - math.floor(pos)) * (high - low)

    return spark.createDataFrame([(f, *[between(f, pos) for pos in at]) for f, at in spots.items()],
                                 ", ".join(["feature string", *[f"`{name}` double" for name in probs]]))


def ranked_values(value_counts: DataFrame) -> DataFrame:
    """Add ``rank``: 1.. among a feature's non-missing values by n descending,
    ties to the smaller value; NULL for the missing row."""
    present = value_counts.filter(F.col("value").isNotNull()).withColumn("_one", F.lit(1).cast("long"))
    # A key that never decreases along (n desc, value asc): -n plus a fraction
    # below one that grows with the value.
    key = -F.col("n").cast("double") + F.lit(0.999) * (F.atan("value") / F.lit(3.141592653589793) + F.lit(0.5))
    ranked = running_totals(
        present,
        ["feature"],
        ["n", "value"],
        ["_one"],
        ordering=[F.col("n").desc(), F.col("value").asc()],
        bucket_key=key,
    ).select(*value_counts.columns, F.col("cum__one").cast("int").alias("rank"))
    missing = value_counts.filter(F.col("value").isNull()).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(missing)


def safe_corr(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from co-moment sums; NULL below two pairs or when a side is constant."""
    den = F.sqrt(sxx * syy)
    return F.when((n < 2) | (den <= 0) | den.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(sxy / den, F.lit(-1.0)), F.lit(1.0))
    )


def count_stats(value_counts: DataFrame) -> DataFrame:
    """Per feature from a value-count table: n_rows, n_missing, count, min, max, mean,
    std (population) and var (sample), with NULL statistics for a feature without values.

    The table has one row per distinct answer, so these aggregates never touch the
    interviews again; the mean is broadcast back (one row per feature) for the
    centred square sums.
    """
    present = value_counts.filter(F.col("value").isNotNull())
    base = present.groupBy("feature").agg(
        F.sum("n").alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
    )
    dev = present.join(F.broadcast(base.select("feature", "mean")), "feature").groupBy("feature").agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean")) * (F.col("value") - F.col("mean"))).alias("ss")
    )
    missing = value_counts.filter(F.col("value").isNull()).select("feature", F.col("n").alias("n_missing"))
    feats = value_counts.select("feature").distinct()
    joined = feats.join(base, "feature", "left").join(dev, "feature", "left").join(missing, "feature", "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    n_missing = F.coalesce(F.col("n_missing"), F.lit(0)).cast("long")
    return joined.select(
        "feature",
        (count + n_missing).alias("n_rows"),
        n_missing.alias("n_missing"),
        count.alias("count"),
        "min", "max", "mean",
        F.sqrt(F.col("ss") / F.col("count")).alias("std"),
        F.when(F.col("count") >= 2, F.col("ss") / (F.col("count") - 1)).alias("var"),
    )


def materialized(df: DataFrame, *cached: DataFrame) -> DataFrame:
    """Collect a small result (one row per feature or so), release ``cached``, and
    return the rows as a new DataFrame that no longer depends on them."""
    rows = df.collect()
    for c in cached:
        c.unpersist()
    return df.sparkSession.createDataFrame(rows, df.schema)
