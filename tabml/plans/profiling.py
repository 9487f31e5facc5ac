"""Column profiles of the survey answers: the tables behind the data-quality review.

Every job reads the distinct training interviews and profiles all DOUBLE answer
columns at once.  The work is one unpivot to ``(respondent_id, feature, value)``
followed by aggregates keyed by ``feature`` (or ``feature, value``), so a single
scan serves every column, partial aggregation runs before the shuffle, and the
shuffle carries at most partitions × distinct answers rows.  Whatever is
ranked afterwards is a per-feature table of D rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.functions.missing import is_missing, nan_to_null
from tabml.operators.moments import pairwise_moments
from tabml.operators.ordered import global_rank
from tabml.operators.profile import (
    column_stats,
    count_stats,
    exact_quantiles,
    feature_kinds,
    feature_position,
    long_values,
    materialized,
    ranked_values,
    safe_corr,
    value_count_table,
)
from tabml.sources.outputs import written
from tabml.sources.survey import ID, OUTCOMES, TRAIN, answer_columns, labelled_rows, read_table, train_rows

HIST_BINS = 50


def _train(spark: SparkSession, data_dir: str, keep_nan: bool = False) -> tuple[DataFrame, list[str]]:
    rows = train_rows(spark, data_dir, keep_nan=keep_nan)
    return rows, answer_columns(rows)


def _total_rows(rows: DataFrame) -> int:
    return rows.count()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each outcome label over distinct outcome rows."""
    out = read_table(spark, data_dir, OUTCOMES).select(ID, F.col("outcome").cast("int")).distinct()
    counts = out.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    return counts.select("outcome", "n", (F.col("n") / F.sum("n").over(total)).alias("share"))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, missing %, min, interpolated quartiles, max, mean and population std per answer."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    vc = value_count_table(rows, feats).persist(StorageLevel.MEMORY_AND_DISK)
    stats = count_stats(vc)
    q = exact_quantiles(vc, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    out = stats.join(F.broadcast(q), "feature", "left").select(
        "feature",
        F.col("count").cast("long").alias("count"),
        (F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("missing_pct"),
        "min", "q25", "median", "q75", "max", "mean", "std",
    )
    return materialized(out, vc)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (feature, value), NULL for all missing cells, ranked by falling frequency."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    vc = written(value_count_table(rows, feats), "value-counts")  # ranking reads it several times
    return ranked_values(vc).select("feature", "value", F.col("n").cast("long").alias("n"), "rank")


def _missing_table(rows: DataFrame, feats: list[str]) -> DataFrame:
    """(feature, position, n_rows, n_missing) in one aggregate over the unpivoted cells."""
    long = long_values(rows, feats, keep_nan=True)
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(is_missing("value").cast("long")).alias("n_missing"),
    )
    return agg.withColumn("position", feature_position(feats))


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and shares per answer, worst-first rank and high-missing counts."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    m = _missing_table(rows, feats).withColumn(
        "missing_pct", F.lit(100.0) * F.col("n_missing") / F.col("n_rows")
    )
    every = Window.partitionBy()
    worst = Window.orderBy(F.col("missing_pct").desc(), F.col("position"))
    return m.select(
        "feature",
        F.col("n_missing").cast("long").alias("n_missing"),
        "missing_pct",
        (F.lit(100.0) - F.col("missing_pct")).alias("valid_pct"),
        F.row_number().over(worst).cast("int").alias("worst_rank"),
        *[F.sum((F.col("missing_pct") > k).cast("long")).over(every).alias(f"over{k}") for k in (50, 80, 95)],
    )


def validity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For t = 0..100, how many answers are at least t % valid.

    A feature counts for every integer t up to floor(valid %), so the curve is
    a suffix sum of a 101-row histogram; no pairing of thresholds with features.
    """
    rows, feats = _train(spark, data_dir, keep_nan=True)
    m = _missing_table(rows, feats)
    valid_pct = F.lit(100.0) * (F.col("n_rows") - F.col("n_missing")) / F.col("n_rows")
    hist = m.groupBy(F.floor(valid_pct).cast("int").alias("t")).agg(F.count(F.lit(1)).alias("k"))
    spark = rows.sparkSession
    ts = spark.range(0, 101).select(F.col("id").cast("int").alias("t"))
    from_top = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ts.join(F.broadcast(hist), "t", "left").select(
        "t", F.sum(F.coalesce("k", F.lit(0))).over(from_top).cast("long").alias("n_features")
    )


def id_bucket(rows: DataFrame, buckets: int) -> Column:
    """⌊r · buckets / N⌋ for the row with the r-th smallest id, counted from 0.

    Only the ids are ranked.  The first id of each bucket becomes a literal, so the wide
    rows are bucketed where they are, without a shuffle.
    """
    ids = rows.select(ID)
    place = F.floor(F.col("_r") * buckets / F.lit(max(1, ids.count()))).cast("int").alias("bucket")
    firsts = global_rank(ids, [ID], None, "_r").groupBy(place).agg(F.min(ID).alias("first")).where(
        "first is not null").orderBy("bucket").collect()
    if not firsts:
        return F.lit(0)
    reached = F.size(F.filter(F.array(*[F.lit(r["first"]) for r in firsts]), lambda first: first <= F.col(ID)))
    return F.when(F.col(ID).isNull(), 0).otherwise(F.element_at(F.array(*[F.lit(r["bucket"]) for r in firsts]), reached))


def missingness_map(spark: SparkSession, data_dir: str, buckets: int = 100) -> DataFrame:
    """Missing rate per (id bucket, answer); rows are numbered by id and cut into equal buckets."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    bucketed = rows.withColumn("bucket", id_bucket(rows, buckets))
    long = bucketed.unpivot(["bucket"], feats, "feature", "value")
    return long.groupBy("bucket", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(is_missing("value").cast("double")).alias("missing_rate"),
    )


def _band(n: F.Column) -> F.Column:
    return (
        F.when(n == 2, "binary")
        .when(n.between(3, 10), "le10")
        .when(n.between(11, 50), "le50")
        .when(n > 100, "gt100")
        .otherwise("other")
    )


def _distinct_counts(rows: DataFrame, feats: list[str]) -> DataFrame:
    """(feature, n_distinct) over non-missing values, 0 for an empty feature."""
    vc = value_count_table(rows, feats)
    return vc.groupBy("feature").agg(F.count("value").cast("long").alias("n_distinct"))


def cardinality_profile(spark: SparkSession, data_dir: str, max_unique: int = 6) -> DataFrame:
    """Distinct non-missing values per answer with bands and a low-cardinality flag."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    d = _distinct_counts(rows, feats)
    n = F.col("n_distinct")
    return d.select("feature", "n_distinct", _band(n).alias("band"),
                    ((n >= 1) & (n <= max_unique)).alias("low_card"))


def approx_cardinality_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per answer; sketches merge map-side, so the
    shuffle is partitions × features sketches whatever the row count.  At a 1 %
    relative standard deviation a 5 % error is a five-sigma event."""
    rows = read_table(spark, data_dir, TRAIN)  # repeated rows cannot change a distinct count
    long = long_values(rows, answer_columns(rows))
    return long.groupBy("feature").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("n_distinct_approx")
    )


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per answer from mergeable quantile sketches (rank error 1/accuracy)."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    long = long_values(rows, feats).filter(F.col("value").isNotNull())
    q = long.groupBy("feature").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("feature", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q75"))


def histograms(spark: SparkSession, data_dir: str, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins over each answer's non-missing range, with the valid count.

    The per-feature (min, max, count) table has D rows and is broadcast; bin
    assignment is then a map-side expression followed by a partial count.
    """
    rows, feats = _train(spark, data_dir, keep_nan=True)
    long = long_values(rows, feats).filter(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"),
                                      F.count(F.lit(1)).alias("valid"))
    width = F.col("hi0") - F.col("lo0")
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo0")) / width))
    ).cast("int")
    counted = long.join(F.broadcast(rng), "feature").groupBy("feature", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    step = width / F.lit(float(bins))
    return counted.join(F.broadcast(rng), "feature").select(
        "feature",
        "bin",
        F.when(width == 0, F.col("lo0")).otherwise(F.col("lo0") + (F.col("bin") - 1) * step).alias("lo"),
        F.when(width == 0, F.col("hi0")).otherwise(F.col("lo0") + F.col("bin") * step).alias("hi"),
        F.col("n").cast("long").alias("n"),
        F.col("valid").cast("long").alias("valid"),
    )


def variance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers with two or more values ranked by sample variance, with low-variance bands."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    st = column_stats(rows, feats).filter(F.col("count") >= 2)
    rank = Window.orderBy(F.col("var"), F.col("position"))
    v = F.col("var")
    return st.select(
        "feature", "var", F.row_number().over(rank).cast("int").alias("rank"),
        (v < 1).alias("lt1"), (v < 0.01).alias("lt0_01"), (v < 0.001).alias("lt0_001"), (v == 0).alias("zero"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of answers."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    return pairwise_moments(rows, feats).select("a", "b", "n_pairs", "r")


def _upper_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, feats = _train(spark, data_dir, keep_nan=True)
    return pairwise_moments(rows, feats).filter(F.col("i") < F.col("j"))


def correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Pairs a before b with |r| above the threshold, ranked, with their count."""
    high = _upper_pairs(spark, data_dir).filter(F.abs("r") > threshold)
    order = Window.orderBy(F.abs("r").desc(), "i", "j")
    return high.select(
        "a", "b", "r",
        F.row_number().over(order).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("long").alias("n_high"),
    )


def correlation_distribution(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of |r| over answer pairs, its cumulative share, and threshold counts."""
    q = _upper_pairs(spark, data_dir).filter(F.col("r").isNotNull()).select(F.abs("r").alias("q"))
    q = q.withColumn("bin", F.least(F.lit(bins), F.lit(1) + F.floor(F.col("q") * bins)).cast("int"))
    counts = q.groupBy("bin").agg(F.count(F.lit(1)).alias("k"))
    cuts = q.agg(
        F.sum((F.col("q") == 1).cast("long")).alias("eq1"),
        *[F.sum((F.col("q") >= t).cast("long")).alias(n) for n, t in
          [("ge95", 0.95), ("ge90", 0.9), ("ge80", 0.8), ("ge50", 0.5), ("ge0", 0.0)]],
        F.sum((F.col("q") <= 0.4).cast("long")).alias("le40"),
        F.sum((F.col("q") <= 0.1).cast("long")).alias("le10"),
        F.count(F.lit(1)).alias("_total"),
    ).first()
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.coalesce("k", F.lit(0)).cast("long")
    hist = all_bins.join(F.broadcast(counts), "bin", "left").select("bin", n.alias("n"))
    hist = hist.withColumn("_cum", F.sum("n").over(upto))
    names = ["eq1", "ge95", "ge90", "ge80", "ge50", "ge0", "le40", "le10"]
    total = int(cuts["_total"] or 0)
    share = F.col("_cum") / F.lit(float(total)) if total else F.lit(0.0)
    return hist.select(
        "bin", "n", share.alias("cum_share"),
        *[F.lit(int(cuts[c] or 0)).cast("long").alias(c) for c in names],
    )


def target_correlation(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Pearson r of each answer with the 0/1 label over rows where it is present, ranked."""
    rows = labelled_rows(spark, data_dir)
    feats = answer_columns(rows.drop("y"))
    long = rows.unpivot([ID, "y"], feats, "feature", "value").select(
        "feature", nan_to_null("value").alias("x"), F.col("y").cast("double").alias("y")
    ).filter(F.col("x").isNotNull())
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    ).filter(F.col("n") > min_rows).withColumn("position", feature_position(feats))
    r = safe_corr(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy"))
    scored = agg.select("feature", "position", F.col("n").cast("long").alias("n"), r.alias("r"))
    ranked = scored.filter(F.col("r").isNotNull()).select(
        "feature", F.row_number().over(Window.orderBy(F.abs("r").desc(), "position")).cast("int").alias("rank")
    )
    a = F.abs("r")
    return scored.join(ranked, "feature", "left").select(
        "feature", "n", "r", "rank", (a > 0.3).alias("gt0_3"), (a > 0.1).alias("gt0_1"), (a < 0.05).alias("lt0_05")
    )


def infer_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic kind of each answer (binary, ordinal, nominal, continuous) from its levels."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    return feature_kinds(value_count_table(rows, feats)).select("feature", "n_levels", "kind")


def classify_by_dtype(spark: SparkSession, data_dir: str, max_discrete: int = 30) -> DataFrame:
    """Storage-type class of every column: text categorical, small-integer discrete, else continuous.

    Distinct counts of the DOUBLE answers come from the shared (feature, value)
    count table; the few non-DOUBLE columns get one exact distinct count each.
    """
    rows = train_rows(spark, data_dir, keep_nan=True)
    feats = answer_columns(rows)
    other = [f for f in rows.schema.fields if f.name not in feats]
    parts = [_distinct_counts(rows, feats).withColumn("_kind", F.lit("double"))]
    for f in other:
        kind = ("text" if isinstance(f.dataType, T.StringType)
                else "integer" if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
                else "double")
        val = nan_to_null(f.name) if kind == "double" else F.col(f.name)
        parts.append(rows.select(val.alias("v")).filter(F.col("v").isNotNull()).distinct().agg(
            F.count(F.lit(1)).cast("long").alias("n_distinct")
        ).select(F.lit(f.name).alias("feature"), "n_distinct", F.lit(kind).alias("_kind")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cls = (F.when(F.col("_kind") == "text", "categorical")
           .when((F.col("_kind") == "integer") & (F.col("n_distinct") < max_discrete), "discrete")
           .otherwise("continuous"))
    return out.select(F.col("feature").alias("column"), "n_distinct", cls.alias("class"))


def survey_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality row per answer: missing and NaN counts, distinct codes, range, mean, coded values."""
    rows, feats = _train(spark, data_dir, keep_nan=True)
    st = column_stats(rows, feats)
    d = _distinct_counts(rows, feats)
    return st.join(F.broadcast(d), "feature").select(
        "feature",
        F.col("position").alias("ordinal"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("missing_pct"),
        F.col("n_nan").cast("long").alias("n_nan"),
        "n_distinct", "min", "max", "mean",
        F.col("n_coded").cast("long").alias("n_coded"),
    )


__all__ = [
    "class_balance", "summary_stats", "value_counts", "missingness_profile", "validity_curve",
    "missingness_map", "cardinality_profile", "approx_cardinality_profile", "approx_quantiles",
    "histograms", "variance_profile", "correlation_matrix", "correlated_pairs",
    "correlation_distribution", "target_correlation", "infer_feature_types", "classify_by_dtype",
    "survey_quality_report", "train_test_drift",
]


DRIFT_BINS = 10
DRIFT_EPS = 1e-6


def train_test_drift(spark: SparkSession, data_dir: str, bins: int = DRIFT_BINS) -> DataFrame:
    """How far the interviews to score drift from the training interviews, per answer.

    Per answer: missing share and mean in each table, and the population
    stability index Σ (q − p)·ln(q / p) over ``bins`` equal-width bins of the
    training range (test values outside it fall in the end bins), with the
    missing cells as one more bin and shares floored at 1e-6.  One unpivot and
    one aggregate per table; the per-feature ranges are a broadcast D-row table.
    """
    train, feats = _train(spark, data_dir, keep_nan=True)
    test = read_table(spark, data_dir, "respondents_test")
    both = train.select(F.lit("train").alias("side"), ID, *feats).unionByName(
        test.select(F.lit("test").alias("side"), ID, *feats)
    )
    long = both.unpivot(["side", ID], feats, "feature", "raw").select(
        "side", "feature", nan_to_null("raw").alias("value")
    )
    rng = long.filter(F.col("side") == "train").groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    width = F.col("hi") - F.col("lo")
    b = (F.when(F.col("value").isNull(), F.lit(0))
         .when((width == 0) | width.isNull(), F.lit(1))
         .otherwise(F.least(F.lit(bins), F.greatest(F.lit(1),
                    F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / width))))).cast("int")
    counts = long.join(F.broadcast(rng), "feature").groupBy("feature", "side", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")
    )
    tot = counts.groupBy("feature", "side").agg(F.sum("n").alias("rows"))
    shares = counts.join(tot, ["feature", "side"]).withColumn("share", F.col("n") / F.col("rows"))
    wide = shares.groupBy("feature", "bin").pivot("side", ["train", "test"]).agg(F.first("share"))
    p = F.greatest(F.coalesce(F.col("train"), F.lit(0.0)), F.lit(DRIFT_EPS))
    q = F.greatest(F.coalesce(F.col("test"), F.lit(0.0)), F.lit(DRIFT_EPS))
    psi = wide.groupBy("feature").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    summary = counts.groupBy("feature").pivot("side", ["train", "test"]).agg(
        F.sum(F.when(F.col("bin") == 0, F.col("n")).otherwise(0)).alias("missing"),
        F.sum("n").alias("rows"),
        F.sum("s").alias("s"),
        F.sum(F.when(F.col("bin") > 0, F.col("n")).otherwise(0)).alias("present"),
    )
    return summary.join(psi, "feature").select(
        "feature",
        (F.col("train_missing") / F.col("train_rows")).alias("train_missing_share"),
        (F.col("test_missing") / F.col("test_rows")).alias("test_missing_share"),
        (F.col("train_s") / F.col("train_present")).alias("train_mean"),
        (F.col("test_s") / F.col("test_present")).alias("test_mean"),
        "psi",
    )


def weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the population with the condition, per state and overall, with its standard error.

    The weighted mean of the outcome, with the linearised error of a stratified design: each
    stratum adds the spread of its rows' contributions, and one with a single row adds nothing.
    Rows without a finite positive weight or without a stratum are left out.
    """
    w = nan_to_null("design_weight")
    rows = labelled_rows(spark, data_dir).select("y", w.alias("w"), nan_to_null("strata").alias("stratum"),
                                                 nan_to_null("state_code").alias("state_code"))
    rows = rows.filter((F.col("w") > 0) & (F.col("w") < float("inf")) & F.col("stratum").isNotNull())
    both = rows.withColumn("scope", F.explode(F.array(F.lit("state"), F.lit("all")))).withColumn(
        "state_code", F.when(F.col("scope") == "state", F.col("state_code")))
    # Sums per stratum are all that the error needs: z = w(y - P)/W is linear in wy and w.
    wy, w = F.col("w") * F.col("y"), F.col("w")
    strata = both.groupBy("scope", "state_code", "stratum").agg(
        F.count(F.lit(1)).alias("m"), F.sum("y").alias("positives"), F.sum(w).alias("w"), F.sum(wy).alias("wy"),
        F.var_pop(wy).alias("v_wy"), F.var_pop(w).alias("v_w"), F.covar_pop(wy, w).alias("c"))
    group = strata.groupBy("scope", "state_code").agg(
        F.sum("m").alias("n"), F.sum("positives").alias("positives"), F.sum("w").alias("weight_sum"), (F.sum("wy") / F.sum("w")).alias("prevalence"),
        F.collect_list(F.struct("m", "v_wy", "v_w", "c")).alias("parts"))  # one entry per stratum
    p, m = F.col("prevalence"), lambda s: s["m"].cast("double")
    spread = F.aggregate("parts", F.lit(0.0), lambda total, s: total + F.when(
        s["m"] > 1, m(s) * m(s) / (m(s) - 1) * (s["v_wy"] - 2 * p * s["c"] + p * p * s["v_w"])).otherwise(0.0))
    return group.select("scope", F.col("state_code").cast("double"), "n", "positives", "weight_sum", "prevalence",
                        (F.sqrt(F.greatest(spread, F.lit(0.0))) / F.col("weight_sum")).alias("std_error"))
