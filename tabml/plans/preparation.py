"""Feature preparation jobs: cleaning, typing, encoding, compression, scaling, selection.

Every fitted step learns a per-feature recipe from the training interviews with
one aggregate (or one moment-matrix pass) and returns it as a table.  The
recipes are D-sized, so the driver only ever sees per-feature numbers; any
D×D eigen-decomposition or greedy pass over pairs runs on those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.missing import is_missing, nan_to_null
from tabml.operators.cleaning import (
    fit_sentinel_families,
    fit_soft_clean,
    height_cm,
    sentinel_expr,
    soft_clean_expr,
    weight_pounds,
)
from tabml.operators.moments import complete_moment_matrix, pairwise_moments
from tabml.operators.profile import (
    column_stats,
    count_stats,
    exact_quantiles,
    feature_kinds,
    feature_position,
    long_values,
    materialized,
    ranked_values,
    value_count_table,
)
from tabml.operators.sampling import first_by_hash, holdout_parts, stratified_folds, stride_sample as _stride
from tabml.sources.outputs import written
from tabml.sources.survey import ID, answer_columns, labelled_rows, read_table, test_rows, train_rows

# The block of count answers compressed by the global PCA.
PCA_BLOCK = ["age_years", "phys_days", "ment_days", "sleep_hours", "children"]


def _train(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    rows = train_rows(spark, data_dir, keep_nan=True)
    return rows, answer_columns(rows)


# --------------------------------------------------------------------------
# Row-level reshaping

def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outcome rows with the label as 0/1 and as ±1."""
    out = read_table(spark, data_dir, "train_outcomes").select(ID, F.col("outcome").cast("int")).distinct()
    y01 = F.when(F.col("outcome") > 0, 1).otherwise(0)
    return out.select(ID, "outcome", y01.alias("y01"), F.when(y01 == 1, 1).otherwise(-1).alias("pm1"))


def add_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """respondent_id, a constant 1.0 bias, then every answer unchanged."""
    rows, feats = _train(spark, data_dir)
    return rows.select(ID, F.lit(1.0).alias("bias"), *feats)


def drop_leading_columns(spark: SparkSession, data_dir: str, n_drop: int = 26, keep: int = 1) -> DataFrame:
    """respondent_id, the kept leading column, then every column from ``n_drop`` on."""
    rows = train_rows(spark, data_dir, keep_nan=True)
    cols = [c for c in rows.columns if c != ID]
    return rows.select(ID, cols[keep], *cols[n_drop:])


def stride_sample(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """Every ``every``-th distinct training interview by id, with its zero-based rank."""
    return _stride(train_rows(spark, data_dir), every).select(ID, F.col("rank").cast("long"))


def sample_n(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """The first min(n, N) labelled rows by seeded hash: a sample without replacement."""
    return first_by_hash(labelled_rows(spark, data_dir).select(ID, "y"), n, seed)


def holdout_split(spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled rows marked 'validation' (the first max(1, ⌊share·N⌋) by hash) or 'train'."""
    return holdout_parts(labelled_rows(spark, data_dir).select(ID, "y"), share, seed)


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled rows with a stratified fold 0..k-1."""
    return stratified_folds(labelled_rows(spark, data_dir).select(ID, "y"), "y", k, seed).select(ID, "y", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights N / (classes · n_class), one row per class."""
    rows = labelled_rows(spark, data_dir)
    counts = rows.groupBy("y").agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy()
    big_n = F.sum("n").over(every)
    classes = F.count(F.lit(1)).over(every)
    return counts.select("y", F.col("n").cast("long"), (big_n / (classes * F.col("n"))).alias("weight"))


# --------------------------------------------------------------------------
# Code cleaning and units

def recode_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with refusal/unsure codes as NULL and none codes as 0, by each column's widest family."""
    rows, feats = _train(spark, data_dir)
    fam = fit_sentinel_families(rows, feats)
    return rows.select(ID, *[sentinel_expr(c, fam[c]).alias(c) for c in feats])


def soft_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with 7/9/77/99 as NULL and 88 as 0 or NULL by the column's pattern."""
    rows, feats = _train(spark, data_dir)
    rule = fit_soft_clean(rows, feats)
    return rows.select(ID, *[soft_clean_expr(c, rule[c]).alias(c) for c in feats])


def unit_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> list[str]:
    """Answer columns the codebook marks as having mixed units (names matched trimmed, lower-cased)."""
    book = read_table(spark, data_dir, "question_codebook").filter(F.col("unit_rule").isNotNull())
    named = {r[0] for r in book.select(F.lower(F.trim("feature"))).collect()}
    return [c for c in columns if c.lower() in named]


def normalize_units(spark: SparkSession, data_dir: str, min_light: int = 10) -> DataFrame:
    """Mixed-unit weight and height answers in pounds and centimetres.

    After the column's sentinel rule, a column with more than ``min_light``
    values below 200 is a weight, otherwise a height.
    """
    rows, feats = _train(spark, data_dir)
    cols = unit_columns(spark, data_dir, feats)
    fam = fit_sentinel_families(rows, cols)
    clean = {c: sentinel_expr(c, fam[c]) for c in cols}
    light = rows.agg(*[F.sum((clean[c] < 200).cast("long")).alias(c) for c in cols]).first() if cols else {}
    is_weight = {c: (light[c] or 0) > min_light for c in cols}
    weight = next((c for c in cols if is_weight[c]), None)
    height = next((c for c in cols if not is_weight[c]), None)
    null = F.lit(None).cast("double")
    return rows.select(
        ID,
        (weight_pounds(clean[weight]) if weight else null).alias("weight_lb"),
        (height_cm(clean[height]) if height else null).alias("height_cm"),
    )


# --------------------------------------------------------------------------
# Column selection by missingness

def drop_low_validity(spark: SparkSession, data_dir: str, threshold: float = 0.20) -> DataFrame:
    """Valid share per answer in train; kept when strictly above the threshold."""
    rows, feats = _train(spark, data_dir)
    st = column_stats(rows, feats)
    share = F.col("count") / F.col("n_rows")
    return st.select("feature", share.alias("valid_share"), (share > threshold).alias("kept"))


def drop_sparse_at_scoring(spark: SparkSession, data_dir: str, threshold: float = 0.30) -> DataFrame:
    """Missing share per answer in the table to score; kept when strictly below the threshold."""
    rows = test_rows(spark, data_dir, keep_nan=True)
    st = column_stats(rows, answer_columns(rows))
    share = F.col("n_missing") / F.col("n_rows")
    return st.select("feature", share.alias("missing_share"), (share < threshold).alias("kept"))


def missing_indicators(spark: SparkSession, data_dir: str, min_score: float = 0.1,
                       min_prev: float = 0.1, max_prev: float = 0.9) -> DataFrame:
    """Is-missing flags with prevalence within bounds and label score above ``min_score``.

    score = |r(m, y)|·N/(N − 1), 0 when the flag is constant.
    """
    rows = labelled_rows(spark, data_dir)
    feats = answer_columns(rows.drop("y"))
    long = rows.unpivot([ID, "y"], feats, "feature", "value").select(
        "feature", is_missing("value").cast("double").alias("m"), F.col("y").cast("double").alias("y")
    )
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("m").alias("prevalence"),
        F.regr_sxy("y", "m").alias("sxy"),
        F.regr_sxx("y", "m").alias("sxx"),
        F.regr_syy("y", "m").alias("syy"),
    ).withColumn("position_all", feature_position(feats))
    den = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(den > 0, F.col("sxy") / den).otherwise(F.lit(0.0))
    score = F.when(F.col("n") > 1, F.abs(r) * F.col("n") / (F.col("n") - 1)).otherwise(F.lit(0.0))
    scored = agg.select("feature", "position_all", "prevalence", score.alias("score"))
    sel = (F.col("prevalence") >= min_prev) & (F.col("prevalence") <= max_prev) & (F.col("score") > min_score)
    scored = scored.withColumn("selected", sel)
    order = Window.partitionBy("selected").orderBy("position_all")
    return scored.select(
        "feature", "prevalence", "score", "selected",
        F.when(F.col("selected"), F.row_number().over(order)).cast("int").alias("position"),
        F.concat(F.col("feature"), F.lit("_isnan")).alias("flag"),
    )


# --------------------------------------------------------------------------
# Types, imputation, ordinal scores and one-hot plans

def fitted_kinds(rows: DataFrame, feats: list[str]) -> DataFrame:
    """(feature, position, n_levels, kind, lmin, lmax) on training rows."""
    return feature_kinds(value_count_table(rows, feats))


def impute_recipe(rows: DataFrame, feats: list[str], skew_rule: float = 0.5) -> DataFrame:
    """(feature, position, kind, fill).  Categorical: mode, ties to the smallest;
    an empty feature gets −1.  Continuous (and [0, 1] answers with 3..7 levels):
    the median when |mean − median| > skew_rule·std, else the mean."""
    vc = value_count_table(rows, feats).persist(StorageLevel.MEMORY_AND_DISK)
    kinds = feature_kinds(vc)
    present = vc.filter(F.col("value").isNotNull())
    mode = present.groupBy("feature").agg(
        F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("mode"),
    )
    st = count_stats(vc).select("feature", "mean", "std")
    med = exact_quantiles(vc, {"median": 0.5})
    k = (
        kinds.join(mode, "feature", "left").join(st, "feature", "left").join(med, "feature", "left")
    )
    unit = (F.col("lmin") >= 0) & (F.col("lmax") <= 1) & (F.col("n_levels") >= 3) & (F.col("n_levels") <= 7)
    kind = F.when(unit, F.lit("continuous")).otherwise(F.col("kind"))
    k = k.withColumn("kind", kind)
    cont_fill = F.when(F.abs(F.col("mean") - F.col("median")) > skew_rule * F.col("std"), F.col("median")).otherwise(
        F.col("mean")
    )
    fill = F.when(F.col("n_levels") == 0, F.lit(-1.0)).when(F.col("kind") == "continuous", cont_fill).otherwise(
        F.col("mode")
    )
    return materialized(k.select("feature", "position", "kind", fill.alias("fill")), vc)


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value per answer: mode for categorical kinds, median or mean for continuous by skew."""
    rows, feats = _train(spark, data_dir)
    return impute_recipe(rows, feats).select("feature", "kind", "fill")


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal answers as rank among train levels / max(levels − 1, 1), for train and test rows.

    The level table (≤ 20 levels per ordinal feature) is broadcast and joined on
    (feature, value); an unseen value scores 1 and a missing one stays NULL.
    """
    rows, feats = _train(spark, data_dir)
    vc = value_count_table(rows, feats)
    kinds = feature_kinds(vc).filter(F.col("kind") == "ordinal").select("feature", "n_levels")
    ordinal = [r["feature"] for r in kinds.collect()]
    levels = vc.filter(F.col("value").isNotNull()).join(kinds, "feature").select(
        "feature", "value",
        ((F.dense_rank().over(Window.partitionBy("feature").orderBy("value")) - 1)
         / F.greatest(F.col("n_levels") - 1, F.lit(1))).alias("level_score"),
    )
    if not ordinal:
        schema = "split string, respondent_id bigint, feature string, value double, score double"
        return spark.createDataFrame([], schema)
    test = test_rows(spark, data_dir, keep_nan=True)
    both = rows.select(F.lit("train").alias("split"), ID, *ordinal).unionByName(
        test.select(F.lit("test").alias("split"), ID, *ordinal)
    )
    long = both.unpivot(["split", ID], ordinal, "feature", "value").select(
        "split", ID, "feature", nan_to_null("value").alias("value")
    )
    joined = long.join(F.broadcast(levels), ["feature", "value"], "left")
    score = F.when(F.col("value").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce("level_score", F.lit(1.0))
    )
    return joined.select("split", ID, "feature", "value", score.alias("score"))


def one_hot_plan(rows: DataFrame, feats: list[str], cap: int = 2000, encode: list[str] | None = None) -> DataFrame:
    """``(feature, level, position)``: dummies per encoded nominal feature, raw ones at position 0.

    ``encode`` names the features to encode instead of the nominal ones.

    Levels are ordered by falling train count (ties to the smaller value), the
    commonest dropped, then one missing flag (level NULL).  Features are walked
    in table order and encoded while the running dummy count stays within the cap.
    """
    vc = value_count_table(rows, feats).persist(StorageLevel.MEMORY_AND_DISK)
    kinds = feature_kinds(vc)
    chosen = kinds.filter(F.col("feature").isin(encode)) if encode is not None else kinds.filter(
        F.col("kind") == "nominal")
    nominal = chosen.select("feature", "position", "n_levels").collect()
    nominal.sort(key=lambda r: r["position"])
    total, encoded, raw = 0, [], []
    for r in nominal:
        k = max(int(r["n_levels"]) - 1, 0) + 1
        if total + k <= cap:
            total += k
            encoded.append(r["feature"])
        else:
            raw.append(r["feature"])
    spark = rows.sparkSession
    schema = "feature string, level double, position int"
    ranked = ranked_values(vc.filter(F.col("feature").isin(encoded))) if encoded else None
    parts = []
    if ranked is not None:
        dummies = ranked.filter(F.col("rank") > 1).select(
            "feature", F.col("value").alias("level"), (F.col("rank") - 1).cast("int").alias("position")
        )
        counts = ranked.groupBy("feature").agg(F.count("rank").alias("_k"))
        flags = counts.select("feature", F.lit(None).cast("double").alias("level"),
                              F.greatest(F.col("_k"), F.lit(1)).cast("int").alias("position"))
        parts += [dummies, flags]
    if raw:
        parts.append(spark.createDataFrame([(f, None, 0) for f in raw], schema))
    if not parts:
        vc.unpersist()
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return materialized(out, vc)


def one_hot(spark: SparkSession, data_dir: str, cap: int = 2000) -> DataFrame:
    """The one-hot plan for nominal answers under the dummy cap."""
    rows, feats = _train(spark, data_dir)
    return one_hot_plan(rows, feats, cap)


# --------------------------------------------------------------------------
# PCA

def _eig_table(values: np.ndarray, vectors: np.ndarray, ratio: float | None, n_components: int | None):
    """Sorted eigenpairs, sign-fixed, cut to the fewest reaching ``ratio`` (or ``n_components``)."""
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order]
    for j in range(vectors.shape[1]):
        if vectors[np.argmax(np.abs(vectors[:, j])), j] < 0:
            vectors[:, j] = -vectors[:, j]
    trace = values.sum()
    share = values / trace if trace > 0 else np.zeros_like(values)
    cum = np.cumsum(share)
    if n_components is not None:
        k = min(n_components, len(values))
    elif ratio is not None and trace > 0:
        k = int(np.searchsorted(cum, ratio - 1e-12) + 1)
        k = min(k, len(values))
    else:
        k = len(values)
    return values[:k], share[:k], cum[:k], vectors[:, :k]


def pca_fit(rows: DataFrame, cols: list[str], ratio: float | None = 0.97,
            n_components: int | None = None):
    """Mean-filled, centred, unscaled PCA of ``cols``: (means, eigenvalues, ratios, cum, loadings D×k)."""
    means = rows.agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols]).first()
    mu = {c: (0.0 if means[c] is None else float(means[c])) for c in cols}
    filled = rows.select(*[F.coalesce(nan_to_null(c), F.lit(mu[c])).alias(c) for c in cols])
    _, _, cov = complete_moment_matrix(filled, cols)
    vals, vecs = np.linalg.eigh(cov)
    ev, share, cum, load = _eig_table(vals, vecs, ratio, n_components)
    return mu, ev, share, cum, load


def pca(spark: SparkSession, data_dir: str, cols: list[str] | None = None, ratio: float = 0.97) -> DataFrame:
    """Components of the count-answer block reaching the explained-variance ratio."""
    rows, _ = _train(spark, data_dir)
    cols = list(cols or PCA_BLOCK)
    _, ev, share, cum, load = pca_fit(rows, cols, ratio)
    data = [(i + 1, float(ev[i]), float(share[i]), float(cum[i]), [float(x) for x in load[:, i]])
            for i in range(len(ev))]
    schema = "component int, eigenvalue double, ratio double, cum_ratio double, loadings array<double>"
    return spark.createDataFrame(data, schema)


def block_pca(spark: SparkSession, data_dir: str, min_dummies: int = 6, ratio: float = 0.90,
              cap: int = 2000) -> DataFrame:
    """A separate PCA per one-hot block of at least ``min_dummies`` dummies.

    Dummies of one block are mutually exclusive 0/1 columns, so the block's
    covariance is diag(p) − ppᵀ with p the dummy shares: the value counts of
    the feature give every block's covariance without another pass over rows.
    """
    rows, feats = _train(spark, data_dir)
    plan = one_hot_plan(rows, feats, cap).filter(F.col("position") > 0)
    sizes = plan.groupBy("feature").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= min_dummies)
    big = [r["feature"] for r in sizes.collect()]
    schema = "feature string, component int, eigenvalue double, ratio double, cum_ratio double"
    if not big:
        return spark.createDataFrame([], schema)
    vc = value_count_table(rows, big)
    n_rows = rows.count()
    counts = plan.filter(F.col("feature").isin(big)).join(
        vc.select("feature", F.col("value").alias("level"), "n"), ["feature", "level"], "left"
    ).select("feature", "position", F.coalesce("n", F.lit(0)).alias("n")).collect()
    # the missing flag joins on a NULL level, which never matches; count it directly
    miss = {r["feature"]: r["n"] for r in vc.filter(F.col("value").isNull()).collect()}
    blocks: dict[str, dict[int, float]] = {}
    for r in counts:
        blocks.setdefault(r["feature"], {})[r["position"]] = float(r["n"])
    out = []
    for feat, by_pos in blocks.items():
        last = max(by_pos)
        by_pos[last] = float(miss.get(feat, 0))
        p = np.array([by_pos[k] for k in sorted(by_pos)]) / n_rows
        cov = np.diag(p) - np.outer(p, p)
        vals, vecs = np.linalg.eigh(cov)
        ev, share, cum, _ = _eig_table(vals, vecs, ratio, None)
        out += [(feat, i + 1, float(ev[i]), float(share[i]), float(cum[i])) for i in range(len(ev))]
    return spark.createDataFrame(out, schema)


# --------------------------------------------------------------------------
# Scaling, pruning and polynomial terms

def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train mean and population std per answer; constant or empty answers are not kept."""
    rows, feats = _train(spark, data_dir)
    st = column_stats(rows, feats)
    kept = F.coalesce(F.col("min") < F.col("max"), F.lit(False))
    return st.select("feature", "mean", "std", kept.alias("kept"))


def _continuous(rows: DataFrame, feats: list[str]) -> list[str]:
    k = fitted_kinds(rows, feats).filter(F.col("kind") == "continuous").select("feature", "position").collect()
    return [r["feature"] for r in sorted(k, key=lambda r: r["position"])]


def prune_plan(corr: np.ndarray, target: np.ndarray, var: np.ndarray, threshold: float) -> np.ndarray:
    """Greedy pruning over pairs i < j with |r| ≥ threshold; returns the kept mask.

    The one with the smaller label score is dropped; equal scores drop the
    smaller variance, then the later column.  The inner loop goes on after
    column i itself is dropped, so i can still eliminate later partners.
    """
    d = len(target)
    kept = np.ones(d, dtype=bool)
    for i in range(d):
        if not kept[i]:
            continue
        for j in range(i + 1, d):
            if not kept[j] or abs(corr[i, j]) < threshold:
                continue
            if target[i] != target[j]:
                loser = i if target[i] < target[j] else j
            elif var[i] != var[j]:
                loser = i if var[i] < var[j] else j
            else:
                loser = j
            kept[loser] = False
    return kept


def prune_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.90) -> DataFrame:
    """Continuous answers kept after dropping the less label-correlated of each highly correlated pair."""
    rows = labelled_rows(spark, data_dir)
    feats = answer_columns(rows.drop("y"))
    base = train_rows(spark, data_dir, keep_nan=True)
    cont = _continuous(base, feats)
    fills = {r["feature"]: r["fill"] for r in impute_recipe(base, feats).collect()}
    filled = written(rows.select(*[F.coalesce(nan_to_null(c), F.lit(float(fills[c]))).alias(c) for c in cont],
                                 F.col("y").cast("double").alias("y")), "filled-answers")  # read three times
    cols = cont + ["y"]
    _, _, cov = complete_moment_matrix(filled, cols)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = cov / np.outer(sd, sd)
    corr = np.nan_to_num(corr)
    d = len(cont)
    target = np.abs(corr[:d, d])
    kept = prune_plan(corr[:d, :d], target, np.diag(cov)[:d], threshold)
    return spark.createDataFrame([(c, bool(k)) for c, k in zip(cont, kept)], "feature string, kept boolean")


def correlated_terms(rows: DataFrame, cols: list[str], budget: int) -> list[tuple[str, str]]:
    """At most ``budget`` terms of degree two: squares in column order, then the most
    inter-correlated pairs (|r| descending, undefined r as 0, ties in column order)."""
    terms = [(c, c) for c in cols][:budget]
    left = budget - len(terms)
    if left > 0 and len(cols) > 1:
        pos = {c: i for i, c in enumerate(cols)}
        pairs = pairwise_moments(rows, cols).filter(F.col("i") < F.col("j")).select("a", "b", "r").collect()
        pairs.sort(key=lambda r: (-abs(r["r"] or 0.0), pos[r["a"]], pos[r["b"]]))
        terms += [(r["a"], r["b"]) for r in pairs[:left]]
    return terms


def poly_unsupervised(spark: SparkSession, data_dir: str, budget: int = 20) -> DataFrame:
    """Degree-two terms of the continuous answers, within a budget."""
    rows, feats = _train(spark, data_dir)
    terms = correlated_terms(rows, _continuous(rows, feats), budget)
    return spark.createDataFrame([(i + 1, a, b) for i, (a, b) in enumerate(terms)],
                                 "position int, a string, b string")


__all__ = [
    "recode_labels", "add_bias", "drop_leading_columns", "stride_sample", "sample_n", "holdout_split",
    "stratified_kfold", "class_weights", "recode_sentinels", "soft_clean", "normalize_units",
    "drop_low_validity", "drop_sparse_at_scoring", "missing_indicators", "impute", "encode_ordinal",
    "one_hot", "pca", "block_pca", "standardize", "prune_correlated", "poly_unsupervised",
    "guess_column_roles", "poly_supervised",
]


# --------------------------------------------------------------------------
# Role guessing

AGE_RANGE = (18, 99)
WEIGHT_RANGE = (50, 999)
METRIC_RANGE = (9000, 9998)
HEIGHT_RANGE = (200, 711)
# Distinct levels that mark a yes/no item, and a four-level item, with unsure and refused codes.
YES_NO_LEVELS = (1.0, 2.0, 7.0, 9.0)
FOUR_LEVELS = (1.0, 2.0, 3.0, 4.0, 7.0, 9.0)
QUESTION_ROLES = [("cholesterol", YES_NO_LEVELS), ("diabetes", FOUR_LEVELS), ("blood_pressure", FOUR_LEVELS)]


def role_profile(rows: DataFrame, feats: list[str]) -> DataFrame:
    """Per answer, after the light pre-clean: the range shares, median, population
    std and level counts the role rules score on (one row per feature).

    The rows are read once, to count the values of each answer; all else comes from these counts.
    """
    raw = long_values(rows, feats).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    rule = fit_soft_clean(raw, feats, counted=True)
    flags = rows.sparkSession.createDataFrame([(c, bool(rule[c])) for c in feats], "feature string, _zero boolean")
    clean = raw.join(F.broadcast(flags), "feature").select("feature", soft_clean_expr(F.col("value"), F.col("_zero")).alias("value"), "n")
    counts = clean.groupBy("feature", "value").agg(F.sum("n").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    med = exact_quantiles(counts, {"median": 0.5})

    v, n = F.col("value"), F.col("n")
    present = F.sum(F.when(v.isNotNull(), n))

    def share(lo, hi):
        return F.sum(F.when(v.isNotNull(), F.when((v >= lo) & (v <= hi), n).otherwise(0))) / present

    # Distances from the median keep the sums exact for whole-number answers, so equal columns get equal scores.
    off = v - F.col("median")
    mean_off = F.sum(n * off) / present
    agg = counts.join(F.broadcast(med), "feature", "left").groupBy("feature").agg(
        F.coalesce(present, F.lit(0)).alias("n"),
        share(*AGE_RANGE).alias("age_share"),
        share(*WEIGHT_RANGE).alias("weight_share"),
        share(*METRIC_RANGE).alias("metric_share"),
        share(*HEIGHT_RANGE).alias("height_share"),
        F.when(present > 0, F.sqrt(F.greatest(F.sum(n * off * off) / present - mean_off * mean_off, F.lit(0.0)))).alias("std"),
        F.count(v).alias("levels"),
        F.count(F.when(v.isin(*YES_NO_LEVELS), v)).alias("yes_no_levels"),
        F.count(F.when(v.isin(*FOUR_LEVELS), v)).alias("four_levels"),
        F.first("median").alias("median"),
    )
    return materialized(agg.withColumn("position", feature_position(feats)), counts, raw)


def guess_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely age, weight, height, cholesterol, diabetes and blood-pressure
    columns, judged from their values alone; ties go to the earlier column."""
    rows, feats = _train(spark, data_dir)
    prof = sorted(role_profile(rows, feats).collect(), key=lambda r: r["position"])

    def best(eligible, score, taken=()):
        win = None
        for r in prof:
            if r["feature"] in taken or not r["n"] or not eligible(r):
                continue
            s = float(score(r))
            if win is None or s > win[1]:
                win = (r["feature"], s)
        return win

    def med(r):
        return r["median"]

    out = [
        ("age", best(lambda r: r["age_share"] > 0.9,
                     lambda r: -abs(med(r) - 50) - 0.1 * abs(r["std"] - 15))),
        ("weight", best(lambda r: r["weight_share"] > 0.6 or r["metric_share"] > 0.05,
                        lambda r: -abs(med(r) - 170) + (0.5 if 80 <= med(r) <= 300 else 0.0))),
        ("height", best(lambda r: r["height_share"] > 0.3 or r["metric_share"] > 0.05,
                        lambda r: r["height_share"] + 0.3 * r["metric_share"])),
    ]
    taken: list[str] = []
    for role, levels in QUESTION_ROLES:
        col = "yes_no_levels" if levels is YES_NO_LEVELS else "four_levels"
        win = best(lambda r: 1 <= r["levels"] <= 6, lambda r, c=col: r[c] / r["levels"], taken)
        if win:
            taken.append(win[0])
        out.append((role, win))
    data = [(role, w[0] if w else None, w[1] if w else None) for role, w in out]
    return spark.createDataFrame(data, "role string, feature string, score double")


# --------------------------------------------------------------------------
# Label-scored polynomial terms

def _standardized_inputs(base: DataFrame, feats: list[str]):
    """Continuous answers filled as ``impute`` fills them and z-scored, plus the
    PCA block's component scores: two lists of (name, expression)."""
    cont = _continuous(base, feats)
    fills = {r["feature"]: r["fill"] for r in impute_recipe(base, feats).collect()}
    st = {r["feature"]: r for r in column_stats(base, cont).collect()} if cont else {}
    group_a = []
    for c in cont:
        mu, sd = st[c]["mean"], st[c]["std"]
        if mu is None or not sd:
            continue
        x = F.coalesce(nan_to_null(c), F.lit(float(fills[c])))
        group_a.append((c, (x - F.lit(float(mu))) / F.lit(float(sd))))
    mu_p, ev, _, _, load = pca_fit(base, PCA_BLOCK, 0.97)
    group_b = []
    for k in range(load.shape[1]):
        score = sum((F.coalesce(nan_to_null(c), F.lit(mu_p[c])) - F.lit(mu_p[c])) * F.lit(float(load[i, k]))
                    for i, c in enumerate(PCA_BLOCK))
        group_b.append((f"pca_{k + 1}", score / F.lit(float(np.sqrt(ev[k])) if ev[k] > 0 else 1.0)))
    return group_a, group_b


_TERM_SCHEMA = "k int, s double, q double, c double"


def _term_batches(names: list[str], cands: list[tuple[str, str]]):
    ia = np.array([names.index(a) for a, _ in cands])
    ib = np.array([names.index(b) for _, b in cands])

    def run(batches):
        s = np.zeros(len(cands) + 1)
        q = np.zeros(len(cands) + 1)
        c = np.zeros(len(cands) + 1)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.column_stack([b.column(n).to_numpy(zero_copy_only=False) for n in names]).astype(float)
            y = b.column("y").to_numpy(zero_copy_only=False).astype(float)
            t = x[:, ia] * x[:, ib]
            s[:-1] += t.sum(0)
            q[:-1] += (t * t).sum(0)
            c[:-1] += (t * y[:, None]).sum(0)
            s[-1] += b.num_rows
            q[-1] += y.sum()
            c[-1] += (y * y).sum()
        yield pa.RecordBatch.from_pydict({"k": pa.array(np.arange(len(cands) + 1), pa.int32()),
                                          "s": s, "q": q, "c": c})

    return run


def term_sums(rows: DataFrame, names: list[str], cands: list[tuple[str, str]]) -> dict:
    """Σt, Σt² and Σt·y for every candidate term t = a·b, plus n, Σy and Σy², in one pass.

    Each partition multiplies its Arrow batches' columns in NumPy and emits one
    row per candidate; Spark adds the partition rows by candidate, so the
    shuffle is partitions × candidates rows whatever the row count.
    """
    parts = rows.select("y", *names).mapInArrow(_term_batches(names, cands), _TERM_SCHEMA)
    tot = {r["k"]: r for r in parts.groupBy("k").agg(*[F.sum(c).alias(c) for c in ("s", "q", "c")]).collect()}
    m = len(cands)
    last = tot.get(m)
    return {
        "n": last["s"] if last else 0.0, "sy": last["q"] if last else 0.0, "syy": last["c"] if last else 0.0,
        "s": [tot[k]["s"] if k in tot else 0.0 for k in range(m)],
        "q": [tot[k]["q"] if k in tot else 0.0 for k in range(m)],
        "c": [tot[k]["c"] if k in tot else 0.0 for k in range(m)],
    }


def poly_supervised_plan(named: DataFrame, names: list[str], top_k_pairs: int = 256,
                         min_abs_corr: float = 0.0) -> list[tuple]:
    """Squares of every input ``names`` and products of every two of them,
    scored by |r(term, y)|·N/(N − 1) (0 for a constant term) in one aggregate.
    Keeps terms scoring at least ``min_abs_corr``; only products are capped, to
    the ``top_k_pairs`` best.  Squares come first by score, then products in
    candidate order."""
    squares = [(n, n) for n in names]
    products = [(names[i], names[j]) for i in range(len(names)) for j in range(i + 1, len(names))]
    cands = squares + products
    r = term_sums(named, names, cands)
    n = float(r["n"])
    vy = r["syy"] - r["sy"] ** 2 / n
    scores = []
    for k in range(len(cands)):
        vt = r["q"][k] - r["s"][k] ** 2 / n
        cov = r["c"][k] - r["s"][k] * r["sy"] / n
        ok = vt > 1e-12 * max(r["q"][k], 1e-300) and vy > 0
        scores.append(abs(cov / np.sqrt(vt * vy)) * n / (n - 1) if ok else 0.0)
    sq = [(a, b, "square", s) for (a, b), s in zip(squares, scores[: len(squares)]) if s >= min_abs_corr]
    sq.sort(key=lambda t: -t[3])
    pr_scored = [(i, a, b, s) for i, ((a, b), s) in enumerate(zip(products, scores[len(squares):]))
                 if s >= min_abs_corr]
    best = sorted(pr_scored, key=lambda t: (-t[3], t[0]))[:top_k_pairs]
    pr = [(a, b, "product", s) for _, a, b, s in sorted(best)]
    return sq + pr


def supervised_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled rows as id, y and the standardised continuous answers and PCA scores, and the names of these."""
    base = train_rows(spark, data_dir, keep_nan=True)
    group_a, group_b = _standardized_inputs(base, answer_columns(base))
    inputs = group_a + group_b
    used = list(dict.fromkeys([*[n for n, _ in group_a], *PCA_BLOCK]))
    labelled = written(labelled_rows(spark, data_dir).select(ID, "y", *used), "labelled-answers")  # joined once, read twice
    rows = labelled.select(ID, F.col("y").cast("double").alias("y"), *[e.alias(n) for n, e in inputs])
    return rows, [n for n, _ in inputs]


def append_terms(rows: DataFrame, terms: list[tuple]) -> DataFrame:
    """``rows`` with a column for each term: ``<a>_squared`` or ``<a>_times_<b>``."""
    return rows.select("*", *[(F.col(a) * F.col(b)).alias(f"{a}_squared" if kind == "square" else f"{a}_times_{b}")
                              for a, b, kind, _ in terms])


def poly_supervised(spark: SparkSession, data_dir: str, top_k_pairs: int = 256, min_abs_corr: float = 0.0) -> DataFrame:
    """Labelled rows with their standardised inputs and the degree-two terms chosen by label score, best squares first."""
    rows, names = supervised_inputs(spark, data_dir)
    return append_terms(rows, poly_supervised_plan(rows, names, top_k_pairs, min_abs_corr))
