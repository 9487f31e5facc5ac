"""Cross-validation, hyper-parameter search and model selection.

All fold models of all candidates train together: the compressed design table
carries each row's fold, every model holds one fold out, and one gradient pass
per step serves the whole search (see ``tabml.operators.gradient``).  Scores
for threshold tuning come from one Arrow map over the same compressed rows,
and thresholds and metrics are grouped aggregates keyed by (candidate, fold).
The results cache is an ordinary table: reuse is a join, the work left is an
anti-join, and new results are appended as a new version of the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.scores import f1_from, safe_ratio, sigmoid
from tabml.operators.batch_scores import fold_score_counts, fold_scores
from tabml.operators.design import DESIGN_CODES, DesignRecipe, apply_design, fit_design
from tabml.operators.evaluate import (
    best_thresholds,
    confusion_counts,
    metric_columns,
    score_counts,
    threshold_sweep,
)
from tabml.operators.gradient import GradientData
from tabml.operators.ordered import running_totals
from tabml.operators.profile import materialized
from tabml.operators.sampling import stratified_folds
from tabml.operators.trainers import ModelSpec, train_models
from tabml.plans.modelling import GAMMA, LAMBDA, STEPS, design_answers
from tabml.sources.outputs import new_work_path, save
from tabml.sources.stored import BIAS_FEATURE, MODELS, WEIGHTS
from tabml.sources.survey import ID, read_table, test_rows

K = 5
CACHE = "grid_cache"
CANDIDATES = "tuning_candidates"
FIGURES = ("train_mean", "train_std", "val_mean", "val_std")
SETTING_TOLERANCE = 1e-5  # relative: the cache stores rounded settings
# The 5 × 5 search grid of rates and penalties.
SEARCH_GAMMAS = (0.001, 0.01, 0.1, 0.5, 1.0)
SEARCH_LAMBDAS = (1e-8, 1e-7, 1e-6, 1e-5, 1e-4)


def grid_gammas() -> list[float]:
    """Rates 10^(−3 + 0.6k), k = 0..5: log-spaced from 0.001 to 1."""
    return [10 ** (-3 + 0.6 * k) for k in range(6)]


def grid_lambdas() -> list[float]:
    """Penalty 0, then 10^(−8 + 0.75k), k = 0..4: log-spaced from 1e-8 to 1e-5."""
    return [0.0] + [10 ** (-8 + 0.75 * k) for k in range(5)]


@dataclass(frozen=True)
class Candidate:
    lam: float
    gamma: float
    steps: int = STEPS
    optimizer: str = "gd"
    schedule: str = "none"
    balanced: bool = False

    def specs(self, k: int = K) -> list[ModelSpec]:
        return [ModelSpec(self.lam, self.gamma, self.steps, self.optimizer, self.schedule, self.balanced, f)
                for f in range(k)]


# --------------------------------------------------------------------------
# Shared machinery

@dataclass
class FoldedDesign:
    """The labelled design with stratified folds: its rows, and compressed with the folds as groups."""

    recipe: DesignRecipe
    rows: DataFrame
    data: GradientData


def folded_design(spark: SparkSession, data_dir: str, k: int = K) -> FoldedDesign:
    """Read, join and cut the labelled interviews once; several searches can share the result."""
    answers = design_answers(spark, data_dir, to_split=True)
    recipe = fit_design(answers)
    rows = apply_design(stratified_folds(answers, "y", k), recipe, [ID, "y", "fold"])
    return FoldedDesign(recipe, rows, GradientData(rows, recipe.names, "y", "fold"))


def fold_data(spark: SparkSession, data_dir: str, k: int = K):
    """Design recipe, and the compressed design with stratified folds as groups."""
    design = folded_design(spark, data_dir, k)
    return design.recipe, design.data


def train_candidates(data: GradientData, cands: list[Candidate], k: int = K, track: bool = False):
    """Train every candidate's k fold models side by side; weights are (D, C·k)."""
    specs = [s for c in cands for s in c.specs(k)]
    return train_models(data, specs, track=track)


def pooled_thresholds(val_scores: DataFrame) -> DataFrame:
    """Per candidate, the best-F1 threshold over pooled out-of-fold scores."""
    sweep = threshold_sweep(score_counts(val_scores, ["cand"], n="n"), ["cand"])
    return best_thresholds(sweep, ["cand"]).select("cand", "threshold")


def fold_metrics_at(val_scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(cand, fold, accuracy, precision, recall, f1, …) at each candidate's threshold."""
    joined = val_scores.join(F.broadcast(thresholds), "cand")
    pred = (F.col("p") >= F.col("threshold")).cast("int")
    cc = confusion_counts(joined, ["cand", "fold"], pred, n="n")
    return cc.select("cand", "fold", *metric_columns())


def own_threshold_f1(scores: DataFrame, groups: list[str]) -> DataFrame:
    """F1 at each group's own best threshold (groups such as cand, fold, part)."""
    sweep = threshold_sweep(score_counts(scores, groups, n="n"), groups)
    return best_thresholds(sweep, groups).select(*groups, "f1")


def best_fold_f1(counts: DataFrame, with_train: bool) -> list[Row]:
    """(cand, fold, part, f1): each fold model's best F1 over all thresholds, on its own fold and, if asked for, on the rows it learned from.

    ``counts`` comes from ``fold_score_counts``.  Both parts are swept in one order of the scores.
    """
    parts = ["val", "train"] if with_train else ["val"]
    sums = [f"{kind}_{part}" for part in parts for kind in ("pos", "neg")]
    counts = counts.groupBy("cand", "fold", "p").agg(*[F.sum(c).alias(c) for c in sums]).persist(StorageLevel.MEMORY_AND_DISK)
    totals = counts.groupBy("cand", "fold").agg(*[F.sum(f"pos_{part}").alias(f"all_{part}") for part in parts])
    sweep = running_totals(counts, ["cand", "fold"], ["p"], sums, descending=True).join(F.broadcast(totals), ["cand", "fold"])
    best = []
    for part in parts:
        hit = F.col(f"cum_pos_{part}")
        f1 = f1_from(safe_ratio(hit, hit + F.col(f"cum_neg_{part}")), safe_ratio(hit, F.col(f"all_{part}")))
        best.append(F.max(F.when(hit + F.col(f"cum_neg_{part}") > 0, f1)).alias(part))
    found = sweep.groupBy("cand", "fold").agg(*best).unpivot(["cand", "fold"], parts, "part", "f1").where("f1 is not null").collect()
    counts.unpersist()
    return found


def cv_summary(data: GradientData, weights: np.ndarray, n_cand: int, k: int = K) -> DataFrame:
    """Per candidate: pooled threshold and the plain mean over folds of the four metrics.

    The out-of-fold scores feed several jobs (threshold buckets, the sweep, the
    per-fold counts), so they are computed once and held until the per-candidate
    result, one row each, has been collected.
    """
    val = fold_scores(data.rows, data.features, weights, n_cand, k).persist(StorageLevel.MEMORY_AND_DISK)
    thr = pooled_thresholds(val)
    per_fold = fold_metrics_at(val, thr)
    means = per_fold.groupBy("cand").agg(*[F.avg(c).alias(c) for c in ("accuracy", "precision", "recall", "f1")])
    return materialized(means.join(F.broadcast(thr), "cand"), val)


# --------------------------------------------------------------------------
# Cross-validation and the fold ensemble

def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified CV of L2 logistic regression with one pooled out-of-fold threshold."""
    _, data = fold_data(spark, data_dir)
    out = train_candidates(data, [Candidate(LAMBDA, GAMMA)])
    res = cv_summary(data, out.weights, 1).select("threshold", "accuracy", "precision", "recall", "f1")
    return _materialized(res, data)


def _materialized(df: DataFrame, data: GradientData) -> DataFrame:
    """Compute a small result, release the cached design, and return the rows as a DataFrame."""
    rows = df.collect()
    data.release()
    return df.sparkSession.createDataFrame(rows, df.schema)


def kfold_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean test probability of the five fold models, cut at the pooled out-of-fold threshold."""
    recipe, data = fold_data(spark, data_dir)
    out = train_candidates(data, [Candidate(LAMBDA, GAMMA)])
    val = fold_scores(data.rows, data.features, out.weights, 1, K).persist(StorageLevel.MEMORY_AND_DISK)
    thr_rows = pooled_thresholds(val).collect()
    thr = spark.createDataFrame(thr_rows, "cand int, threshold double")
    per_fold = fold_metrics_at(val, thr).collect()
    val.unpersist()
    threshold = float(thr_rows[0]["threshold"])
    best_fold = min(per_fold, key=lambda r: (-r["f1"], r["fold"]))["fold"]
    data.release()
    design = apply_design(test_rows(spark, data_dir), recipe, [ID])
    probs = [sigmoid(sum(F.col(c) * F.lit(float(out.weights[d, f])) for d, c in enumerate(recipe.names)))
             for f in range(K)]
    p = sum(probs) / F.lit(float(K))
    return design.select(ID, p.alias("p")).select(
        ID, "p", F.when(F.col("p") >= threshold, 1).otherwise(-1).alias("prediction"),
        F.lit(int(best_fold)).alias("best_fold"),
    )


CURVE_FIGURES = tuple(f"{part}_{kind}_{stat}" for kind in ("loss", "f1") for part in ("train", "val") for stat in ("mean", "std"))


def curve_rows(history: list[dict], models: slice, steps: int) -> list[tuple]:
    """(step, *CURVE_FIGURES) of the fold models in ``models``, for steps 1..``steps`` of a tracked training run."""
    def f1(tp, fp, fn):
        den = 2 * tp + fp + fn
        return np.where(den > 0, 2 * tp / np.where(den > 0, den, 1), 0.0)

    rows = []
    for h in history[:steps]:
        s = {name: sums[models] for name, sums in h["sums"].items()}
        row = [h["step"]]
        for values in (s["sp_t"] / np.maximum(s["n1"] + s["n0"], 1), s["sp_v"] / np.maximum(s["nv"], 1),
                       f1(s["tp_t"], s["fp_t"], s["fn_t"]), f1(s["tp_v"], s["fp_v"], s["fn_v"])):
            row += [float(np.mean(values)), float(np.std(values, ddof=1))]
        rows.append(tuple(row))
    return rows


def learning_curves(spark: SparkSession, data_dir: str, design: FoldedDesign | None = None) -> DataFrame:
    """Per step: train and validation loss (softplus form) and F1 at 0.5, mean and spread over folds.

    A ``design`` made before is used as it is, and kept.
    """
    data = (design or folded_design(spark, data_dir)).data
    out = train_candidates(data, [Candidate(LAMBDA, GAMMA)], track=True)
    if design is None:
        data.release()
    rows = curve_rows(out.history, slice(None), STEPS)
    best = min(rows, key=lambda r: (r[3], r[0]))[0] if rows else None
    schema = ", ".join(["step int", *[f"{c} double" for c in CURVE_FIGURES]])
    return spark.createDataFrame(rows, schema).withColumn("best_step", F.lit(best).cast("int"))


# --------------------------------------------------------------------------
# Grid searches

def _grid_f1(spark: SparkSession, data_dir: str, cells: list[tuple[float, float]], with_train: bool,
             steps: int = STEPS, design: FoldedDesign | None = None):
    data = (design or folded_design(spark, data_dir)).data
    cands = [Candidate(lam, gamma, steps, balanced=True) for gamma, lam in cells]
    out = train_candidates(data, cands)
    f1 = best_fold_f1(fold_score_counts(data.rows, data.features, out.weights, K), with_train)
    if design is None:
        data.release()
    return f1


def random_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation F1 (threshold tuned per fold) over the γ × λ grid, and the best cell."""
    cells = [(g, lam) for g in SEARCH_GAMMAS for lam in SEARCH_LAMBDAS]
    f1 = _grid_f1(spark, data_dir, cells, with_train=False)
    by_cell: dict[int, list[float]] = {}
    for r in f1:
        by_cell.setdefault(r["cand"], []).append(r["f1"])
    rows = [(cells[c][0], cells[c][1], float(np.mean(v))) for c, v in sorted(by_cell.items())]
    best = min(rows, key=lambda r: (-r[2], r[0], r[1]))
    return spark.createDataFrame([(g, lam, v, (g, lam) == best[:2]) for g, lam, v in rows],
                                 "gamma double, lambda_ double, val_f1 double, best boolean")


def cached_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cached summary per (gamma, lambda_, max_iters, n_folds) with the number of runs."""
    return latest_cells(read_table(spark, data_dir, CACHE))


def latest_cells(cache: DataFrame) -> DataFrame:
    """Per (gamma, lambda_, max_iters, n_folds): the latest run (ties to higher val_mean, then
    train_mean) and the number of runs, from a results-cache table."""
    keys = ["gamma", "lambda_", "max_iters", "n_folds"]
    vals = ["train_mean", "train_std", "val_mean", "val_std", "run_at"]
    latest = F.max_by(F.struct(*vals), F.struct("run_at", "val_mean", "train_mean")).alias("r")
    return cache.groupBy(*keys).agg(latest, F.count(F.lit(1)).alias("runs")).select(
        *keys, *[F.col(f"r.{v}").alias(v) for v in vals], "runs"
    ).select("gamma", "lambda_", F.col("max_iters").cast("int"), F.col("n_folds").cast("int"),
             "train_mean", "train_std", "val_mean", "val_std", F.col("run_at").cast("timestamp"),
             F.col("runs").cast("long"))


def cached_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse stored grid-search results: the latest summary per grid cell and run setting."""
    return cached_cells(spark, data_dir)


def same_setting(stored: str, wanted: str) -> Column:
    """Whether a rounded setting from the cache stands for the wanted one; 0 only for 0."""
    return F.abs(F.col(stored) - F.col(wanted)) <= SETTING_TOLERANCE * F.abs(F.col(wanted))


def grid_work_left(spark: SparkSession, data_dir: str, n_folds: int = K) -> DataFrame:
    """Requested (gamma, lambda_, max_iters) cells with no cached result at ``n_folds`` folds."""
    wanted = read_table(spark, data_dir, CANDIDATES).filter(F.col("lambda_").isNotNull() & ~F.isnan("lambda_")).select(
        "gamma", "lambda_", F.col("max_iters").cast("int")
    ).distinct()
    done = read_table(spark, data_dir, CACHE).filter(F.col("n_folds") == n_folds).select(
        F.col("gamma").alias("_gamma"), F.col("lambda_").alias("_lambda"), F.col("max_iters").cast("int").alias("_iters")
    )
    is_done = (F.col("max_iters") == F.col("_iters")) & same_setting("_gamma", "gamma") & same_setting("_lambda", "lambda_")
    return wanted.join(done, is_done, "left_anti")


def train_val_grid(spark: SparkSession, data_dir: str, steps: int = STEPS,
                   cache_in: str | None = None, cache_out: str | None = None, design: FoldedDesign | None = None) -> DataFrame:
    """Train and validation F1 (mean and sample std over folds) for every γ × λ cell.

    If the results cache (``cache_in``, by default the data folder's) holds every
    cell for this step and fold count, its latest figures are returned.
    Otherwise all cells are trained together, so figures of different runs never
    mix, and the cache with the new cells is written to ``cache_out``: give it as
    ``cache_in`` to later runs.  A ``design`` made before is used as it is, and kept.
    """
    cells = [(g, lam) for g in grid_gammas() for lam in grid_lambdas()]
    cache = spark.read.parquet(cache_in) if cache_in else read_table(spark, data_dir, CACHE)
    grid = spark.createDataFrame(cells, "cell_gamma double, cell_lambda double")
    latest = F.max_by(F.struct(*FIGURES), F.struct("run_at", "val_mean", "train_mean")).alias("r")
    cached = cache.join(F.broadcast(grid), belongs_to_cell(steps, K)).groupBy("cell_gamma", "cell_lambda").agg(latest)
    rows = cached.select("cell_gamma", "cell_lambda", "r.*").collect()
    schema = "gamma double, lambda_ double, train_mean double, train_std double, val_mean double, val_std double"
    if len(rows) == len(cells):
        if cache_out:
            save(cache.write, cache_out)
        return spark.createDataFrame([tuple(r) for r in rows], schema)
    acc: dict[tuple[int, str], list[float]] = {}
    for r in _grid_f1(spark, data_dir, cells, with_train=True, steps=steps, design=design):
        acc.setdefault((r["cand"], r["part"]), []).append(r["f1"])
    rows = [(*cell, *[float(f) for part in ("train", "val") for f in (np.mean(acc[i, part]), np.std(acc[i, part], ddof=1))])
            for i, cell in enumerate(cells)]
    result = spark.createDataFrame(rows, schema)
    upsert_cache(cache, result, steps, K, cache_out or new_work_path(spark, CACHE))
    return result


def belongs_to_cell(steps: int, n_folds: int) -> Column:
    """Whether a cache row holds a result of the cell (cell_gamma, cell_lambda) for this step and fold count."""
    return ((F.col("max_iters") == steps) & (F.col("n_folds") == n_folds)
            & same_setting("gamma", "cell_gamma") & same_setting("lambda_", "cell_lambda"))


def upsert_cache(cache: DataFrame, new: DataFrame, steps: int, n_folds: int, path: str) -> DataFrame:
    """Write ``cache`` with ``new`` cells replacing the rows that belong to them; returns the written table."""
    fresh = new.select(
        "gamma", "lambda_", F.lit(steps).cast("int").alias("max_iters"), F.lit(n_folds).cast("int").alias("n_folds"),
        *FIGURES, F.current_timestamp().alias("run_at"),
    )
    replaced = new.select(F.col("gamma").alias("cell_gamma"), F.col("lambda_").alias("cell_lambda"))
    kept = cache.select(*fresh.columns).join(F.broadcast(replaced), belongs_to_cell(steps, n_folds), "left_anti")
    save(kept.unionByName(fresh).write, path)
    return cache.sparkSession.read.parquet(path)


def final_cells(cache: DataFrame, steps: int = STEPS, n_folds: int = K) -> DataFrame:
    """The latest cached cells of one run setting."""
    return latest_cells(cache).filter((F.col("max_iters") == steps) & (F.col("n_folds") == n_folds))


def select_by_gap(spark: SparkSession, data_dir: str, max_gap: float = 0.01) -> DataFrame:
    """The best validation F1 among cells with train − validation gap ≤ max_gap, else the best penalized score."""
    return pick_by_gap(final_cells(read_table(spark, data_dir, CACHE)), max_gap)


def pick_by_gap(cells: DataFrame, max_gap: float = 0.01) -> DataFrame:
    """The gap rule on a table of cells (gamma, lambda_, train_mean, val_mean, …)."""
    cells = cells.withColumn("gap", F.col("train_mean") - F.col("val_mean"))
    any_small = cells.filter(F.col("gap") <= max_gap).limit(1).count() > 0
    if any_small:
        pick = cells.filter(F.col("gap") <= max_gap).withColumn("_key", F.col("val_mean"))
        rule = "gap"
    else:
        pick = cells.withColumn("_key", F.col("val_mean") - 0.5 * F.greatest(F.col("gap"), F.lit(0.0)))
        rule = "penalized"
    top = pick.orderBy(F.col("_key").desc(), "gamma", "lambda_").limit(1)
    return top.select("gamma", "lambda_", "val_mean", "gap", F.lit(rule).alias("rule"))


def select_one_se(spark: SparkSession, data_dir: str, n_folds: int = K) -> DataFrame:
    """One-standard-error rule: the largest λ whose best cell is within one SE of the overall best."""
    return pick_one_se(final_cells(read_table(spark, data_dir, CACHE), n_folds=n_folds), n_folds)


def pick_one_se(cells: DataFrame, n_folds: int = K) -> DataFrame:
    """The one-standard-error rule on a table of cells (gamma, lambda_, val_mean, val_std, …)."""
    spark = cells.sparkSession
    per_lam = cells.withColumn(
        "_r", F.row_number().over(Window.partitionBy("lambda_").orderBy(F.col("val_mean").desc(), "gamma"))
    ).filter(F.col("_r") == 1)
    best = per_lam.orderBy(F.col("val_mean").desc(), "lambda_").first()
    if best is None:
        return spark.createDataFrame([], "gamma double, lambda_ double, val_mean double, bound double")
    bound = best["val_mean"] - best["val_std"] / math.sqrt(n_folds)
    win = per_lam.filter(F.col("val_mean") >= bound).orderBy(F.col("lambda_").desc()).limit(1)
    return win.select("gamma", "lambda_", "val_mean", F.lit(bound).alias("bound"))


# --------------------------------------------------------------------------
# Tuning from the candidate table

OPTIMIZERS = ("gd", "adam")
SCHEDULES = ("none", "cosine", "exponential")


def checked_candidates(c: DataFrame) -> DataFrame:
    """Candidates with normalized optimizer and schedule, and a rejection reason (NULL when valid)."""
    opt = F.lower(F.trim("optimizer"))
    sched = F.coalesce(F.lower(F.trim("schedule")), F.lit("none"))
    reason = (
        F.when(F.col("lambda_").isNull(), F.lit("lambda_ is missing"))
        .when(~opt.isin(*OPTIMIZERS), F.concat(F.lit("unknown optimizer "), opt))
        .when(~sched.isin(*SCHEDULES), F.concat(F.lit("unknown schedule "), sched))
    )
    return c.select("candidate_id", "lambda_", "gamma", F.col("max_iters").cast("int"),
                    opt.alias("optimizer"), sched.alias("schedule"), reason.alias("rejected"))


def tune_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    data: GradientData | None = None, candidates: DataFrame | None = None):
    """Cross-validate every valid candidate in one batched training run, on the seven-answer
    design or on ``data`` (any design with folds as groups and the bias first).

    ``candidates`` replaces the data folder's table of candidates.

    Returns (ranking DataFrame, refitted weights of the winner, its row, rejected rows).
    """
    table = checked_candidates(read_table(spark, data_dir, CANDIDATES) if candidates is None else candidates).collect()
    valid = sorted([r for r in table if r["rejected"] is None], key=lambda r: r["candidate_id"])
    rejected = [r for r in table if r["rejected"] is not None]
    recipe = None
    if data is None:
        recipe, data = fold_data(spark, data_dir)
    cands = [Candidate(float(r["lambda_"]), float(r["gamma"]), int(r["max_iters"]), r["optimizer"], r["schedule"])
             for r in valid]
    out = train_candidates(data, cands)
    summary = {r["cand"]: r for r in cv_summary(data, out.weights, len(cands)).collect()}
    ranked = sorted(((valid[i]["candidate_id"], summary[i]["f1"], summary[i]["threshold"]) for i in summary),
                    key=lambda t: (-t[1], t[0]))
    rows = [(cid, float(f1), float(thr), i + 1) for i, (cid, f1, thr) in enumerate(ranked)]
    ranking = spark.createDataFrame(rows, "candidate_id bigint, mean_f1 double, threshold double, rank int")
    win_i = next(i for i, r in enumerate(valid) if r["candidate_id"] == rows[0][0])
    refit = train_models(data, [ModelSpec(cands[win_i].lam, cands[win_i].gamma, cands[win_i].steps,
                                          cands[win_i].optimizer, cands[win_i].schedule)])
    data.release()
    winner = {**valid[win_i].asDict(), "threshold": rows[0][2], "cv_f1": rows[0][1]}
    if out_dir is not None:
        store_model(spark, out_dir, model_terms(data.features, refit.weights[:, 0], recipe), winner, rejected)
    return ranking, refit.weights[:, 0], winner, rejected, recipe


def model_terms(features: list[str], weights: np.ndarray, recipe=None) -> list[tuple]:
    """The rows of a stored scoring recipe; without ``recipe`` the features are used as they are."""
    rows = [(BIAS_FEATURE, None, None, None, float(weights[0]), None)]
    for i, (name, w) in enumerate(zip(features[1:], weights[1:])):
        how = (0.0, 0.0, 1.0, float(w), None) if recipe is None else (
            float(recipe.fill[i]), float(recipe.center[i]), float(recipe.scale[i]), float(w), list(DESIGN_CODES))
        rows.append((name, *how))
    return rows


def store_model(spark: SparkSession, out_dir: str, terms: list[tuple], settings: dict, rejected: list) -> None:
    """Write the chosen model so that ``load_models(spark, out_dir)`` reads it back, and the rejected candidates."""
    model = spark.createDataFrame(
        [(int(settings["candidate_id"]), float(settings["lambda_"]), float(settings["gamma"]),
          float(settings["threshold"]), settings["optimizer"] == "adam", settings["schedule"],
          float(settings["cv_f1"]))],
        "model_id bigint, lambda_ double, gamma double, threshold double, adam boolean, schedule string, "
        "cv_f1 double",
    ).withColumn("created_at", F.current_timestamp())
    save(model.write, f"{out_dir}/{MODELS}.parquet")
    rows = [(int(settings["candidate_id"]), *t) for t in terms]
    weights_df = spark.createDataFrame(rows, "model_id bigint, feature string, fill_value double, center double, "
                                             "scale double, weight double, missing_codes array<double>")
    save(weights_df.write, f"{out_dir}/{WEIGHTS}.parquet")
    rejected_df = spark.createDataFrame([(int(r["candidate_id"]), r["rejected"]) for r in rejected],
                                        "candidate_id bigint, reason string")
    save(rejected_df.write, f"{out_dir}/rejected")


def tune(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the valid tuning candidates by mean CV F1; the winner is refitted and stored."""
    ranking, *_ = tune_candidates(spark, data_dir, out_dir or new_work_path(spark, "tuned-model"))
    return ranking


# --------------------------------------------------------------------------
# Sweeps of every trainer family

SWEEP_GAMMAS = tuple(10 ** (-3 + 0.75 * k) for k in range(5))
SWEEP_LAMBDAS = tuple(10 ** (-8 + 0.75 * k) for k in range(5))
RIDGE_LAMBDAS = tuple(10 ** (-10 + 2.0 * k) for k in range(5))
LEAST_SQUARES_LAMBDA = 1e-10
DIVERGED = 1e100


def _geo_mean(values) -> float:
    return float(np.exp(np.mean(np.log(values))))


def _fold_grams(data: GradientData, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per-fold N, XᵀX and Xᵀt (t = ±1) in one aggregate grouped by fold."""
    cols = data.features
    t = F.when(F.col("y") == 1, 1.0).otherwise(-1.0)
    c = F.col("n")
    aggs = [F.sum(c).alias("_n")]
    for i, a in enumerate(cols):
        aggs.append(F.sum(c * F.col(a) * t).alias(f"xt_{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.sum(c * F.col(a) * F.col(cols[j])).alias(f"xx_{i}_{j}"))
    rows = {r["g"]: r for r in data.rows.groupBy("g").agg(*aggs).collect()}
    d = len(cols)
    n = np.zeros(k)
    xx = np.zeros((k, d, d))
    xt = np.zeros((k, d))
    for f in range(k):
        r = rows.get(f)
        if r is None:
            continue
        n[f] = r["_n"]
        for i in range(d):
            xt[f, i] = r[f"xt_{i}"]
            for j in range(i, d):
                xx[f, i, j] = xx[f, j, i] = r[f"xx_{i}_{j}"]
    return n, xx, xt


def _linear_fold_weights(data: GradientData, settings: list[tuple[str, float]], k: int, steps: int) -> np.ndarray:
    """Weights (D, S·k) of ridge (λ) or squared-error descent (γ) fits, each on the other k − 1 folds."""
    n, xx, xt = _fold_grams(data, k)
    d = len(data.features)
    out = np.zeros((d, len(settings) * k))
    for s, (kind, value) in enumerate(settings):
        for f in range(k):
            nt, at, bt = n.sum() - n[f], xx.sum(0) - xx[f], xt.sum(0) - xt[f]
            if kind == "ridge":
                w = np.linalg.solve(at + 2.0 * nt * value * np.eye(d), bt)
            else:
                w = np.zeros(d)
                for _ in range(steps):
                    w = w - value * (at @ w - bt) / nt
            out[:, s * k + f] = w
    return out


def _stochastic_fold_weights(rows: DataFrame, names: list[str], gammas: tuple[float, ...], k: int, steps: int) -> np.ndarray:
    """Weights (D, G·k) of stochastic squared-error descent, one hash-drawn row per step.

    One row says less than all do, so each model takes five times ``steps`` steps, at half its rate.
    Twice as many rows are drawn once, as a top-k by a hash of the id.  Each fold's
    model steps through those outside its fold, starting again when they run out.
    A rate at which descent diverges keeps the last weights below ``DIVERGED``.
    """
    steps = 5 * steps
    drawn = rows.orderBy(F.xxhash64(ID), ID).limit(2 * steps).select("fold", "y", *names).toPandas()
    x, t, fold = drawn[names].to_numpy(float), np.where(drawn["y"] == 1, 1.0, -1.0), drawn["fold"].to_numpy()
    out = np.zeros((len(names), len(gammas) * k))
    for s, gamma in enumerate(gammas):
        for f in range(k):
            w = np.zeros(len(names))
            for i in np.resize(np.flatnonzero(fold != f), steps):
                new = w + gamma / 2 * x[i] * (t[i] - x[i] @ w)
                if np.abs(new).max() > DIVERGED:
                    break
                w = new
            out[:, s * k + f] = w
    return out


def model_sweep(spark: SparkSession, data_dir: str, steps: int = STEPS, design: FoldedDesign | None = None) -> DataFrame:
    """Mean CV F1 against γ or λ for each trainer family, and each family's best setting.

    Linear families (least squares, ridge, squared-error descent) are fitted
    from per-fold Gram matrices, stochastic descent from drawn rows, and all are
    judged by the F1 of Xw ≥ 0; logistic
    families (plain and L2, class-weighted) train together in one batched run
    and are judged by F1 at each fold's own best threshold.  The swept
    parameter runs over a log grid; the other sits at its range's geometric mean.
    A ``design`` made before is used as it is, and kept.
    """
    used = design or folded_design(spark, data_dir)
    data = used.data
    lin = ([("least_squares", "lambda_", "ridge", LEAST_SQUARES_LAMBDA)]
           + [("ridge", "lambda_", "ridge", lam) for lam in RIDGE_LAMBDAS]
           + [("linear_gd", "gamma", "gd", g) for g in SWEEP_GAMMAS])
    w_lin = _linear_fold_weights(data, [(kind, v) for _, _, kind, v in lin], K, steps)
    lin += [("linear_sgd", "gamma", "sgd", g) for g in SWEEP_GAMMAS]
    w_lin = np.hstack([w_lin, _stochastic_fold_weights(used.rows, data.features, SWEEP_GAMMAS, K, steps)])
    lin_scores = fold_scores(data.rows, data.features, w_lin, len(lin), K)
    pred = (F.col("p") >= 0.5).cast("int")
    lin_f1 = confusion_counts(lin_scores, ["cand", "fold"], pred, n="n").select("cand", "fold", *metric_columns())
    g_mid, l_mid = _geo_mean(SWEEP_GAMMAS), _geo_mean(SWEEP_LAMBDAS)
    logi = ([("logistic_gd", "gamma", Candidate(0.0, g, steps, balanced=True)) for g in SWEEP_GAMMAS]
            + [("logistic_l2", "gamma", Candidate(l_mid, g, steps, balanced=True)) for g in SWEEP_GAMMAS]
            + [("logistic_l2", "lambda_", Candidate(lam, g_mid, steps, balanced=True)) for lam in SWEEP_LAMBDAS])
    out = train_candidates(data, [c for _, _, c in logi])
    log_f1: dict[int, list[float]] = {}
    for r in best_fold_f1(fold_score_counts(data.rows, data.features, out.weights, K), with_train=False):
        log_f1.setdefault(r["cand"], []).append(r["f1"])
    lin_rows = lin_f1.groupBy("cand").agg(F.avg("f1").alias("f1")).collect()
    if design is None:
        data.release()
    rows = [(lin[r["cand"]][0], lin[r["cand"]][1], float(lin[r["cand"]][3]), float(r["f1"])) for r in lin_rows]
    rows += [(logi[i][0], logi[i][1], float(logi[i][2].gamma if logi[i][1] == "gamma" else logi[i][2].lam), float(np.mean(f1)))
             for i, f1 in log_f1.items()]
    best = {}
    for fam, param, value, f1 in rows:
        key = (fam, param)
        if key not in best or (f1, -value) > (best[key][1], -best[key][0]):
            best[key] = (value, f1)
    data_rows = [(fam, param, value, f1, best[(fam, param)][0] == value) for fam, param, value, f1 in rows]
    return spark.createDataFrame(
        sorted(data_rows), "family string, param string, value double, mean_f1 double, best boolean"
    )
