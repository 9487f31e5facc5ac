"""Model-fitting jobs on the compact seven-answer design.

Each job reads the survey tables, builds the labelled design table, keeps it
compressed and persisted on the executors, and runs its trainer as a loop of
distributed gradient passes.  Linear least-squares fits need only the Gram
matrix XᵀX and Xᵀt, so they cost one aggregate in total.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.functions.scores import f1_from, safe_ratio, sigmoid
from tabml.operators.design import DESIGN_ANSWERS, DesignRecipe, apply_design, fit_design
from tabml.operators.evaluate import best_thresholds, score_counts, threshold_sweep
from tabml.operators.gradient import GradientData
from tabml.operators.linear import (
    batch_grams,
    gradient_descent,
    gram,
    minibatch_descent,
    sgd,
    sgd_rows,
    solve_ridge,
)
from tabml.operators.sampling import holdout_parts, with_hash
from tabml.operators.trainers import EarlyStop, ModelSpec, probe_curvature, train_accelerated, train_models
from tabml.sources.outputs import written
from tabml.sources.survey import ID, labelled_rows

# Default training settings: the L2 strength, the number of full-batch steps and the
# learning rate; and the fixed weights the objective jobs evaluate (bias, then each answer).
LAMBDA = 3.96760508e-06
STEPS = 400
GAMMA = 1.0
W0_LEAD, W0_REST = -0.5, 0.1


def design_answers(spark: SparkSession, data_dir: str, to_split: bool = False) -> DataFrame:
    """respondent_id, y and the answers of the design: joined once, as every job reads them several times.

    Rows ``to_split`` also hold the hash by which they are split.
    """
    rows = labelled_rows(spark, data_dir).select(ID, "y", *DESIGN_ANSWERS)
    return written(with_hash(rows) if to_split else rows, "design-answers")


def labelled_design(spark: SparkSession, data_dir: str) -> tuple[DesignRecipe, DataFrame]:
    """Recipe fitted on all labelled rows, and (respondent_id, y, design…)."""
    rows = design_answers(spark, data_dir)
    recipe = fit_design(rows)
    return recipe, apply_design(rows, recipe, [ID, "y"])


def weight_table(spark: SparkSession, names: list[str], values: np.ndarray, **const) -> DataFrame:
    """One row per design column: feature, weight (or other named vector), plus constants."""
    fields = [T.StructField("feature", T.StringType(), False),
              T.StructField("weight", T.DoubleType(), True)]
    extra = []
    for k, v in const.items():
        typ = {bool: T.BooleanType(), int: T.IntegerType()}.get(type(v), T.DoubleType())
        fields.append(T.StructField(k, typ, True))
        extra.append(v)
    data = [(n, float(w), *[x if not isinstance(x, float) else float(x) for x in extra])
            for n, w in zip(names, values)]
    return spark.createDataFrame(data, T.StructType(fields))


def _renamed(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new)


# --------------------------------------------------------------------------
# Linear models from the Gram matrix

def pm1_design(spark: SparkSession, data_dir: str) -> tuple[DesignRecipe, DataFrame]:
    """The labelled design with target t = +1 / −1."""
    recipe, design = labelled_design(spark, data_dir)
    return recipe, design.withColumn("t", F.when(F.col("y") == 1, 1.0).otherwise(-1.0))


def least_squares(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Normal-equation least squares (or ridge with ``lam``) on the ±1 outcome."""
    recipe, design = pm1_design(spark, data_dir)
    g = gram(design, recipe.names, "t")
    w = solve_ridge(g, lam)
    return weight_table(spark, recipe.names, w, loss=g.half_mse(w))


def ridge(spark: SparkSession, data_dir: str, lam: float = 1e-4) -> DataFrame:
    """Ridge regression with the 2Nλ penalty scaling, bias penalised."""
    return least_squares(spark, data_dir, lam)


def linear_gd(spark: SparkSession, data_dir: str, steps: int = 100, gamma: float = 0.1) -> DataFrame:
    """Full-batch descent on ½·mean squared error.  The gradient −Xᵀ(t − Xw)/N
    is (XᵀXw − Xᵀt)/N, so every step uses the one Gram aggregate."""
    recipe, design = pm1_design(spark, data_dir)
    g = gram(design, recipe.names, "t")
    w = gradient_descent(g, np.zeros(len(recipe.names)), steps, gamma)
    return weight_table(spark, recipe.names, w, loss=g.half_mse(w))


def mse_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """½·mean(e²) and gradient −Xᵀe/N at the fixed start weights."""
    recipe, design = pm1_design(spark, data_dir)
    g = gram(design, recipe.names, "t")
    w = np.array([W0_LEAD] + [W0_REST] * (len(recipe.names) - 1))
    return _renamed(weight_table(spark, recipe.names, g.mse_gradient(w), loss=g.half_mse(w)), "weight", "gradient")


def regressor_as_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights judged as a classifier: mse (no ½) and F1 of Xw ≥ 0."""
    recipe, design = pm1_design(spark, data_dir)
    g = gram(design, recipe.names, "t")
    w = solve_ridge(g, 0.0)
    z = sum(F.col(c) * F.lit(float(wi)) for c, wi in zip(recipe.names, w))
    pos = F.col("t") > 0
    pred = z >= 0
    row = design.agg(
        F.avg((F.col("t") - z) * (F.col("t") - z)).alias("mse"),
        F.sum((pos & pred).cast("long")).alias("tp"),
        F.sum((~pos & pred).cast("long")).alias("fp"),
        F.sum((pos & ~pred).cast("long")).alias("fn"),
    )
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return row.select(F.col("mse").cast("double"), f1_from(p, r).cast("double").alias("f1"))


def linear_sgd(spark: SparkSession, data_dir: str, steps: int = 1000, gamma: float = 0.01,
               seed: int = 42, batch: int = 1) -> DataFrame:
    """Stochastic descent on squared error, one hash-chosen row per step (rows may repeat),
    or a mini-batch of about ``batch`` rows per step."""
    recipe, design = pm1_design(spark, data_dir)
    start = np.zeros(len(recipe.names))
    if batch > 1:
        w = minibatch_descent(batch_grams(design, recipe.names, "t", ID, steps, batch, seed), start, steps, gamma)
    else:
        w = sgd(sgd_rows(design, recipe.names, "t", ID, steps, seed), start, gamma)
    g = gram(design, recipe.names, "t")
    return weight_table(spark, recipe.names, w, loss=g.half_mse(w))


def linear_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-error descent in 1,000 steps over mini-batches of about 256 labelled interviews."""
    return linear_sgd(spark, data_dir, batch=256)


# --------------------------------------------------------------------------
# Logistic models by gradient passes

def _gradient_data(design: DataFrame, names: list[str], group: str | None = None) -> GradientData:
    return GradientData(design, names, "y", group)


def logistic_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised cross-entropy and its gradient at the fixed start weights."""
    recipe, design = labelled_design(spark, data_dir)
    data = _gradient_data(design, recipe.names)
    w = np.array([W0_LEAD] + [W0_REST] * (len(recipe.names) - 1))
    res = data.run(w, np.array([-1]))
    grad = res.gradient(w[:, None], np.array([LAMBDA]))[:, 0]
    loss = float(res.train_loss()[0] + LAMBDA * w @ w)
    data.release()
    return _renamed(weight_table(spark, recipe.names, grad, loss=loss), "weight", "gradient")


def fit_logistic(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    recipe, design = labelled_design(spark, data_dir)
    data = _gradient_data(design, recipe.names)
    out = train_models(data, [spec])
    data.release()
    return weight_table(spark, recipe.names, out.weights[:, 0], loss=float(out.final.train_loss()[0]))


def logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised full-batch descent, γ = 1, 400 steps."""
    return fit_logistic(spark, data_dir, ModelSpec(0.0, GAMMA, STEPS))


def logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised descent, λ = 3.9676e-6, γ = 1, 400 steps."""
    return fit_logistic(spark, data_dir, ModelSpec(LAMBDA, GAMMA, STEPS))


def logistic_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted L2 descent; the reported loss is unweighted."""
    return fit_logistic(spark, data_dir, ModelSpec(LAMBDA, GAMMA, STEPS, balanced=True))


def logistic_adam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected Adam, γ = 0.03, 300 steps."""
    return fit_logistic(spark, data_dir, ModelSpec(LAMBDA, 0.03, 300, optimizer="adam"))


def logistic_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 descent at the cosine-decayed rate ½γ(1 + cos(πt/T))."""
    return fit_logistic(spark, data_dir, ModelSpec(LAMBDA, GAMMA, STEPS, schedule="cosine"))


def logistic_accelerated(spark: SparkSession, data_dir: str, probe: bool = False) -> DataFrame:
    """The default trainer: Nesterov descent with a self-estimated step size.

    It starts from curvature 1, or with ``probe`` from a curvature measured along a random direction.
    """
    recipe, design = labelled_design(spark, data_dir)
    data = _gradient_data(design, recipe.names)
    res = train_accelerated(data, LAMBDA, STEPS, l_init=probe_curvature(data, LAMBDA) if probe else 1.0)
    data.release()
    return weight_table(spark, recipe.names, res.weights, loss=res.loss, steps=int(res.steps))


def logistic_curvature_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 descent at rate clip(1/L(t), 1e-12, 1e6) from the accelerated run's curvature history."""
    recipe, design = labelled_design(spark, data_dir)
    data = _gradient_data(design, recipe.names)
    acc = train_accelerated(data, LAMBDA, STEPS)
    rates = tuple(min(max(1.0 / c, 1e-12), 1e6) for c in acc.curvature) or (1.0,)
    out = train_models(data, [ModelSpec(LAMBDA, GAMMA, STEPS, rates=rates)])
    data.release()
    return weight_table(spark, recipe.names, out.weights[:, 0], loss=float(out.final.train_loss()[0]))


def split_design(spark: SparkSession, data_dir: str, fit_on_train: bool = False):
    """Labelled rows with ``g`` = 1 for the hash holdout, 0 for training, and the design.

    With ``fit_on_train`` the design statistics come from the training part only.
    """
    rows = holdout_parts(design_answers(spark, data_dir, to_split=True)).withColumn(
        "g", F.when(F.col("part") == "validation", 1).otherwise(0)
    )
    recipe = fit_design(rows.filter(F.col("g") == 0) if fit_on_train else rows)
    return recipe, apply_design(rows, recipe, [ID, "y", "g"])


def logistic_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 descent on the training part that watches the holdout loss from step 151."""
    recipe, design = split_design(spark, data_dir)
    data = _gradient_data(design, recipe.names, "g")
    out = train_models(data, [ModelSpec(LAMBDA, GAMMA, STEPS, holdout=1)], early_stop=EarlyStop())
    data.release()
    return weight_table(
        spark, recipe.names, out.weights[:, 0], stopped=bool(out.stopped[0]),
        stop_step=int(out.stop_step[0]), best_val_loss=float(out.best_val_loss[0]),
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: train and holdout loss, rate and penalised gradient norm."""
    recipe, design = split_design(spark, data_dir)
    data = _gradient_data(design, recipe.names, "g")
    out = train_models(data, [ModelSpec(LAMBDA, GAMMA, STEPS, holdout=1)], track=True)
    data.release()
    rows = [(h["step"], float(h["train_loss"][0]), float(h["val_loss"][0]), float(h["rates"][0]),
             float(h["grad_norm"][0])) for h in out.history]
    return spark.createDataFrame(rows, "step int, train_loss double, val_loss double, rate double, grad_norm double")


def compare_trainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final loss, penalised gradient norm and steps of six trainer variants on one table.

    The five fixed-step variants train together in one pass per step.
    """
    recipe, design = labelled_design(spark, data_dir)
    data = _gradient_data(design, recipe.names)
    names = ["logistic_gd", "logistic_l2", "logistic_balanced", "logistic_adam", "logistic_scheduled"]
    specs = [
        ModelSpec(0.0, GAMMA, STEPS),
        ModelSpec(LAMBDA, GAMMA, STEPS),
        ModelSpec(LAMBDA, GAMMA, STEPS, balanced=True),
        ModelSpec(LAMBDA, 0.03, 300, optimizer="adam"),
        ModelSpec(LAMBDA, GAMMA, STEPS, schedule="cosine"),
    ]
    out = train_models(data, specs)
    lam = np.full(len(specs), LAMBDA)
    gn = np.linalg.norm(out.final.gradient(out.weights, lam), axis=0)
    rows = [(nm, float(out.final.train_loss()[i]), float(gn[i]), int(out.steps[i])) for i, nm in enumerate(names)]
    acc = train_accelerated(data, LAMBDA, STEPS)
    res = data.run(acc.weights, np.array([-1]))
    agn = float(np.linalg.norm(res.gradient(acc.weights[:, None], np.array([LAMBDA]))))
    rows.append(("logistic_accelerated", acc.loss, agn, acc.steps))
    data.release()
    df = spark.createDataFrame(rows, "trainer string, loss double, grad_norm double, steps int")
    return df.withColumn("converged", F.col("grad_norm") < 1e-8)


def score_with(design: DataFrame, names: list[str], w: np.ndarray) -> DataFrame:
    """Add p = sigmoid(clip(Xw, ±30)) as a literal-weighted expression."""
    z = sum(F.col(c) * F.lit(float(wi)) for c, wi in zip(names, w))
    return design.withColumn("p", sigmoid(z))


def predict(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Labelled rows scored by the L2 model: respondent_id, p, prediction (p ≥ 0.5)."""
    recipe, design = labelled_design(spark, data_dir)
    data = _gradient_data(design, recipe.names)
    out = train_models(data, [ModelSpec(LAMBDA, GAMMA, STEPS)])
    data.release()
    scored = score_with(design, recipe.names, out.weights[:, 0])
    return scored.select(ID, "p", (F.col("p") >= threshold).cast("int").alias("prediction"))


def holdout_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, standardise, fit L2 logistic regression on a hash holdout split,
    and report the best-F1 threshold and its metrics on the held-out rows."""
    recipe, design = split_design(spark, data_dir, fit_on_train=True)
    data = _gradient_data(design, recipe.names, "g")
    out = train_models(data, [ModelSpec(LAMBDA, GAMMA, STEPS, holdout=1)])
    held = score_with(data.rows.filter(F.col("g") == 1), recipe.names, out.weights[:, 0])
    best = best_thresholds(threshold_sweep(score_counts(held, [], n="n"), []), [])
    result = spark.createDataFrame(best.collect(), best.schema)
    data.release()
    return result.select("threshold", "accuracy", "precision", "recall", "f1")
