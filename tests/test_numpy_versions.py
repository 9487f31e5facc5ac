"""Whole jobs, with their own settings, against NumPy versions written from their definitions."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from tabml.plans import modelling, preparation, profiling, selection
from tabml.sources.survey import ID

DESIGN = ["age_years", "gen_health", "bp_high", "chol_high", "diabetes", "smoked_100", "sex"]
LAM, STEPS = 3.96760508e-06, 400


@pytest.fixture(scope="module")
def train(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "respondents_train.parquet")).drop_duplicates(ID)


@pytest.fixture(scope="module")
def rows(small_dir, train):
    """Labelled interviews in hash order, with y and the fold."""
    outcomes = pd.read_parquet(os.path.join(small_dir, "train_outcomes.parquet")).drop_duplicates(ID)
    df = train.merge(outcomes, on=ID)
    df["y"] = (df["outcome"] == 1).astype(int)
    df["hash"] = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) for i in df[ID]]
    df = df.sort_values(["hash", ID]).reset_index(drop=True)
    df["fold"] = 0
    for _, part in df.groupby("y"):
        for k, at in enumerate(np.array_split(part.index, 5)):
            df.loc[at, "fold"] = k
    return df


def fitted(df, on=None):
    """The design of ``df`` with fills, means and deviations of the rows ``on``."""
    x = df[DESIGN].mask(df[DESIGN].isin([7.0, 9.0]))
    mean = (x if on is None else x[on]).mean()
    x = x.fillna(mean)
    return np.column_stack([np.ones(len(x)), ((x - mean) / (x if on is None else x[on]).std(ddof=0)).to_numpy()])


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def entropy(p, y):
    return -(y * np.log(p + 1e-12) + (1 - y) * np.log(1 - p + 1e-12)).mean(0)


def gradient(x, y, w, use, lam=LAM, balanced=False):
    """Gradients of models (columns of ``w``) that each train on the rows marked in ``use``."""
    weight = use.astype(float)
    if balanced:
        n1, n0 = (use * y[:, None]).sum(0), (use * (1 - y[:, None])).sum(0)
        weight = weight * np.where(y[:, None] == 1, (n1 + n0) / (2 * n1), (n1 + n0) / (2 * n0))
    return x.T @ (weight * (sigmoid(x @ w) - y[:, None])) / weight.sum(0) + 2 * lam * w


def descend(x, y, use, gamma=1.0, lam=LAM, steps=STEPS, balanced=False, rates=None):
    """The weights after every step."""
    w, out = np.zeros((x.shape[1], use.shape[1])), []
    for t in range(steps):
        w = w - (gamma if rates is None else rates[min(t, len(rates) - 1)]) * gradient(x, y, w, use, lam, balanced)
        out.append(w)
    return out


def accelerate(x, y):
    """Weights, steps and curvatures of the descent that estimates its own step size."""
    use = np.ones((len(y), 1), bool)
    at = new = np.zeros((x.shape[1], 1))
    big = small = 1.0
    g, curves = gradient(x, y, new, use), []
    while len(curves) < STEPS and (not curves or np.linalg.norm(g) >= 1e-8):
        big = np.clip(big, 1e-10, 1e8)
        moved = new - g / big
        a = np.clip((big ** 0.5 - small ** 0.5) / (big ** 0.5 + small ** 0.5), 0, 0.999)
        ahead = moved + a * (moved - at)
        g_ahead = gradient(x, y, ahead, use)
        if np.linalg.norm(ahead - new) > 1e-12:
            c = np.linalg.norm(g_ahead - g) / np.linalg.norm(ahead - new)
            big, small = max(big, c), min(small, c) if c > 1e-12 else small
        at, new, g = moved, ahead, g_ahead
        curves.append(big)
    return at, curves


def metrics(y, hit):
    tp, fp, fn = (y & hit).sum(), (~y & hit).sum(), (y & ~hit).sum()
    return [(y == hit).mean(), tp / max(1, tp + fp), tp / max(1, tp + fn), 2 * tp / max(1, 2 * tp + fp + fn)]


def best_threshold(p, y, exact=False):
    """The distinct score with the highest F1 of p ≥ t, ties to the higher one, and the metrics there.

    Equal rows can differ in their scores' last digits here, unless the scores are ``exact``.
    """
    p, y = p if exact else np.round(p, 12), y.astype(bool)
    found = max((metrics(y, p >= t)[3], t) for t in np.unique(p))
    return found[1], metrics(y, p >= found[1])


def by_feature(df, column="weight"):
    return df.set_index("feature").loc[["bias", *DESIGN], column].to_numpy(float)


@pytest.fixture(scope="module")
def fold_models(rows):
    x, y = fitted(rows), rows["y"].to_numpy()
    return x, y, rows["fold"].to_numpy()[:, None] != np.arange(5), descend(x, y, rows["fold"].to_numpy()[:, None] != np.arange(5))


def test_cross_validation_and_ensemble(spark, small_dir, rows, fold_models):
    x, y, use, steps = fold_models
    fold, held = rows["fold"].to_numpy(), sigmoid(x @ steps[-1])[np.arange(len(y)), rows["fold"]]
    threshold, _ = best_threshold(held, y)
    each = np.array([metrics(y[fold == k] == 1, np.round(held[fold == k], 12) >= threshold) for k in range(5)])
    got = selection.cross_validate(spark, small_dir).toPandas().iloc[0]
    np.testing.assert_allclose(got.to_numpy(float), [threshold, *each.mean(0)], rtol=1e-7)

    test = pd.read_parquet(os.path.join(small_dir, "respondents_test.parquet"))
    both = pd.concat([rows, test], ignore_index=True)
    p = sigmoid(fitted(both, np.arange(len(both)) < len(rows))[len(rows):] @ steps[-1]).mean(1)
    out = selection.kfold_ensemble(spark, small_dir).toPandas().set_index(ID).loc[test[ID]]
    np.testing.assert_allclose(out["p"], p, rtol=1e-7)
    assert ((out["prediction"] == 1) == (p >= threshold)).all() and (out["best_fold"] == each[:, 3].argmax()).all()


def test_learning_curves(spark, small_dir, fold_models):
    x, y, use, steps = fold_models
    got = selection.learning_curves(spark, small_dir).toPandas().sort_values("step")
    curves = []
    for w in steps:
        z = x @ w
        loss, hit = np.logaddexp(0, z) - y[:, None] * z, sigmoid(z) >= 0.5
        curves.append([[loss[m[:, k], k].mean() for k in range(5)] for m in (use, ~use)]
                      + [[metrics(y[m[:, k]] == 1, hit[m[:, k], k])[3] for k in range(5)] for m in (use, ~use)])
    curves = np.array(curves)
    names = ["train_loss", "val_loss", "train_f1", "val_f1"]
    np.testing.assert_allclose(got[[f"{n}_mean" for n in names]], curves.mean(2), rtol=1e-7, atol=1e-12)
    np.testing.assert_allclose(got[[f"{n}_std" for n in names]], curves.std(2, ddof=1), rtol=1e-5, atol=1e-10)
    assert len(got) == STEPS and set(got["best_step"]) == {curves[:, 1].mean(1).argmin() + 1}


def test_grid_search(spark, small_dir, rows):
    x, y, fold = fitted(rows), rows["y"].to_numpy(), rows["fold"].to_numpy()
    cells = [(g, lam) for g in (0.001, 0.01, 0.1, 0.5, 1.0) for lam in (1e-8, 1e-7, 1e-6, 1e-5, 1e-4)]
    gamma, lam = (np.repeat([c[i] for c in cells], 5) for i in (0, 1))
    p = sigmoid(x @ descend(x, y, fold[:, None] != np.tile(np.arange(5), 25), gamma, lam, balanced=True)[-1])
    f1 = np.array([best_threshold(p[fold == i % 5, i], y[fold == i % 5])[1][3] for i in range(125)]).reshape(25, 5).mean(1)
    got = selection.random_grid_search(spark, small_dir).toPandas().set_index(["gamma", "lambda_"]).loc[cells]
    np.testing.assert_allclose(got["val_f1"], f1, rtol=1e-7)
    assert got["best"].tolist() == [i == np.round(f1, 12).argmax() for i in range(25)]


def test_trainers_side_by_side(spark, small_dir, rows):
    x, y = fitted(rows), rows["y"].to_numpy()
    every = np.ones((len(y), 1), bool)
    first = second = w = np.zeros((8, 1))
    for t in range(1, 301):  # Adam
        g = gradient(x, y, w, every)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w = w - 0.03 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    fast, curves = accelerate(x, y)
    want = {"logistic_gd": descend(x, y, every, lam=0.0)[-1], "logistic_l2": descend(x, y, every)[-1], "logistic_adam": w,
            "logistic_balanced": descend(x, y, every, balanced=True)[-1], "logistic_accelerated": fast,
            "logistic_scheduled": descend(x, y, every, rates=[0.5 * (1 + np.cos(np.pi * t / STEPS)) for t in range(STEPS)])[-1]}
    got = modelling.compare_trainers(spark, small_dir).toPandas().set_index("trainer")
    assert set(got.index) == set(want) and (got["converged"] == (got["grad_norm"] < 1e-8)).all()
    for name, w in want.items():
        assert got.loc[name, "loss"] == pytest.approx(float(entropy(sigmoid(x @ w)[:, 0], y)), rel=1e-7)
        assert got.loc[name, "grad_norm"] == pytest.approx(np.linalg.norm(gradient(x, y, w, every)), rel=1e-4, abs=1e-8)
        assert abs(got.loc[name, "steps"] - {"logistic_adam": 300, "logistic_accelerated": len(curves)}.get(name, STEPS)) <= 1

    slow = modelling.logistic_curvature_schedule(spark, small_dir).toPandas()
    w = descend(x, y, every, rates=[min(max(1 / c, 1e-12), 1e6) for c in curves])[-1]
    np.testing.assert_allclose(by_feature(slow), w[:, 0], rtol=1e-5, atol=1e-8)


def test_holdout_training(spark, small_dir, rows):
    y, held = rows["y"].to_numpy(), np.arange(len(rows)) < max(1, len(rows) // 5)  # the rows are in hash order
    x, use = fitted(rows), ~held[:, None]
    steps = descend(x, y, use)
    losses = np.array([[entropy(sigmoid(x[m] @ w)[:, 0], y[m]) for m in (~held, held)] for w in steps])
    got = modelling.training_history(spark, small_dir).toPandas().sort_values("step")
    np.testing.assert_allclose(got[["train_loss", "val_loss"]], losses, rtol=1e-7)
    np.testing.assert_allclose(got["grad_norm"], [np.linalg.norm(gradient(x, y, w, use)) for w in steps], rtol=1e-5, atol=1e-10)
    assert (got["rate"] == 1.0).all() and len(got) == STEPS

    best, since, last, kept = np.inf, 0, STEPS, steps[-1]
    for t in range(150, STEPS):
        if losses[t, 1] + 0.01 < best:
            best, since, kept = losses[t, 1], 0, steps[t]
        elif (since := since + 1) == 15:
            last = t + 1
            break
    stopped = modelling.logistic_early_stop(spark, small_dir).toPandas()
    np.testing.assert_allclose(by_feature(stopped), (kept if last < STEPS else steps[-1])[:, 0], rtol=1e-7)
    assert set(stopped["stop_step"]) == {last} and set(stopped["stopped"]) == {last < STEPS}
    np.testing.assert_allclose(stopped["best_val_loss"], best, rtol=1e-7)

    x = fitted(rows, ~held)
    threshold, (accuracy, precision, recall, f1) = best_threshold(sigmoid(x[held] @ descend(x, y, use)[-1])[:, 0], y[held])
    got = modelling.holdout_baseline(spark, small_dir).toPandas().iloc[0].to_numpy(float)
    np.testing.assert_allclose(got, [threshold, accuracy, precision, recall, f1], rtol=1e-7)


def test_scores_of_the_trained_models(spark, small_dir, rows):
    x, y = fitted(rows), rows["y"].to_numpy()
    p = sigmoid(x @ descend(x, y, np.ones((len(y), 1), bool))[-1])[:, 0]
    got = modelling.predict(spark, small_dir).toPandas().set_index(ID).loc[rows[ID]]
    np.testing.assert_allclose(got["p"], p, rtol=1e-7)
    assert (got["prediction"] == (p >= 0.5)).all()

    target = 2 * y - 1
    z = x @ np.linalg.solve(x.T @ x, x.T @ target)
    got = modelling.regressor_as_classifier(spark, small_dir).first()
    assert (got["mse"], got["f1"]) == pytest.approx((((target - z) ** 2).mean(), metrics(y == 1, z >= 0)[3]), rel=1e-7)


def kind(values):
    levels = np.unique(values.dropna())
    if len(levels) == 2 and set(np.round(levels)) <= {0.0, 1.0}:
        return "binary"
    if 0 < len(levels) <= 20 and (np.abs(levels - np.round(levels)) < 1e-6).all() and np.ptp(levels) <= 6:
        return "ordinal"
    return "nominal" if len(levels) <= 20 else "continuous"


def test_components(spark, small_dir, train):
    block = train[["age_years", "phys_days", "ment_days", "sleep_hours", "children"]]
    values, axes = np.linalg.eigh(np.cov(block.fillna(block.mean()).T, bias=True))
    values, axes, share = values[::-1], axes[:, ::-1], np.cumsum(values[::-1]) / values.sum()
    got = preparation.pca(spark, small_dir).toPandas().sort_values("component")
    assert len(got) == np.searchsorted(share, 0.97) + 1
    np.testing.assert_allclose(got[["eigenvalue", "ratio", "cum_ratio"]], np.column_stack([values, values / values.sum(), share])[:len(got)], rtol=1e-8)
    for k, loadings in enumerate(got["loadings"]):
        assert max(loadings, key=abs) > 0
        np.testing.assert_allclose(np.abs(loadings), np.abs(axes[:, k]), atol=1e-7)

    want = {}
    for c in train.select_dtypes("float64"):
        counts = train[c].value_counts()
        if kind(train[c]) != "nominal" or len(counts) < 6:
            continue
        commonest = min(counts[counts == counts.max()].index)
        dummies = np.column_stack([train[c] == v for v in counts.index if v != commonest] + [train[c].isna()])
        values = np.linalg.eigvalsh(np.cov(dummies.T.astype(float), bias=True))[::-1]
        want |= {(c, k + 1): v for k, v in enumerate(values[:np.searchsorted(np.cumsum(values) / values.sum(), 0.9 - 1e-12) + 1])}
    got = {(r["feature"], r["component"]): r["eigenvalue"] for r in preparation.block_pca(spark, small_dir).collect()}
    assert want and got == pytest.approx(want, rel=1e-7)


def test_planned_terms(spark, small_dir, train):
    columns = [c for c in train.select_dtypes("float64") if kind(train[c]) == "continuous"]
    r = train[columns].corr().fillna(0).to_numpy()
    pairs = sorted((-round(abs(r[i, j]), 12), i, j) for i in range(len(columns)) for j in range(i + 1, len(columns)))
    want = ([(c, c) for c in columns] + [(columns[i], columns[j]) for _, i, j in pairs])[:20]
    assert [(x["a"], x["b"]) for x in preparation.poly_unsupervised(spark, small_dir).orderBy("position").collect()] == want


def test_reshaped_tables(spark, small_dir, train):
    answers = list(train.select_dtypes("float64"))
    bias = preparation.add_bias(spark, small_dir).toPandas()
    assert list(bias.columns) == [ID, "bias", *answers] and (bias["bias"] == 1.0).all()
    leading = preparation.drop_leading_columns(spark, small_dir).toPandas()
    assert list(leading.columns) == [ID, train.columns[2], *train.columns[27:]]
    for got in (bias.drop(columns="bias"), leading):
        pd.testing.assert_frame_equal(got.sort_values(ID).reset_index(drop=True), train[got.columns].sort_values(ID).reset_index(drop=True))

    kinds = {r["column"]: (r["n_distinct"], r["class"]) for r in profiling.classify_by_dtype(spark, small_dir).collect()}
    n = train.nunique()
    assert kinds == {c: (n[c], "categorical" if c == "interview_lang" else "discrete" if c == ID and n[c] < 30 else "continuous") for c in train.columns}
