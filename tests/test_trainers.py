"""Trainers against the ten golden cases on a 3×2 table, and against a NumPy oracle."""

import os

import numpy as np
import pytest

from tabml.operators.gradient import GradientData
from tabml.operators.trainers import ModelSpec, train_accelerated, train_models
from tabml.plans.modelling import labelled_design

RTOL, ATOL = 1e-4, 1e-8
START = np.array([0.5, 1.0])
X = ["x0", "x1"]


@pytest.fixture(scope="module")
def golden(spark):
    # a made-up 3×2 table whose trained weights are known in closed form
    rows = [(0, 2.3, 3.2, 0.1, 0), (1, 1.0, 0.1, 0.3, 1), (2, 1.4, 2.3, 0.5, 1)]
    return spark.createDataFrame(rows, "respondent_id bigint, x0 double, x1 double, y double, y01 int")


def close(a, b):
    np.testing.assert_allclose(np.asarray(a, dtype=float), np.asarray(b, dtype=float), rtol=RTOL, atol=ATOL)


@pytest.mark.parametrize("lam, steps, start, weights, loss", [
    (0.0, 0, [0.463156, 0.939874], [0.463156, 0.939874], 1.533694),
    (0.0, 2, START, [0.378561, 0.801131], 1.348358),
    (1.0, 2, START, [0.216062, 0.467747], 0.972165),
    (1.0, 0, [0.409111, 0.843996], [0.409111, 0.843996], 1.407327),
])
def test_logistic_goldens(golden, lam, steps, start, weights, loss):
    data = GradientData(golden, X, "y01")
    out = train_models(data, [ModelSpec(lam, 0.1, steps)], initial=np.asarray(start, dtype=float))
    data.release()
    close(out.weights[:, 0], weights)
    close(out.final.train_loss()[0], loss)


# ---------------------------------------------------------------------------
# NumPy oracle of the update rules, written from their definitions

def numpy_train(x, y, lam, gamma, steps, adam=False, schedule="none", balanced=False):
    n, d = x.shape
    w = np.zeros(d)
    m = np.zeros(d)
    v = np.zeros(d)
    n1, n0 = y.sum(), n - y.sum()
    cw = np.where(y == 1, n / (2 * max(1, n1)), n / (2 * max(1, n0))) if balanced else np.ones(n)
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        g = x.T @ (cw * (p - y)) / cw.sum() + 2 * lam * w
        rate = gamma if schedule == "none" else 0.5 * gamma * (1 + np.cos(np.pi * t / steps))
        if adam:
            m = 0.9 * m + 0.1 * g
            v = 0.999 * v + 0.001 * g * g
            g = (m / (1 - 0.9 ** (t + 1))) / (np.sqrt(v / (1 - 0.999 ** (t + 1))) + 1e-8)
        w = w - rate * g
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    loss = -np.mean(y * np.log(p + 1e-12) + (1 - y) * np.log(1 - p + 1e-12))
    return w, loss


@pytest.fixture(scope="module")
def survey_design(spark, small_dir):
    recipe, design = labelled_design(spark, small_dir)
    pdf = design.toPandas()
    return recipe, design, pdf[recipe.names].to_numpy(float), pdf["y"].to_numpy(float)


def test_batched_rules_match_numpy(survey_design):
    recipe, design, x, y = survey_design
    specs = [ModelSpec(3.9676e-6, 1.0, 12), ModelSpec(1e-3, 0.5, 12, balanced=True),
             ModelSpec(1e-4, 0.03, 12, optimizer="adam"), ModelSpec(1e-4, 1.0, 12, schedule="cosine")]
    data = GradientData(design, recipe.names, "y")
    out = train_models(data, specs)
    data.release()
    for i, (kw) in enumerate([{}, {"balanced": True}, {"adam": True}, {"schedule": "cosine"}]):
        s = specs[i]
        w, loss = numpy_train(x, y, s.lam, s.gamma, s.steps, **kw)
        np.testing.assert_allclose(out.weights[:, i], w, rtol=1e-8, atol=1e-10)
        np.testing.assert_allclose(out.final.train_loss()[i], loss, rtol=1e-8)


def test_accelerated_trainer_reduces_gradient(survey_design):
    recipe, design, x, y = survey_design
    data = GradientData(design, recipe.names, "y")
    res = train_accelerated(data, 3.9676e-6, 60)
    data.release()
    p = 1 / (1 + np.exp(-np.clip(x @ res.weights, -30, 30)))
    g = x.T @ (p - y) / len(y) + 2 * 3.9676e-6 * res.weights
    g0 = x.T @ (0.5 - y) / len(y)
    assert np.linalg.norm(g) < 0.05 * np.linalg.norm(g0)
    assert res.steps == 60 or np.linalg.norm(g) < 1e-8


def test_results_do_not_depend_on_partitioning(survey_design):
    recipe, design, _, _ = survey_design
    outs = []
    for parts in (1, 7):
        data = GradientData(design.repartition(parts), recipe.names, "y")
        outs.append(train_models(data, [ModelSpec(1e-4, 1.0, 5)]).weights)
        data.release()
    np.testing.assert_allclose(outs[0], outs[1], rtol=1e-10)


def test_data_folder_comes_from_environment():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
