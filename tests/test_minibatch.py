"""Mini-batch descent and the curvature probe against NumPy."""

import hashlib

import numpy as np
import pytest

from tabml.operators.gradient import GradientData
from tabml.operators.trainers import probe_curvature
from tabml.plans import modelling

N, SIZE, STEPS = 300, 25, 30


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(N), rng.normal(size=(N, 2))])
    t = np.sign(x @ [0.2, 1.0, -0.5] + rng.normal(size=N))
    rows = spark.createDataFrame([(i, float(ti), *map(float, xi)) for i, (ti, xi) in enumerate(zip(t, x))],
                                 "id long, t double, bias double, a double, b double").repartition(5)
    return rows, x, t


def test_minibatches_come_near_the_least_squares_loss(spark, small_dir):
    best = modelling.least_squares(spark, small_dir).first()["loss"]
    assert best <= modelling.linear_minibatch(spark, small_dir).first()["loss"] < 1.1 * best


def test_probe_measures_the_curvature_along_its_direction(table):
    rows, x, t = table
    data = GradientData(rows.selectExpr("bias", "a", "b", "cast(t > 0 as int) y"), ["bias", "a", "b"])
    v = np.random.default_rng(1).normal(size=3)
    v /= np.linalg.norm(v)
    hessian = x.T @ x / (4 * N) + 2 * 0.01 * np.eye(3)
    assert probe_curvature(data, 0.01, seed=1) == pytest.approx(np.linalg.norm(hessian @ v), rel=1e-4)
    data.release()


def test_probed_start_reaches_the_same_weights(spark, small_dir):
    plain, probed = (modelling.logistic_accelerated(spark, small_dir, probe=p).toPandas().set_index("feature") for p in (False, True))
    np.testing.assert_allclose(probed["loss"], plain["loss"], rtol=1e-6)
