"""The sweep over trainer families."""

import numpy as np

from tabml.plans import selection


def test_every_family_is_swept_and_has_one_best_setting(spark, small_dir):
    out = selection.model_sweep(spark, small_dir, steps=20).toPandas()
    assert set(out["family"]) == {"least_squares", "ridge", "linear_gd", "linear_sgd", "logistic_gd", "logistic_l2"}
    assert out["mean_f1"].between(0, 1).all()
    for _, g in out.groupby(["family", "param"]):
        assert g["best"].sum() == 1 and g.loc[g["best"], "mean_f1"].item() == g["mean_f1"].max()


def test_stochastic_descent_learns_without_its_own_fold(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2))
    fold = np.arange(200) % 2
    y = ((x[:, 0] > 0) ^ (fold == 1)).astype(int)  # the folds teach opposite signs
    rows = spark.createDataFrame([(i, int(f), int(t), *map(float, v)) for i, (f, t, v) in enumerate(zip(fold, y, x))],
                                 "respondent_id long, fold int, y int, a double, b double")
    w = selection._stochastic_fold_weights(rows, ["a", "b"], (0.05, 10.0), 2, 100)
    assert w.shape == (2, 4) and np.isfinite(w).all()
    assert w[0, 0] < -0.3 and w[0, 1] > 0.3


def test_stochastic_descent_takes_five_times_the_steps_at_half_the_rate(spark):
    # Equal rows, so that their order doesn't matter: w ← w + γ/2 · (1 − w), 5 · 4 times.
    rows = spark.createDataFrame([(i, i % 2, 1, 1.0) for i in range(100)], "respondent_id long, fold int, y int, a double")
    w = selection._stochastic_fold_weights(rows, ["a"], (0.1,), 2, 4)
    np.testing.assert_allclose(w, 1 - 0.95**20, rtol=1e-12)
