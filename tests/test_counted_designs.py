"""Equal designs are scored once for all labels and folds, with the sums of scoring every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators.gradient import GradientData


def test_each_design_once(spark):
    rows = spark.range(3000).select(F.lit(1.0).alias("bias"), (F.col("id") % 6 - 2.5).alias("a"), (F.col("id") % 4 / 2).alias("b"),
                                    (F.xxhash64("id") % 3 == 0).cast("int").alias("y"), F.pmod(F.hash("id"), F.lit(5)).alias("fold"))
    names, holdout = ["bias", "a", "b"], np.array([0, 1, 2, 3, 4, -1, 2])
    w = np.random.default_rng(1).normal(size=(3, 7))
    once, each = (GradientData(rows, names, "y", "fold", compress=c) for c in (True, False))
    assert (once.n_rows, each.n_rows) == (12, 3000)
    for losses in (True, False):
        got, want = once.run(w, holdout, losses), each.run(w, holdout, losses)
        assert got.g1 == pytest.approx(want.g1) and got.g0 == pytest.approx(want.g0)
        assert all(got.s[k] == pytest.approx(want.s[k], abs=1e-9) for k in want.s)
    once.release()
    each.release()
