"""Approximate profiles stay within their stated error of the exact values."""

import os

import numpy as np
import pandas as pd
import pytest

from tabml.plans import profiling


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_profiles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    df = pd.read_parquet(os.path.join(data_dir, "respondents_train.parquet")).drop_duplicates("respondent_id")
    feats = [c for c in df.columns if c not in ("respondent_id", "interview_lang")]
    card = {r["feature"]: r["n_distinct_approx"] for r in profiling.approx_cardinality_profile(spark, data_dir).collect()}
    quart = {r["feature"]: r for r in profiling.approx_quantiles(spark, data_dir).collect()}
    for c in feats:
        v = df[c].dropna().to_numpy(float)
        exact = len(np.unique(v))
        assert abs(card[c] - exact) <= 0.05 * exact, c
        if len(v) == 0:
            assert c not in quart
            continue
        s = np.sort(v)
        n = len(s)
        got = quart[c]
        assert got["q25"] <= got["median"] <= got["q75"]
        for p, key in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            lo = np.searchsorted(s, got[key], "left")
            hi = np.searchsorted(s, got[key], "right")
            assert hi > lo, (c, key)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (c, key)
