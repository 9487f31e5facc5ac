"""Boundary cases of the preparation, sampling and evaluation rules on small hand-made tables.

Every table here is made up for the test; none is survey data.
"""

import os

import numpy as np
import pytest
from tabml.operators.profile import feature_kinds, value_count_table
from tabml.operators.sampling import stratified_folds
from tabml.plans.preparation import impute_recipe, one_hot_plan, prune_plan

ID = "respondent_id"


def columns_table(spark, cols: dict):
    """One row per index; columns of unequal length are padded with NULL."""
    n = max(len(v) for v in cols.values())
    names = list(cols)
    rows = [(i, *[(float(cols[c][i]) if i < len(cols[c]) and cols[c][i] is not None else None) for c in names])
            for i in range(n)]
    schema = ", ".join([f"{ID} bigint"] + [f"{c} double" for c in names])
    return spark.createDataFrame(rows, schema)


def test_kinds(spark):
    t = columns_table(spark, {
        "zero_one": [0, 1], "near_zero_one": [0.2, 0.9], "one_two": [1, 2], "one_seven": [1, 7],
        "one_eight": [1, 8], "empty": [None, None], "many": list(range(21)),
    })
    feats = [c for c in t.columns if c != ID]
    kinds = {r["feature"]: r["kind"] for r in feature_kinds(value_count_table(t, feats)).collect()}
    assert kinds == {"zero_one": "binary", "near_zero_one": "binary", "one_two": "ordinal", "one_seven": "ordinal",
                     "one_eight": "nominal", "empty": "nominal", "many": "continuous"}


def test_mode_fill_ties_to_smaller(spark):
    t = columns_table(spark, {"x": [1, 1, 3, 3, None]})
    rec = {r["feature"]: r["fill"] for r in impute_recipe(t, ["x"]).collect()}
    assert rec["x"] == 1.0


def test_one_hot_levels_and_cap(spark):
    t = columns_table(spark, {"x": [1, 1, 1, 9, 9, 20]})
    plan = sorted((r["position"], r["level"]) for r in one_hot_plan(t, ["x"]).collect())
    assert plan == [(1, 9.0), (2, 20.0), (3, None)]
    t = columns_table(spark, {"a": [1, 10, 20], "b": [1, 10, 20, 30, 40], "c": [1, 8]})
    plan = one_hot_plan(t, ["a", "b", "c"], cap=5).collect()
    raw = {r["feature"] for r in plan if r["position"] == 0}
    encoded = {r["feature"] for r in plan if r["position"] > 0}
    assert raw == {"b"} and encoded == {"a", "c"}


def test_prune_keeps_the_inner_loop_going():
    corr = np.array([[1.0, 0.95, 0.95], [0.95, 1.0, 0.0], [0.95, 0.0, 1.0]])
    kept = prune_plan(corr, np.array([0.5, 0.6, 0.4]), np.ones(3), 0.9)
    assert kept.tolist() == [False, True, False]


def test_fold_sizes(spark):
    t = spark.createDataFrame([(i, 1) for i in range(13)], f"{ID} bigint, y int")
    sizes = sorted((r["fold"], r["count"]) for r in stratified_folds(t, "y", 5).groupBy("fold").count().collect())
    assert [c for _, c in sizes] == [3, 3, 3, 2, 2]
