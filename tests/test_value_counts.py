"""Counts and moments of columns that are taken batch by batch."""

import numpy as np
import pytest

from tabml.operators.profile import means_and_deviations, value_count_table


@pytest.fixture(scope="module")
def answers(spark):
    nan = float("nan")
    return spark.createDataFrame([(1, 0.0, None), (2, -0.0, None), (3, nan, None), (4, None, None), (5, 2.5, None)],
                                 "respondent_id long, `a.b` double, empty double").repartition(3)


def test_missing_and_signed_zero_are_counted_together(answers):
    got = {(r["feature"], r["position"], r["value"]): r["n"] for r in value_count_table(answers, ["a.b", "empty"]).collect()}
    assert got == {("a.b", 1, 0.0): 2, ("a.b", 1, 2.5): 1, ("a.b", 1, None): 2, ("empty", 2, None): 5}


def test_cells_are_not_shuffled_one_by_one(answers):
    plan = answers.sparkSession._jvm.PythonSQLUtils.explainString(value_count_table(answers, ["a.b"])._jdf.queryExecution(), "simple")
    assert "Expand" not in plan


def test_moments_of_columns(spark, answers):
    (mean, std), empty = means_and_deviations(answers, ["a.b", "empty"])
    assert (mean, std) == pytest.approx((2.5 / 3, np.std([0, 0, 2.5]))) and empty == (0.0, 0.0)
    constant = spark.range(0, 30_000, 1, 4).selectExpr("cast(id as long) respondent_id", "0.1D c")
    assert means_and_deviations(constant, ["c"])[0] == pytest.approx((0.1, 0.0), abs=1e-13)
