"""Bucketed running totals, ranks, quantiles and threshold sweeps against brute force,
with buckets forced small so that every group spans many of them."""

import numpy as np
import pandas as pd
import pytest

from tabml.operators import ordered
from tabml.operators.ordered import global_rank, running_totals
from tabml.operators.profile import exact_quantiles, ranked_values


@pytest.fixture
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 7)


def test_running_totals_across_buckets(spark, tiny_buckets):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300), "k": rng.integers(0, 40, 300).astype(float),
                        "v": rng.integers(1, 5, 300)})
    df = spark.createDataFrame(pdf)
    got = running_totals(df, ["g"], ["k"], ["v"]).toPandas()
    # rows with equal keys are tied; the total through the last of them is the same whatever their order
    last = got.groupby(["g", "k"])["cum_v"].max().reset_index()
    want = pdf.groupby(["g", "k"])["v"].sum().groupby(level=0).cumsum().reset_index()
    merged = last.merge(want, on=["g", "k"])
    assert (merged["cum_v"] == merged["v"]).all()


def test_global_rank_is_a_permutation_in_order(spark, tiny_buckets):
    ids = np.random.default_rng(2).permutation(200)
    df = spark.createDataFrame(pd.DataFrame({"respondent_id": ids}))
    got = global_rank(df, ["respondent_id"]).toPandas()
    assert (got.sort_values("respondent_id")["rank"].to_numpy() == np.arange(200)).all()


def test_quantiles_interpolate_like_numpy(spark, tiny_buckets):
    rng = np.random.default_rng(3)
    vals = {f"f{i}": rng.integers(0, 25, 90).astype(float) for i in range(3)}
    rows = [(f, float(v), 1) for f, arr in vals.items() for v in arr]
    vc = spark.createDataFrame(rows, "feature string, value double, n long").groupBy("feature", "value").sum("n") \
        .withColumnRenamed("sum(n)", "n")
    got = {r["feature"]: r for r in exact_quantiles(vc, {"q25": 0.25, "median": 0.5, "q75": 0.75}).collect()}
    for f, arr in vals.items():
        assert got[f]["q25"] == pytest.approx(np.quantile(arr, 0.25))
        assert got[f]["median"] == pytest.approx(np.median(arr))
        assert got[f]["q75"] == pytest.approx(np.quantile(arr, 0.75))


def test_value_ranks_by_count_then_value(spark, tiny_buckets):
    rows = [("a", float(v), int(n)) for v, n in [(1, 5), (2, 9), (3, 5), (4, 1), (5, 9), (6, 2)] * 1]
    rows += [("a", None, 3)]
    vc = spark.createDataFrame(rows, "feature string, value double, n long")
    got = {r["value"]: r["rank"] for r in ranked_values(vc).collect()}
    assert got == {2.0: 1, 5.0: 2, 1.0: 3, 3.0: 4, 6.0: 5, 4.0: 6, None: None}
