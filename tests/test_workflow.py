"""The whole jobs: prepared features reach the model, and stored models can be read again."""

import shutil

import numpy as np
import pytest

from tabml.operators.sampling import first_by_hash
from tabml.plans.profiling import _band, weighted_prevalence
from tabml.plans.selection import tune
from tabml.sources.survey import ID, labelled_rows
from tabml.streaming.scoring import score_stream


def best_settings(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/fitted_models.parquet").orderBy("cv_f1", ascending=False).first()


def test_stream_reads_a_table_of_many_files(spark, small_dir, tmp_path):
    copy = tmp_path / "data"
    copy.mkdir()
    test = spark.read.parquet(f"{small_dir}/respondents_test.parquet")
    test.repartition(4).write.parquet(str(copy / "respondents_test.parquet"))
    for name in ("fitted_models", "fitted_weights"):
        shutil.copy(f"{small_dir}/{name}.parquet", copy)
    out = score_stream(spark, str(copy))
    assert out.count() == out.select(ID).distinct().count() == test.count()


def test_weighted_prevalence_by_hand(spark, small_dir):
    rows = labelled_rows(spark, small_dir).select("state_code", "strata", "design_weight", "y").toPandas()
    rows = rows[np.isfinite(rows.design_weight) & (rows.design_weight > 0) & rows.strata.notna()]
    got = {(r["scope"], r["state_code"]): r for r in weighted_prevalence(spark, small_dir).collect()}
    groups = [(("state", None if s != s else s), g) for s, g in rows.groupby("state_code", dropna=False)] + [(("all", None), rows)]
    assert len(got) == len(groups)
    for key, g in groups:
        total = g.design_weight.sum()
        p = (g.design_weight * g.y).sum() / total
        z = g.design_weight * (g.y - p) / total
        error = sum(len(s) / (len(s) - 1) * ((s - s.mean()) ** 2).sum() for _, s in z.groupby(g.strata) if len(s) > 1) ** 0.5
        r = got[key]
        assert (r["n"], r["positives"]) == (len(g), g.y.sum())
        assert (r["weight_sum"], r["prevalence"]) == pytest.approx((total, p))
        assert r["std_error"] == pytest.approx(error, rel=1e-6, abs=1e-12)


def test_cardinality_bands(spark):
    wanted = {0: "other", 1: "other", 2: "binary", 3: "le10", 10: "le10", 11: "le50", 50: "le50", 51: "other", 100: "other", 101: "gt100"}
    rows = spark.createDataFrame([(n,) for n in wanted], "n long")
    assert {r["n"]: r["band"] for r in rows.select("n", _band(rows["n"]).alias("band")).collect()} == wanted


def test_sample_is_a_top_k(spark, small_dir):
    plan = first_by_hash(labelled_rows(spark, small_dir).select(ID, "y"), 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan
