"""Random search and the table of learning curves."""

import hashlib
import math
import os

import numpy as np
import pytest

from tabml.plans import drawn_search, selection, stored_curves


def test_draws_follow_seed_and_number_only(spark):
    def draw(n, seed=5):
        return drawn_search.draw_candidates(spark, n, (1e-3, 1.0), (1e-8, 1e-4), 50, seed=seed)

    got = draw(400).toPandas()
    u = [int(hashlib.md5(f"5:gamma:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in range(1, 401)]
    np.testing.assert_allclose(got["gamma"], [math.exp(math.log(1e-3) + v * math.log(1e3)) for v in u], rtol=1e-12)
    assert got.head(30).equals(draw(30).repartition(7).orderBy("candidate_id").toPandas())
    assert not got["gamma"].equals(draw(400, seed=6).toPandas()["gamma"])
    assert got["lambda_"].between(1e-8, 1e-4).all()
    assert abs((got["lambda_"] < 1e-6).mean() - 0.5) < 0.1  # even in the logarithm
    assert set(got["optimizer"]) == {"gd", "adam"} and set(got["schedule"]) == {"none", "cosine", "exponential"}
    with pytest.raises(ValueError):
        drawn_search.draw_candidates(spark, 3, (0.0, 1.0), (1e-8, 1e-4), 50)


def test_drawn_candidates_are_ranked_and_the_best_is_stored(spark, small_dir, tmp_path):
    got = drawn_search.tune_drawn(spark, small_dir, n=4, out_dir=str(tmp_path / "model")).toPandas().sort_values("rank")
    assert got["rank"].tolist() == [1, 2, 3, 4] and got["mean_f1"].is_monotonic_decreasing
    stored = spark.read.parquet(str(tmp_path / "model" / "fitted_models.parquet")).first()
    assert (stored["model_id"], stored["gamma"]) == (got["candidate_id"].iloc[0], got["gamma"].iloc[0])


def test_equal_settings_are_trained_once(spark, small_dir, tmp_path, monkeypatch):
    schema = "candidate_id long, lambda_ double, gamma double, max_iters int, optimizer string, schedule string"
    listed = [(1, selection.LAMBDA, 1.0, 12, " GD ", None), (2, 1e-6, 0.1, 5, "adam", "cosine"), (3, None, 0.1, 5, "gd", None)]
    store = str(tmp_path / "curves")
    trained = []
    train = stored_curves.train_candidates
    monkeypatch.setattr(stored_curves, "train_candidates", lambda data, cands, **kw: trained.append(len(cands)) or train(data, cands, **kw))

    def curves(rows, folder=small_dir):
        out = stored_curves.candidate_curves(spark, folder, store, spark.createDataFrame(rows, schema))
        return out.toPandas().sort_values(["candidate_id", "step"]).reset_index(drop=True)

    first = curves(listed)
    assert first.groupby("candidate_id").size().to_dict() == {1: 12, 2: 5}
    assert curves(listed).equals(first) and trained == [2]
    more = curves([*listed, (4, 1e-6, 0.1, 6, "adam", "cosine"), (5, 1e-6, 0.1, 5, "Adam", "cosine")])
    assert trained == [2, 1] and len(os.listdir(store)) == 2
    same = [c for c in first.columns if c != "candidate_id"]
    assert more.loc[more.candidate_id == 5, same].reset_index(drop=True).equals(first.loc[first.candidate_id == 2, same].reset_index(drop=True))

    whole = selection.learning_curves(spark, small_dir).where("step <= 12").toPandas().sort_values("step")
    np.testing.assert_allclose(first.loc[first.candidate_id == 1, list(selection.CURVE_FIGURES)], whole[list(selection.CURVE_FIGURES)], rtol=1e-9)
    assert (first.groupby("candidate_id")["val_loss_mean"].idxmin().map(first["step"]).to_numpy()
            == first.groupby("candidate_id")["best_step"].first().to_numpy()).all()

    # Interviews with other answers are other data.
    changed = tmp_path / "data"
    spark.read.parquet(f"{small_dir}/train_outcomes.parquet").write.parquet(str(changed / "train_outcomes.parquet"))
    spark.read.parquet(f"{small_dir}/respondents_train.parquet").selectExpr("* except (sex)", "3 - sex as sex").write.parquet(
        str(changed / "respondents_train.parquet"))
    curves(listed, str(changed))
    assert trained == [2, 1, 2]
