"""The results cache of grid searches: rounded settings, whole-grid reuse, upserts."""

import pytest

from tabml.plans import selection


def test_second_run_on_the_new_cache_trains_nothing(spark, small_dir, tmp_path, monkeypatch):
    first = selection.train_val_grid(spark, small_dir, steps=3, cache_out=str(tmp_path / "cache"))
    cache = spark.read.parquet(str(tmp_path / "cache"))
    old = selection.read_table(spark, small_dir, selection.CACHE)
    assert cache.count() == old.count() + 36  # no older row has three steps
    rounded = cache.selectExpr("round(gamma, 7) gamma", "cast(format_string('%.6e', lambda_) as double) lambda_", "max_iters",
                               "n_folds", "train_mean", "train_std", "val_mean", "val_std", "run_at")
    rounded.write.parquet(str(tmp_path / "rounded"))
    with monkeypatch.context() as m:
        m.setattr(selection, "_grid_f1", lambda *a, **k: pytest.fail("trained a cached grid"))
        again = selection.train_val_grid(spark, small_dir, steps=3, cache_in=str(tmp_path / "rounded"))
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    # New figures replace the rounded rows of their cells and nothing else.
    merged = selection.upsert_cache(rounded, first, 3, 5, str(tmp_path / "merged"))
    assert merged.count() == cache.count()


def test_a_cache_with_a_gap_is_not_mixed_with_new_figures(spark, small_dir, tmp_path):
    full = selection.train_val_grid(spark, small_dir, steps=2, cache_out=str(tmp_path / "full"))
    spark.read.parquet(str(tmp_path / "full")).where("max_iters = 2 and lambda_ > 0").selectExpr(
        "* except (val_mean)", "9.0d as val_mean").write.parquet(str(tmp_path / "part"))
    out = selection.train_val_grid(spark, small_dir, steps=2, cache_in=str(tmp_path / "part"))
    assert out.count() == 36 and out.where("val_mean > 1").isEmpty() and full.count() == 36
