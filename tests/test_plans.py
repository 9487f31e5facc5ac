"""Physical-plan properties: scoring is map-only, scans read only the needed columns."""

from tabml.operators.design import apply_design
from tabml.plans import preparation
from tabml.plans.modelling import labelled_design
from tabml.sources.survey import labelled_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unit_job_reads_only_its_columns(spark, small_dir):
    plan = plan_text(preparation.normalize_units(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "respondents_train" in line][0]
    assert "ReadSchema: struct<respondent_id:bigint,weight_raw:double,height_raw:double>" in scan


def test_design_transform_adds_no_shuffle_to_its_input(spark, small_dir):
    recipe, design = labelled_design(spark, small_dir)
    # the design is stored, so reading it again repeats neither the join nor its shuffles
    assert plan_text(design).count("Exchange") == 0
    plan = plan_text(apply_design(labelled_rows(spark, small_dir), recipe, ["respondent_id", "y"]))
    # the two de-duplications shuffle by id once each; the join and the design projection add none
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan


def test_one_group_is_ranked_in_many_window_partitions(spark, monkeypatch):
    from tabml.operators import ordered

    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 50)
    df = spark.range(1000).withColumnRenamed("id", "respondent_id")
    ranked = ordered.global_rank(df, ["respondent_id"])
    plan = plan_text(ranked)
    # the row-level window (running to the current row) is partitioned by bucket; only the
    # per-bucket totals, a few rows, are accumulated without a partition
    row_windows = [line for line in plan.split("\n") if "Window [" in line and "currentrow$()" in line]
    assert row_windows and all("], [_bucket#" in line for line in row_windows)
    assert ranked.select("rank").distinct().count() == 1000


def test_missingness_map_ranks_only_the_ids(spark, small_dir):
    from tabml.plans import profiling

    plan = plan_text(profiling.missingness_map(spark, small_dir))
    # one shuffle removes repeated interviews, the other carries the partial sums per bucket
    assert plan.count("Exchange hashpartitioning") == 2 and "Window" not in plan


def test_value_counts_reads_the_interviews_once(spark, small_dir):
    from tabml.plans import profiling

    assert "respondents_train" not in plan_text(profiling.value_counts(spark, small_dir))


def test_supervised_terms_join_the_labels_once(spark, small_dir):
    assert "respondents_train" not in plan_text(preparation.poly_supervised(spark, small_dir))
