"""Folds and holdouts: every row finds its part by itself, and the parts are those of a plain sort by hash."""

import hashlib

from pyspark.sql import functions as F

from tabml.operators.sampling import hash_name, holdout_parts, stratified_folds, with_hash


def order(i):
    return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16), i


def shuffles(df):
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_folds_of_a_plain_sort_without_a_shuffle(spark):
    rows = spark.range(5003).select(F.col("id").alias("respondent_id"), F.when(F.col("id") < 4, None).otherwise(F.col("id") % 7 == 0).cast("int").alias("y"))
    got = stratified_folds(rows, "y", 5)
    assert not shuffles(got)
    want = {}
    for y in (0, 1):
        ids = sorted((i for i in range(4, 5003) if (i % 7 == 0) == y), key=order)
        q, longer = divmod(len(ids), 5)
        ends = [(j + 1) * q + min(j + 1, longer) for j in range(5)]
        want |= {i: next(j for j, end in enumerate(ends) if rank < end) for rank, i in enumerate(ids)}
    assert {r["respondent_id"]: r["fold"] for r in got.collect()} == want


def test_fewer_rows_than_folds(spark):
    rows = spark.range(3).selectExpr("id AS respondent_id", "1 AS y")
    assert {r["respondent_id"]: r["fold"] for r in stratified_folds(rows, "y", 5).collect()} == {i: k for k, i in enumerate(sorted(range(3), key=order))}


def test_holdout_of_a_plain_sort_without_a_shuffle(spark):
    for n in (1, 2003):
        got = holdout_parts(spark.range(n).withColumnRenamed("id", "respondent_id"))
        assert not shuffles(got)
        held = {r["respondent_id"] for r in got.where("part = 'validation'").collect()}
        assert held == set(sorted(range(n), key=order)[:max(1, n // 5)]) and got.count() == n


def test_a_stored_hash_is_not_computed_again(spark):
    rows = spark.range(500).selectExpr("id AS respondent_id", "CAST(id % 3 = 0 AS INT) AS y")
    stored = spark.createDataFrame(with_hash(rows).collect(), f"respondent_id long, y int, {hash_name()} long")
    for split in (stratified_folds, holdout_parts):
        got = split(stored)
        assert "md5" not in got._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(got.drop(hash_name()).collect()) == sorted(split(rows).collect())
