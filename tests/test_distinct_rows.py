"""Removing repeated interviews without moving the others."""

import pytest
from pyspark.sql import functions as F

from tabml.sources import survey


@pytest.fixture
def interviews(spark):
    once = spark.range(0, 500, 1, 64).select(F.when(F.col("id") > 0, F.col("id")).alias(survey.ID), (F.col("id") % 7).cast("double").alias("answer"))
    return once.unionByName(once.where(f"{survey.ID} % 50 = 0 or {survey.ID} is null"))


def test_only_repeated_interviews_are_shuffled(interviews):
    rows = survey.distinct_in_place(interviews)
    assert sorted(map(str, rows.collect())) == sorted(map(str, survey.distinct_by_id(interviews).collect()))
    in_place, shuffled = rows._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)
    assert "LeftAnti" in in_place and "LeftSemi" not in in_place
    assert "LeftSemi" in shuffled and "LeftAnti" not in shuffled


def test_many_repeated_ids_are_not_broadcast(interviews, monkeypatch):
    monkeypatch.setattr(survey, "MAX_REPEATED_IDS", 3)
    rows = survey.distinct_in_place(interviews)
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == 500


def test_a_table_in_a_few_tasks_less_than_cores_stays_in_place(spark):
    tasks = spark.sparkContext.defaultParallelism - 1
    rows = spark.range(0, 500, 1, max(tasks, 1)).withColumnRenamed("id", survey.ID)
    assert survey.distinct_in_place(rows) is rows
