"""Random search: candidates drawn log-uniformly from ranges, cross-validated and ranked.

A draw is a function of the seed and the candidate's number alone, so the same seed gives
the same candidates on every cluster, and a longer search begins with the shorter one's.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.hashing import seeded_hash
from tabml.plans.selection import CANDIDATES, OPTIMIZERS, SCHEDULES, checked_candidates, tune_candidates
from tabml.sources.outputs import new_work_path
from tabml.sources.survey import read_table


def uniform(name: str, seed: int) -> Column:
    """A number in [0, 1) for the setting ``name`` of each ``candidate_id``."""
    return seeded_hash(F.concat_ws(":", F.lit(name), F.col("candidate_id").cast("string")), seed) / F.lit(2.0**32)


def log_uniform(name: str, low: float, high: float, seed: int) -> Column:
    """A number in [low, high] whose logarithm is spread evenly; both bounds must be above 0."""
    if not 0 < low <= high:
        raise ValueError(f"{name}: no log-uniform range from {low} to {high}")
    return F.exp(F.lit(math.log(low)) + uniform(name, seed) * F.lit(math.log(high) - math.log(low)))


def one_of(name: str, values: tuple[str, ...], seed: int) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.floor(uniform(name, seed) * len(values)) + 1).cast("int"))


def draw_candidates(spark: SparkSession, n: int, gammas: tuple[float, float], lambdas: tuple[float, float], steps: int,
                    optimizers: tuple[str, ...] = OPTIMIZERS, schedules: tuple[str, ...] = SCHEDULES,
                    seed: int = 42) -> DataFrame:
    """``n`` tuning candidates numbered from 1, with rates and penalties between the given bounds."""
    return spark.range(1, n + 1).withColumnRenamed("id", "candidate_id").select(
        "candidate_id", log_uniform("lambda_", *lambdas, seed).alias("lambda_"), log_uniform("gamma", *gammas, seed).alias("gamma"),
        F.lit(steps).cast("int").alias("max_iters"), one_of("optimizer", optimizers, seed).alias("optimizer"),
        one_of("schedule", schedules, seed).alias("schedule"))


def tune_drawn(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Random search between the bounds of the valid listed candidates, at their largest step count.

    Returns each drawn candidate's settings, mean cross-validated F1, threshold and rank; the
    winner is refitted on all labelled interviews and stored as a model in ``out_dir``.
    Penalties of 0 don't count for the bounds.
    """
    penalty = F.when(F.col("lambda_") > 0, F.col("lambda_"))
    ends = checked_candidates(read_table(spark, data_dir, CANDIDATES)).where("rejected is null and gamma > 0").agg(
        F.min("gamma"), F.max("gamma"), F.min(penalty), F.max(penalty), F.max("max_iters")).first()
    if None in ends:
        raise ValueError("the listed candidates give no range to draw from")
    drawn = draw_candidates(spark, n, ends[0:2], ends[2:4], ends[4], seed=seed)
    ranking, *_ = tune_candidates(spark, data_dir, out_dir or new_work_path(spark, "tuned-model"), candidates=drawn)
    return drawn.join(F.broadcast(ranking), "candidate_id")
