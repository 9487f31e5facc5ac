"""Learning curves kept in a table, so that equal settings on equal data are trained once.

The store is a folder with one sub-folder of Parquet files per training run.  A run only adds
its own sub-folder, so runs may overlap and none changes another's results.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.plans.selection import (
    CANDIDATES,
    CURVE_FIGURES,
    Candidate,
    K,
    checked_candidates,
    curve_rows,
    fold_data,
    train_candidates,
)
from tabml.sources.outputs import new_work_path, save
from tabml.sources.survey import ID, TRAIN, distinct_by_id, outcome_rows, read_table, with_nulls_for_nan

SETTINGS = ["lambda_", "gamma", "max_iters", "optimizer", "schedule"]
RUN = ["n_folds", "data_key"]
SCHEMA = ("lambda_ double, gamma double, max_iters int, optimizer string, schedule string, n_folds int, data_key string, "
          "step int, " + ", ".join(f"{c} double" for c in CURVE_FIGURES))


def data_key(spark: SparkSession, data_dir: str) -> str:
    """Names the labelled interviews: their number and the XOR of their rows' hashes, whatever their order.

    Each interview is hashed where it is read, so only ids and hashes are joined to the outcomes.
    """
    table = with_nulls_for_nan(read_table(spark, data_dir, TRAIN))
    named = [F.concat(F.lit(f"{c}="), F.col(f"`{c}`").cast("string")) for c in sorted(table.columns)]
    answers = distinct_by_id(table.select(ID, F.xxhash64(*named).alias("answers")))
    labelled = answers.join(outcome_rows(spark, data_dir), ID)
    n, mix = labelled.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("answers", F.when(F.col("outcome") == 1, 1).otherwise(0)))).first()
    return f"{n}-{(mix or 0) & (1 << 64) - 1:016x}"


def read_curves(spark: SparkSession, store: str) -> DataFrame:
    """All stored steps; none if the folder doesn't exist yet."""
    try:
        found = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(store)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)
    return found.dropDuplicates([*SETTINGS, *RUN, "step"])  # overlapping runs may have trained the same settings


def candidate_curves(spark: SparkSession, data_dir: str, store: str | None = None, candidates: DataFrame | None = None) -> DataFrame:
    """Learning curve of every valid tuning candidate: loss and F1 per step, mean and spread over folds.

    Curves found in ``store`` for the same settings, folds and interviews are reused; the others are
    trained side by side and added to it.  Returns candidate_id, step, the figures and best_step, the
    step with the lowest mean validation loss (the earliest on ties).
    """
    store = store or new_work_path(spark, "learning-curves")
    listed = read_table(spark, data_dir, CANDIDATES) if candidates is None else candidates
    wanted = checked_candidates(listed).where("rejected is null").select("candidate_id", *SETTINGS)
    key = data_key(spark, data_dir)

    def stored() -> DataFrame:
        return read_curves(spark, store).where((F.col("n_folds") == K) & (F.col("data_key") == key))

    missing = wanted.select(*SETTINGS).distinct().join(stored().where("step = 1"), SETTINGS, "left_anti").where(
        "max_iters > 0").orderBy(*SETTINGS).collect()
    if missing:
        _, data = fold_data(spark, data_dir)
        history = train_candidates(data, [Candidate(*r) for r in missing], track=True).history
        data.release()
        rows = [(*r, K, key, *figures) for i, r in enumerate(missing)
                for figures in curve_rows(history, slice(i * K, (i + 1) * K), r["max_iters"])]
        save(spark.createDataFrame(rows, SCHEMA).coalesce(1).write, f"{store.rstrip('/')}/run-{uuid.uuid4().hex}")
    curves = wanted.join(stored(), SETTINGS).select("candidate_id", "step", *CURVE_FIGURES)
    lowest = F.min_by("step", F.struct("val_loss_mean", "step")).over(Window.partitionBy("candidate_id"))
    return curves.withColumn("best_step", lowest)
