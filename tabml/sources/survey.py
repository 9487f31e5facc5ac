"""The survey tables and the row sets every job starts from.

* ``respondents_train``: one row per interview with a known outcome.  About
  0.5 % of the rows are exact re-exports of another row; rows with the same
  ``respondent_id`` are copies, so de-duplicating on the id is exact.
* ``respondents_test``: interviews to score; ids are unique.
* ``train_outcomes``: the label, +1 or -1, with some exact repeats.

Answer columns are every DOUBLE column except the id, in table order; the text
column ``interview_lang`` is never an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.functions.missing import nan_to_null
from tabml.sources.outputs import written

ID = "respondent_id"
TRAIN = "respondents_train"
TEST = "respondents_test"
OUTCOMES = "train_outcomes"
# Ids that occur more than once are broadcast up to this many.
MAX_REPEATED_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def answer_columns(df: DataFrame) -> list[str]:
    """Every DOUBLE column except the id, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType) and f.name != ID]


def with_nulls_for_nan(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The same columns, with NaN turned into NULL in the answer columns."""
    target = set(answer_columns(df) if cols is None else cols)
    return df.select(*[nan_to_null(c).alias(c) if c in target else F.col(c) for c in df.columns])


def distinct_by_id(df: DataFrame) -> DataFrame:
    """One row per respondent_id; exact re-exports collapse to one row."""
    return df.dropDuplicates([ID])


def distinct_in_place(df: DataFrame) -> DataFrame:
    """The rows of ``distinct_by_id``, for wide tables with few repeated ids.

    One aggregate over the ids alone finds those that occur more than once.  Only their rows
    are shuffled; all others stay where they are read, however often the result is used.
    A table that is read in far fewer tasks than there are cores is small, and its shuffle spreads the work.
    (Spark cuts a large one for all cores, but packing its files may leave a few tasks less.)
    """
    if 2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return distinct_by_id(df)
    repeated = written(df.groupBy(F.col(ID).alias("_id")).count().where("count > 1").select("_id"), "repeated-ids")
    n = repeated.count()
    if n > MAX_REPEATED_IDS:
        return distinct_by_id(df)
    if n == 0:
        return df
    listed, same = F.broadcast(repeated), F.col(ID).eqNullSafe(F.col("_id"))
    return df.join(listed, same, "left_anti").unionByName(distinct_by_id(df.join(listed, same, "left_semi")))


def train_rows(spark: SparkSession, data_dir: str, keep_nan: bool = False) -> DataFrame:
    """Distinct training interviews; NaN answers become NULL unless ``keep_nan``."""
    rows = distinct_in_place(read_table(spark, data_dir, TRAIN))
    return rows if keep_nan else with_nulls_for_nan(rows)


def test_rows(spark: SparkSession, data_dir: str, keep_nan: bool = False) -> DataFrame:
    """Interviews to score (ids are unique); NaN answers become NULL unless ``keep_nan``."""
    rows = read_table(spark, data_dir, TEST)
    return rows if keep_nan else with_nulls_for_nan(rows)


def outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outcome rows: respondent_id, outcome (+1 or -1)."""
    return distinct_by_id(read_table(spark, data_dir, OUTCOMES).select(ID, "outcome"))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train rows joined to their outcome, with y = 1 for +1 and 0 otherwise.

    Train rows without an outcome row drop out.  Both sides are already
    hash-partitioned on the id by their de-duplication, so the join adds no
    further shuffle; a hash table of the narrow outcomes spares sorting the interviews.
    """
    y = F.when(F.col("outcome") == 1, 1).otherwise(0).cast("int").alias("y")
    rows = with_nulls_for_nan(distinct_by_id(read_table(spark, data_dir, TRAIN)))
    return rows.join(outcome_rows(spark, data_dir).hint("shuffle_hash"), ID, "inner").select(
        "*", y
    ).drop("outcome")
