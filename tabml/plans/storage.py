"""Loading the raw survey into the stored modelling table, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.sources.modelling_table import (
    load_modelling_table,
    modelling_rows,
    read_feature_table,
    write_feature_table,
)
from tabml.sources.outputs import new_work_path


def load_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The validated modelling table (train and test), stored partitioned by split."""
    return load_modelling_table(spark, data_dir, out_dir or new_work_path(spark, "modelling-table"))


def feature_table_io(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the modelling table partitioned by split and return what reading it back gives.

    Writing again to the same place in one run replaces the table, never appends to it.
    """
    rows, _ = modelling_rows(spark, data_dir)
    path = path or new_work_path(spark, "feature-table")
    write_feature_table(rows, path)
    return read_feature_table(spark, path, rows.columns)
