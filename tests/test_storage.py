"""The modelling table: validation, quarantine, partitioned storage and exact read-back."""

import pytest

from tabml.plans.storage import feature_table_io, load_dataset
from tabml.sources.survey import ID


def test_train_rows_without_one_valid_outcome_are_quarantined(spark, small_dir, tmp_path):
    table = load_dataset(spark, small_dir, str(tmp_path / "out"))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    train_ids = spark.read.parquet(f"{small_dir}/respondents_train.parquet").select(ID).distinct()
    kept = table.filter("split = 'train'").select(ID)
    assert kept.count() + quarantine.count() == train_ids.count()
    assert kept.join(quarantine, ID).count() == 0
    assert table.filter("split = 'train' AND label IS NULL").count() == 0
    assert table.filter("split = 'test' AND label IS NOT NULL").count() == 0
