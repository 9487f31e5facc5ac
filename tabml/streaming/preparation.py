"""Preparing interviews as they arrive, from a stored preparation.

The preparation is fitted once and saved.  The stream needs only what was saved: every stage is a
stateless projection, so a row depends on nothing but its own answers.  Restarts are safe as in ``tabml.streaming.scoring``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabml.plans.feature_chain import feature_arrays, fitted_on_tables
from tabml.sources.outputs import new_work_path
from tabml.sources.survey import TEST
from tabml.streaming.scoring import run_until_caught_up


def prepared_stream(spark: SparkSession, source: str, schema, preparation: str) -> DataFrame:
    """A streaming DataFrame of (respondent_id, plain, components, unseen) over the Parquet files arriving under ``source``."""
    return feature_arrays(PipelineModel.load(preparation).transform(spark.readStream.schema(schema).parquet(source)))


def prepare_stream(spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit and store the preparation, reload it in a new session and prepare the test interviews as a stream.

    ``unseen`` names the answers whose code no training interview had; such a code never fails the job.
    The stream is started twice from one checkpoint: the second run finds nothing new, so the result
    holds each respondent once.
    """
    table = f"{data_dir.rstrip('/')}/{TEST}.parquet"
    base = out_dir or new_work_path(spark, "prepare-stream")
    fitted_on_tables(spark, data_dir)[0].save(f"{base}/preparation")
    session = spark.newSession()
    schema = session.read.parquet(table).schema
    for _ in range(2):
        run_until_caught_up(prepared_stream(session, source or f"{table}*", schema, f"{base}/preparation"), f"{base}/sink", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")
