"""Scoring interviews as they arrive.

The stored model is a stateless, literal-weighted expression, so the stream is
a plain ``readStream`` → ``select`` → file sink.  The sink's commit log and
the query checkpoint make it exactly-once: after a stop, a restart from the
same checkpoint resumes with the first file not yet committed, and readers of
the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.sources.outputs import new_work_path
from tabml.sources.stored import best_model
from tabml.sources.survey import ID, TEST


def scored_stream(spark: SparkSession, source: str, schema, data_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of (respondent_id, probability, prediction) over the
    Parquet files arriving under ``source``, a folder or a path pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    m = best_model(spark, data_dir, [f.name for f in schema.fields])
    scored = stream.select(ID, m.probability().alias("probability"))
    return scored.select(ID, "probability", m.prediction(F.col("probability")).cast("int").alias("prediction"))


def run_until_caught_up(scored: DataFrame, sink: str, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now into the Parquet sink, then stop."""
    q = (scored.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def score_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Score the test interviews as a stream into a checkpointed sink and return the sink's rows.

    By default the stream watches the test table, a single file or a folder of them.  The
    job runs the stream to completion, then starts it once more from the same
    checkpoint: the second run finds nothing new, so every respondent is in the
    sink exactly once.
    """
    source = source or f"{data_dir.rstrip('/')}/{TEST}.parquet*"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{TEST}.parquet").schema
    base = out_dir or new_work_path(spark, "score-stream")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    for _ in range(2):
        run_until_caught_up(scored_stream(spark, source, schema, data_dir), sink, checkpoint)
    return spark.read.parquet(sink).select(ID, "probability", F.col("prediction").cast("int"))
