"""How good a deployed model's predictions were, as the outcomes come in late.

Interviews and outcomes arrive as two streams, in any order.  Both are folded into one state per respondent:
when the interview was, what the model said, and how it turned out.  Every batch appends the
respondents it changed to a table, numbered by batch, so a batch that is repeated after a failure
changes nothing; the report reads each respondent's latest version.

The state is one small row per respondent.  Where it outgrows the executors' memory, choose Spark's RocksDB state
store in the session (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.missing import nan_to_null
from tabml.functions.scores import f1_from, safe_ratio
from tabml.sources.outputs import new_work_path
from tabml.sources.stored import StoredModel, best_model
from tabml.sources.survey import ID, OUTCOMES, TRAIN

STATE = ("iyear", "imonth", "probability", "interviewed", "outcome")


def followed(interviews: DataFrame, outcomes: DataFrame, model: StoredModel) -> DataFrame:
    """One row per respondent from both tables or streams; repeats of a row count once, outcomes other than ±1 not at all."""
    asked = interviews.select(ID, nan_to_null("iyear").alias("iyear"), nan_to_null("imonth").alias("imonth"),
                              model.probability().alias("probability"), F.lit(1).alias("interviewed"), F.lit(None).cast("int").alias("outcome"))
    told = outcomes.where(F.col("outcome").isin(1, -1)).select(ID, F.col("outcome").cast("int"))
    return asked.unionByName(told, allowMissingColumns=True).groupBy(ID).agg(*[F.max(c).alias(c) for c in STATE])


def follow(spark: SparkSession, interviews: str, outcomes: str, schemas: tuple, model: StoredModel, changes: str, checkpoint: str) -> None:
    """Take in all files that have arrived under both sources since the last run, and append the changed respondents to ``changes``."""
    asked, told = (spark.readStream.schema(schema).parquet(source) for source, schema in zip((interviews, outcomes), schemas))

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("append").parquet(changes)

    query = followed(asked, told, model).writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def monthly_report(changes: DataFrame, threshold: float) -> DataFrame:
    """Per interview month: interviews, those whose outcome is pending, and how the others were predicted."""
    latest = changes.groupBy(ID).agg(F.max_by(F.struct(*STATE), "batch").alias("s")).select("s.*").where("interviewed = 1")
    known, sick, warned = F.col("outcome").isNotNull(), F.col("outcome") == 1, F.col("probability") >= threshold
    counts = latest.groupBy("iyear", "imonth").agg(
        F.count("*").alias("interviews"), F.count_if(~known).alias("pending"), F.count_if(sick).alias("positives"),
        F.avg(F.when(known, F.col("probability"))).alias("mean_probability"), F.count_if(known & warned).alias("warned"), F.count_if(sick & warned).alias("hits"))
    precision, recall = safe_ratio(F.col("hits"), F.col("warned")), safe_ratio(F.col("hits"), F.col("positives"))
    return counts.select("iyear", "imonth", "interviews", "pending", "positives", "mean_probability",
                         precision.alias("precision"), recall.alias("recall"), f1_from(precision, recall).alias("f1"))


def monitor_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly report on the best stored model, from the train interviews and their outcomes read as streams."""
    folder, base = data_dir.rstrip("/"), out_dir or new_work_path(spark, "monitor-model")
    schemas = tuple(spark.read.parquet(f"{folder}/{name}.parquet").schema for name in (TRAIN, OUTCOMES))
    model = best_model(spark, data_dir, schemas[0].names)
    follow(spark, f"{folder}/{TRAIN}.parquet*", f"{folder}/{OUTCOMES}.parquet*", schemas, model, f"{base}/changes", f"{base}/checkpoint")
    return monthly_report(spark.read.parquet(f"{base}/changes"), model.threshold)
