"""The shared work folder, and writing job outputs without ever removing data the job did not make.

A folder this process has not written before must not exist yet; one it wrote
earlier in the same run is replaced, never appended to.  So re-running a step
replaces its own output, while a path that already holds other data is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_written: set[str] = set()


def save(writer: DataFrameWriter, path: str, fmt: str = "parquet") -> None:
    """Write ``writer``'s rows to ``path`` in ``fmt``, replacing only this process's own earlier output."""
    mode = "overwrite" if path in _written else "errorifexists"
    writer.mode(mode).format(fmt).save(path)
    _written.add(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written outputs.

    It is the folder the session names in ``spark.checkpoint.dir``.  Only when
    the session names none, a folder under the session's warehouse directory
    (shared storage on a cluster) is used and set as the checkpoint folder.
    Written tables and lineage cuts go there, so they survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        named = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tabml_work"
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one job's output."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the work folder and read back: computed once, however often it is used."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
