"""Shared stream plumbing: idempotent per-batch sinks and run-to-completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_once(stream_writer, checkpoint: str, name: str | None = None) -> None:
    """Process all available input and stop (``availableNow``); resumes from ``checkpoint``."""
    w = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path``, with ``batch_id``; empty with ``schema`` when none exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or not [s for s in fs.listStatus(p) if s.getPath().getName().startswith("batch_id=")]:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest ``batch_id`` for each key (a state table read from update-mode output)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")
