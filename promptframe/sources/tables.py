"""Declared schemas of the input tables and readers for batch and stream use.

Reading with a declared schema skips inference, keeps column types stable across
files and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VEC = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "review_vectors": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("embedding", _VEC),
        T.StructField("embedded_at", T.TimestampType()),
    ]),
    "questions": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]),
    "question_vectors": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("embedding", _VEC),
    ]),
    "chat_messages": T.StructType([
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]),
    "saved_exchanges": T.StructType([
        T.StructField("exchange_id", T.LongType()),
        T.StructField("conv_id", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]),
    "model_replies": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("prompt_tokens", T.IntegerType()),
        T.StructField("completion_tokens", T.IntegerType()),
    ]),
    "rewrite_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("style", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "routes": T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("prompt_template", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one table in ``base``: its file or its folder of part files.

    Files and folders named ``<name>*.parquet`` that are delivered later are read as well.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base.rstrip('/')}/{name}*.parquet")
