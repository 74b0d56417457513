"""Reports over stored model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.sources.tables import read_table


def model_call_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per model and task: calls, failures, empty replies, token sums and mean latency."""
    r = read_table(spark, base, "model_replies")
    return r.groupBy("model", "task").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("reply").isNull()).alias("failed"),
        F.count_if(F.col("reply") == "").alias("empty"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("long").alias("completion_tokens"),
        F.avg("latency_ms").cast("double").alias("avg_latency_ms"),
    )


MODEL_CALL_USAGE_SQL = """
SELECT model, task, count(*) AS calls, count(*) FILTER (WHERE reply IS NULL) AS failed,
       count(*) FILTER (WHERE reply = '') AS empty,
       CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS completion_tokens,
       avg(latency_ms)::DOUBLE AS avg_latency_ms
FROM model_replies GROUP BY model, task
"""
