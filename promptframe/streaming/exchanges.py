"""Saved exchanges appended to the conversation log as they stream in.

Each conversation has a counter, its next free turn. A batch numbers its new
exchanges from there and writes its rows and the counters it has moved to folders of
its own, which a repeated batch writes again. Exchanges delivered again are dropped by
the stream's state. A conversation with very many exchanges in one batch is numbered by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.plans.memory import exchange_numbers
from promptframe.session import job_dir, materialize
from promptframe.sources.tables import read_table, stream_table, table_path
from promptframe.streaming.common import batch_writer, read_batches, run_once

APPENDED = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("exchange_id", T.LongType()),
])
COUNTERS = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("next_turn", T.LongType())])


def as_turns(exchanges: DataFrame) -> DataFrame:
    """``APPENDED`` rows, a user and an assistant row for each exchange, whose user row has its ``turn``."""
    row = lambda later, role, text: F.struct((F.col("turn") + later).alias("turn"), F.lit(role).alias("role"), F.col(text).alias("text"))
    return exchanges.select("conv_id", "exchange_id", F.inline(F.array(row(0, "user", "input"), row(1, "assistant", "output")))).select(*APPENDED.fieldNames())


def stream_exchange_append(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends saved exchanges to the conversation log as they stream in, continuing turn numbers across batches.

    Returns the whole log with the appended rows, which alone have an ``exchange_id``.
    Exchanges with a null side are put aside with a reason.
    """
    root = job_dir(spark, "stream_exchange_append", table_path(base, "chat_messages"), table_path(base, "saved_exchanges"))
    log = read_table(spark, base, "chat_messages").select("conv_id", "turn", "role", "text").dropDuplicates(["conv_id", "turn"])
    logged = log.groupBy("conv_id").agg((F.max("turn") + 1).alias("next_turn"))

    def write(batch: DataFrame, batch_id: int) -> None:
        exchanges = materialize(exchange_numbers(batch))
        touched = exchanges.select("conv_id").distinct()
        before = read_batches(spark, f"{root}/counters", COUNTERS).filter(F.col("batch_id") < batch_id).drop("batch_id")
        next_turns = before.unionByName(logged).join(touched, "conv_id", "left_semi").groupBy("conv_id").agg(F.max("next_turn").alias("next_turn"))
        numbered = exchanges.join(next_turns, "conv_id", "left").withColumn("turn", F.coalesce("next_turn", F.lit(0)) + 2 * F.col("_j"))
        batch_writer(f"{root}/rows")(as_turns(numbered), batch_id)
        batch_writer(f"{root}/counters")(numbered.groupBy("conv_id").agg((F.max("turn") + 2).alias("next_turn")), batch_id)

    source = stream_table(spark, base, "saved_exchanges", max_files_per_trigger)
    whole = F.col("input").isNotNull() & F.col("output").isNotNull()
    rejected = source.filter(~whole).withColumn("reason", F.when(F.col("input").isNull(), "null_input").otherwise("null_output"))
    run_once(source.filter(whole).dropDuplicates(["exchange_id"]).writeStream.foreachBatch(write), f"{root}/checkpoint/rows")
    run_once(rejected.dropDuplicates(["exchange_id"]).writeStream.foreachBatch(batch_writer(f"{root}/rejected")), f"{root}/checkpoint/rejected")
    return log.withColumn("exchange_id", F.lit(None).cast("bigint")).unionByName(read_batches(spark, f"{root}/rows", APPENDED).drop("batch_id"))


STREAM_EXCHANGE_APPEND_SQL = """
WITH log AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_messages ORDER BY conv_id, turn),
ex AS (SELECT DISTINCT ON (exchange_id) * FROM saved_exchanges ORDER BY exchange_id),
numbered AS (
  SELECT ex.*, coalesce(next_turn, 0) + 2 * (row_number() OVER (PARTITION BY conv_id ORDER BY saved_at, exchange_id) - 1) AS first_turn
  FROM ex LEFT JOIN (SELECT conv_id, max(turn) + 1 AS next_turn FROM log GROUP BY conv_id) USING (conv_id)
  WHERE input IS NOT NULL AND output IS NOT NULL)
SELECT *, CAST(NULL AS BIGINT) AS exchange_id FROM log
UNION ALL SELECT conv_id, first_turn, 'user', input, exchange_id FROM numbered
UNION ALL SELECT conv_id, first_turn + 1, 'assistant', output, exchange_id FROM numbered
"""
