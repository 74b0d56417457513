"""One resumable run for all requests that users have made."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import FingerprintChat
from promptframe.functions.templates import render_sql, template
from promptframe.operators.reply_store import generate_once
from promptframe.plans.chains import RESTYLE_TEXT_PROMPT, TRANSLATE_TEXT_PROMPT
from promptframe.session import job_dir
from promptframe.sources.tables import read_table, table_path


def user_requests(spark: SparkSession, base: str) -> DataFrame:
    """``task, source_id, prompt`` of all questions, translations and restylings with a prompt."""
    wanted = read_table(spark, base, "rewrite_requests")
    prompts = {
        "chat": read_table(spark, base, "questions").select(F.col("query_id").alias("source_id"), F.col("query").alias("prompt")),
        "translation": wanted.select(F.col("request_id").alias("source_id"), template(TRANSLATE_TEXT_PROMPT).render(language="language", text="text").alias("prompt")),
        "restyle": wanted.select(F.col("request_id").alias("source_id"), template(RESTYLE_TEXT_PROMPT).render(style="style", text="text").alias("prompt")),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(task).alias("task"), "*") for task, rows in prompts.items()]).filter("prompt IS NOT NULL")


def resumable_request_run(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Sends all questions, translations and restylings, equal requests once, and resumes where it was stopped."""
    store = job_dir(spark, "replies", table_path(base, "questions"), table_path(base, "rewrite_requests"))
    return generate_once(user_requests(spark, base), "prompt", "reply", chat or FingerprintChat(), store, temperature=0.1)


RESUMABLE_REQUEST_RUN_SQL = f"""
WITH p AS (
  SELECT 'chat' AS task, query_id AS source_id, query AS prompt FROM questions
  UNION ALL SELECT 'translation', request_id, {render_sql(template(TRANSLATE_TEXT_PROMPT), language="language", text="text")} FROM rewrite_requests
  UNION ALL SELECT 'restyle', request_id, {render_sql(template(RESTYLE_TEXT_PROMPT), style="style", text="text")} FROM rewrite_requests)
SELECT task, source_id, prompt, md5(prompt) AS reply, CAST(NULL AS VARCHAR) AS error FROM p WHERE prompt IS NOT NULL
"""
