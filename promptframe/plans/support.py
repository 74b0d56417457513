"""Jobs for customer support: conversations across languages, and answers that rest on the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import EchoChat, FingerprintChat, HashedEmbedder, backend_key
from promptframe.functions.templates import render_sql, sql_literal, template
from promptframe.functions.text import is_blank
from promptframe.operators import memory as mem
from promptframe.operators.inference import embed, generate
from promptframe.operators.ordering import carry_forward
from promptframe.operators.retrieval import exact_top_k
from promptframe.plans.chains import TEMPERATURE, TRANSLATE_TEXT_PROMPT
from promptframe.plans.memory import LOG_SQL, chat_log, chat_log_once, save_replies
from promptframe.plans.retrieval import K, MAX_ANSWER_TOKENS, assemble_context, saved_review_index
from promptframe.session import job_dir, materialize
from promptframe.sources.tables import table_path

LANGUAGE_PROMPT = template("Which language is this message written in? Reply with the name of the language alone.\n\n{text}")
STANDALONE_PROMPT = template(
    "Rewrite the last message of this conversation as a question that can be understood without the rest. "
    "Reply with the question alone.\n\nConversation:\n{history}\n\nLast message: {input}")
GROUNDED_PROMPT = template(
    "Answer the last message of this conversation using only the review passages below. "
    "If they do not hold the answer, say that you do not know.\n\n"
    "Passages:\n{context}\n\nConversation:\n{history}\n\nLast message: {input}\nAnswer:")


def conversation_relay(spark: SparkSession, base: str, chat=None, agent_language: str = "English") -> DataFrame:
    """Translates customers' messages for the agent, and the agent's replies into each customer's language.

    A reply goes into the language of the nearest earlier customer message whose language is known.
    """
    chat = chat or FingerprintChat()
    log = chat_log_once(spark, base).filter(F.col("role").isin("user", "assistant")).select("conv_id", "turn", "role", "text")
    customer = F.col("role") == "user"
    ask = F.when(customer & ~is_blank("text"), LANGUAGE_PROMPT.render(text="text"))
    named = materialize(generate(log.withColumn("prompt", ask), "prompt", "named", chat, error="unnamed", temperature=TEMPERATURE).drop("prompt"))
    known = carry_forward(named, "conv_id", "turn", "named", "spoken") \
        .withColumn("language", F.when(customer, F.col("named")).when(~is_blank("text"), F.col("spoken")))
    into = F.when(F.col("language").isNotNull(), F.when(customer, F.lit(agent_language)).otherwise(F.col("language")))
    prompt = template(TRANSLATE_TEXT_PROMPT).render(language=into, text="text")
    return generate(known.withColumn("prompt", prompt), "prompt", "translation", chat, temperature=TEMPERATURE).select(
        "conv_id", "turn", "role", "language", "translation", F.coalesce("unnamed", "error").alias("error"))


CONVERSATION_RELAY_SQL = "WITH " + LOG_SQL + f""",
named AS (SELECT *, regexp_matches(coalesce(text, ''), '[^ \\t\\r\\n]') AS said,
                 CASE WHEN role = 'user' AND said THEN md5({render_sql(LANGUAGE_PROMPT, text="text")}) END AS named
          FROM log WHERE role != 'system'),
known AS (SELECT *, CASE WHEN said THEN last_value(named IGNORE NULLS) OVER (PARTITION BY conv_id ORDER BY turn) END AS language FROM named)
SELECT conv_id, turn, role, language,
       CASE WHEN language IS NOT NULL THEN md5({render_sql(template(TRANSLATE_TEXT_PROMPT), text="text",
                                                           language=f"CASE role WHEN 'user' THEN {sql_literal('English')} ELSE language END")}) END AS translation,
       CAST(NULL AS VARCHAR) AS error
FROM known
"""


def conversation_review_answers(spark: SparkSession, base: str, embedder=None, chat=None, k: int = K) -> DataFrame:
    """Answers every pending turn from the reviews, understood in the light of its conversation.

    What was said before turns the message into a question that makes sense alone, which finds
    the passages. The replies are written as new assistant rows of the log as well.
    """
    embedder, chat = embedder or HashedEmbedder(), chat or EchoChat()
    log = chat_log(spark, base)
    pending = mem.split_pending(log)[0].filter("pending_turn IS NOT NULL")
    asked = pending.join(mem.window_final(log, [2]), "conv_id").select(
        "conv_id", (F.col("pending_turn") + 1).alias("turn"), "history", F.col("pending_raw").alias("input"))
    followup = ~is_blank("input") & (F.col("history") != "")
    asked = asked.withColumn("prompt", F.when(followup, STANDALONE_PROMPT.render(history="history", input="input")))
    asked = generate(asked, "prompt", "rewritten", chat, error="unclear", temperature=TEMPERATURE)
    asked = asked.withColumn("question", F.when(followup, F.col("rewritten")).when(~is_blank("input"), F.col("input")))
    asked = materialize(embed(asked, "question", embedder, error="unembedded").drop("prompt", "rewritten"))

    found = asked.filter("embedding IS NOT NULL").select(F.col("conv_id").alias("query_id"), F.col("input").alias("query"), "embedding")
    index = saved_review_index(spark, base, embedder)
    hits = exact_top_k(index.filter("embedding IS NOT NULL"), found, k=k)
    passages = assemble_context(hits, index.select("review_id", "chunk_no", "page_content"), found)
    ready = asked.join(passages.select(F.col("query_id").alias("conv_id"), "context", "sources"), "conv_id", "left") \
        .withColumn("prompt", GROUNDED_PROMPT.render(context="context", history="history", input="input"))
    answers = generate(ready, "prompt", "reply", chat, max_tokens=MAX_ANSWER_TOKENS).select(
        "conv_id", "turn", "history", "question", "sources", "reply", F.coalesce("unclear", "unembedded", "error").alias("error"))
    return save_replies(answers, job_dir(spark, "review_answers", table_path(base, "chat_messages"), table_path(base, "reviews"),
                                         backend_key(embedder), backend_key(chat), str(k)))
