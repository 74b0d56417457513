"""How well the review index finds what it should."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import EchoChat, HashedEmbedder, backend_key
from promptframe.functions.templates import template
from promptframe.operators.inference import embed, generate
from promptframe.operators.retrieval import approx_top_k
from promptframe.plans.retrieval import K, saved_review_index
from promptframe.session import job_dir, materialize
from promptframe.sources.tables import table_path

# The passage comes first, so that prompts for passages that begin alike share their beginning.
QUESTION_PROMPT = template("{passage}\n\nWrite one question that this passage answers. Reply with the question alone.")
QUESTION_TOKENS = 64


def retrieval_evaluation(spark: SparkSession, base: str, embedder=None, chat=None, k: int = K) -> DataFrame:
    """Whether a question written for each passage of the index finds it, or a copy, among the nearest ``k``.

    Equal questions are looked up once. The share of questions that found their passage is
    written to ``share`` in the job's folder, to compare chunk sizes and embedding models.
    """
    embedder, chat = embedder or HashedEmbedder(), chat or EchoChat()
    root = job_dir(spark, "retrieval_evaluation", table_path(base, "reviews"), backend_key(embedder), backend_key(chat), str(k))
    index = saved_review_index(spark, base, embedder)
    passages = index.select("review_id", "chunk_no", F.sha2("page_content", 256).alias("passage"))
    asked = generate(index.select("review_id", "chunk_no", "page_content").withColumn("prompt", QUESTION_PROMPT.render(passage="page_content")),
                     "prompt", "question", chat, error="unasked", max_tokens=QUESTION_TOKENS)
    asked = materialize(embed(asked.drop("prompt"), "question", embedder, error="unembedded").select(
        "review_id", "chunk_no", F.sha2("page_content", 256).alias("passage"), "question", F.sha2("question", 256).alias("asked"),
        "embedding", F.coalesce("unasked", "unembedded").alias("error")))

    questions = materialize(asked.filter("embedding IS NOT NULL").select("asked", "embedding").dropDuplicates(["asked"])
                            .withColumn("query_id", F.monotonically_increasing_id()))
    hits = approx_top_k(index.filter("embedding IS NOT NULL"), questions, k=k)
    near = hits.join(passages, ["review_id", "chunk_no"]).groupBy("query_id").agg(F.collect_set("passage").alias("near")) \
        .join(questions.select("query_id", "asked"), "query_id")
    found = F.when(F.col("error").isNull(), F.coalesce(F.array_contains("near", F.col("passage")), F.lit(False)))
    asked.join(near, "asked", "left").select("review_id", "chunk_no", "question", found.alias("found"), "error") \
        .write.mode("overwrite").parquet(f"{root}/passages")
    rows = spark.read.parquet(f"{root}/passages")
    rows.agg(F.count("found").alias("questions"), F.avg(F.col("found").cast("int")).alias("found")).write.mode("overwrite").parquet(f"{root}/share")
    return rows
