"""Jobs that ask about single products: opinions on each, and questions that name one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import CatalogueChat, EchoChat
from promptframe.functions.replies import trim_ascii
from promptframe.functions.templates import template
from promptframe.functions.text import is_blank
from promptframe.operators.condense import condense
from promptframe.operators.documents import chunk_documents
from promptframe.operators.inference import generate
from promptframe.operators.name_match import longest_names
from promptframe.operators.retrieval import latest_vectors, top_k_within
from promptframe.operators.route_tree import descend, route_lists
from promptframe.plans.retrieval import K, MAX_ANSWER_TOKENS, QA_TEMPLATE, assemble_context
from promptframe.plans.routing import ROUTER_TEMPLATE
from promptframe.session import materialize
from promptframe.sources.reviews import current_reviews
from promptframe.sources.tables import read_table

OPINION_PROMPT = template("What do people think about {topic}? Sum up what these reviews say, in a few sentences:\n\n{texts}")
COMBINE_PROMPT = template("These texts each sum up some of the reviews of {topic}. Combine them into one summary of a few sentences:\n\n{texts}")


def product_opinion_digest(spark: SparkSession, base: str, chat=None, most: int = 3000) -> DataFrame:
    """What people think about every product, condensed from all chunks of all its reviews."""
    current = current_reviews(read_table(spark, base, "reviews"), ("title", "review")).filter("title IS NOT NULL")
    chunks = materialize(chunk_documents(current, ["review_id", "title"], "review"))
    texts = chunks.select(F.col("title").alias("topic"), F.col("review_id").alias("place"), F.col("chunk_no").alias("part"), F.col("page_content").alias("text"))
    opinions = condense(texts, chat or EchoChat(), OPINION_PROMPT, COMBINE_PROMPT, most=most, max_tokens=MAX_ANSWER_TOKENS)
    # Every review with text has a chunk number 0.
    counts = chunks.groupBy("title").agg(F.count_if(F.col("chunk_no") == 0).alias("reviews"), F.count("*").alias("chunks"))
    return counts.join(opinions, counts["title"] == opinions["topic"]).select(
        F.col("topic").alias("product"), "reviews", "chunks", F.col("result").alias("opinion"), "error")


def product_question_answers(spark: SparkSession, base: str, chat=None, k: int = K) -> DataFrame:
    """Answers every question that names a product from the reviews of that product alone.

    A question's product is the longest review title it contains, without regard to case.
    """
    current = current_reviews(read_table(spark, base, "reviews"), ("title", "review")).withColumn("product", F.lower("title"))
    questions = read_table(spark, base, "questions").select("query_id", "query", F.lower("query").alias("lower"))
    titles = current.filter(~is_blank("product"))
    named = materialize(longest_names(questions, titles, "query_id", "lower", "product"))
    asked = titles.join(named.select("product").distinct(), "product", "left_semi")
    chunks = materialize(chunk_documents(asked, ["review_id", "product"], "review"))
    index = latest_vectors(read_table(spark, base, "review_vectors")).join(chunks.select("review_id", "chunk_no", "product"), ["review_id", "chunk_no"])
    vectors = read_table(spark, base, "question_vectors").select("query_id", "embedding").dropDuplicates(["query_id"]).join(named, "query_id")
    hits = top_k_within(index, vectors, "product", k=k)
    asked_by = questions.join(named, "query_id").select("query_id", "query", "product")
    ready = assemble_context(hits, chunks.drop("product"), asked_by, keep=("product",)) \
        .withColumn("prompt", QA_TEMPLATE.render(context="context", question="query"))
    return generate(ready, "prompt", "answer", chat or EchoChat(), max_tokens=MAX_ANSWER_TOKENS).select("query_id", "product", "sources", "answer", "error")


def product_desk_routing(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Lets the model route every question to one of very many product desks, by a tree of short lists.

    Every title of a current review is a desk.
    """
    titles = current_reviews(read_table(spark, base, "reviews"), ("title",)).select(trim_ascii(F.col("title")).alias("desk")).filter("desk != ''")
    questions = read_table(spark, base, "questions").select("query_id", "query")
    lists = route_lists(titles, "desk")
    if lists[0].isEmpty():
        return questions.filter("query IS NOT NULL").select("query_id", F.lit(None).cast("string").alias("desk"), F.lit("default").alias("route_status"), F.lit(0).alias("calls"))
    return descend(questions, lists, template(ROUTER_TEMPLATE), chat or CatalogueChat(), "query_id", "query").withColumnRenamed("route", "desk")
