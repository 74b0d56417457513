"""What customers complain about, over all reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import ThemeChat, backend_key
from promptframe.functions.replies import list_items
from promptframe.functions.templates import template
from promptframe.functions.text import is_blank
from promptframe.operators.inference import generate
from promptframe.operators.themes import common_themes, file_under
from promptframe.plans.chains import TEMPERATURE
from promptframe.session import job_dir, materialize
from promptframe.sources.reviews import current_reviews
from promptframe.sources.tables import read_table, table_path

COMPLAINTS_PROMPT = template("List the complaints in this product review as short phrases, one per line. "
                             "If there are none, reply with none.\n\n{review}")


def review_complaint_themes(spark: SparkSession, base: str, chat=None, themes: int = 50, most: int = 3000) -> DataFrame:
    """Brings the complaints of all reviews under a few common themes and counts them per product.

    Every review's complaints are written to ``complaints`` with their themes, and the
    reviews whose call failed to ``failed``, both in the job's folder.
    """
    chat = chat or ThemeChat()
    root = job_dir(spark, "complaint_themes", table_path(base, "reviews"), backend_key(chat), str(themes), str(most))
    current = current_reviews(read_table(spark, base, "reviews"), ("title", "review")).filter(~is_blank("review"))
    asked = generate(current.withColumn("prompt", COMPLAINTS_PROMPT.render(review="review")), "prompt", "reply", chat, temperature=TEMPERATURE)
    read = materialize(asked.select("review_id", F.col("title").alias("product"), "error", list_items(F.col("reply")).alias("listed")))
    read.filter("error IS NOT NULL").select("review_id", "error").write.mode("overwrite").parquet(f"{root}/failed")

    complaints = read.select("review_id", "product", F.explode("listed").alias("phrase"))
    phrases = materialize(complaints.select("phrase").distinct())
    filed = file_under(phrases, common_themes(phrases, chat, themes - 1, most), chat, most)
    complaints.join(filed, "phrase").select("review_id", "product", F.col("phrase").alias("complaint"), "theme") \
        .write.mode("overwrite").parquet(f"{root}/complaints")

    # First per review, so that a theme or product with very many complaints is counted by many tasks.
    by_review = spark.read.parquet(f"{root}/complaints").groupBy("theme", "product", "review_id").count()
    counts = by_review.groupBy("theme", "product").agg(F.count("*").alias("reviews"), F.sum("count").alias("complaints"))
    totals = read.groupBy(F.col("product").alias("title")).agg(F.count("*").alias("product_reviews"))
    return counts.join(totals, F.col("product").eqNullSafe(F.col("title"))).select("theme", "product", "reviews", "complaints", "product_reviews")
