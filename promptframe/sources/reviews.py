"""The review feed: current revisions, documents and the quarantine.

The feed re-delivers exact copies and edited revisions. The current review of a
``review_id`` is its row with the latest ``updated_at``; rows equal in
``(review_id, updated_at)`` are identical, so any of them will do. The pick is a
``max(struct(updated_at, ...))`` aggregate, which Spark combines map-side before
the shuffle, so copies and revisions are collapsed before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.text import is_blank


def current_reviews(reviews: DataFrame, columns: tuple[str, ...] = ("title", "brand", "review")) -> DataFrame:
    """One row per review_id: its latest revision (``review_id``, ``updated_at`` and ``columns``)."""
    latest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in columns])).alias("_cur")
    return (reviews.groupBy("review_id").agg(latest)
                   .select("review_id", "_cur.updated_at", *[f"_cur.{c}" for c in columns]))


def review_documents(cur: DataFrame) -> DataFrame:
    """Current reviews with text: ``doc_id, page_content, product, brand, updated_at``."""
    return (cur.filter(~is_blank("review"))
               .select(F.col("review_id").alias("doc_id"),
                       F.col("review").alias("page_content"),
                       F.col("title").alias("product"),
                       "brand", "updated_at"))


def review_quarantine(cur: DataFrame) -> DataFrame:
    """Current reviews without text, with the reason: ``review_id, updated_at, reason``."""
    return (cur.filter(is_blank("review"))
               .select("review_id", "updated_at",
                       F.when(F.col("review").isNull(), F.lit("null_review"))
                        .otherwise(F.lit("blank_review")).alias("reason")))
