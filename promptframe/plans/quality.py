"""Data-quality reports that size and steer the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.text import count_tokens, is_blank
from promptframe.sources.chat_log import message_log
from promptframe.sources.reviews import current_reviews
from promptframe.sources.tables import read_table


def review_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """One row describing the review feed: copies, revisions, missing text and brand spellings.

    Per-key partial aggregates of three kinds (per review, per current review,
    per brand key) are tagged, unioned and reduced by one global aggregation.
    """
    r = read_table(spark, base, "reviews")
    per_version = r.groupBy("review_id", "updated_at").agg(F.count(F.lit(1)).alias("n"))
    per_review = (per_version.groupBy("review_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
                             .select(F.lit("r").alias("kind"), "rows", "versions"))
    cur = current_reviews(r, ("title", "brand", "review")).select(
        F.lit("c").alias("kind"), F.col("review").isNull().alias("null_review"),
        (F.col("review").isNotNull() & is_blank("review")).alias("blank_review"),
        F.col("title").isNull().alias("null_title"))
    key = F.lower(F.regexp_replace("brand", r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    spellings = (r.filter(F.col("brand").isNotNull()).groupBy(key.alias("k"))
                  .agg(F.countDistinct("brand").alias("spellings"))
                  .select(F.lit("s").alias("kind"), "spellings"))
    u = per_review.unionByName(cur, allowMissingColumns=True).unionByName(spellings, allowMissingColumns=True)
    is_r, is_c = F.col("kind") == "r", F.col("kind") == "c"
    return u.agg(
        F.coalesce(F.sum(F.when(is_r, F.col("rows"))), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(is_r).alias("review_ids"),
        F.coalesce(F.sum(F.when(is_r, F.col("rows") - F.col("versions"))), F.lit(0)).cast("long").alias("exact_copies"),
        F.count_if(is_r & (F.col("versions") > 1)).alias("revised_reviews"),
        F.count_if(is_c & F.col("null_review")).alias("null_reviews"),
        F.count_if(is_c & F.col("blank_review")).alias("blank_reviews"),
        F.count_if(is_c & F.col("null_title")).alias("null_titles"),
        F.count_if((F.col("kind") == "s") & (F.col("spellings") > 1)).alias("brands_with_variants"))


REVIEW_FEED_QUALITY_SQL = r"""
WITH v AS (SELECT review_id, updated_at, count(*) AS n FROM reviews GROUP BY ALL),
pr AS (SELECT review_id, sum(n) AS rows, count(*) AS versions FROM v GROUP BY review_id),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn
                       FROM reviews) WHERE rn = 1),
sp AS (SELECT lower(regexp_replace(brand, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS k, count(DISTINCT brand) AS s
       FROM reviews WHERE brand IS NOT NULL GROUP BY 1)
SELECT (SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) FROM pr) AS raw_rows,
       (SELECT count(*) FROM pr) AS review_ids,
       (SELECT CAST(coalesce(sum(rows - versions), 0) AS BIGINT) FROM pr) AS exact_copies,
       (SELECT count(*) FILTER (WHERE versions > 1) FROM pr) AS revised_reviews,
       (SELECT count(*) FILTER (WHERE review IS NULL) FROM cur) AS null_reviews,
       (SELECT count(*) FILTER (WHERE review IS NOT NULL AND regexp_matches(review, '^[ \t\r\n]*$')) FROM cur)
         AS blank_reviews,
       (SELECT count(*) FILTER (WHERE title IS NULL) FROM cur) AS null_titles,
       (SELECT count(*) FILTER (WHERE s > 1) FROM sp) AS brands_with_variants
"""


def conversation_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per conversation: message and role counts, missing turns, whether a user turn is pending, tokens."""
    log = message_log(read_table(spark, base, "chat_messages")).withColumn("tokens", count_tokens("text"))
    return (log.groupBy("conv_id")
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count_if(F.col("role") == "user").alias("user_turns"),
                    F.count_if(F.col("role") == "assistant").alias("assistant_turns"),
                    F.max(F.col("role") == "system").alias("has_system"),
                    (F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("missing_turns"),
                    (F.max(F.struct("turn", "role"))["role"] == "user").alias("pending"),
                    F.sum("tokens").cast("long").alias("tokens")))


CONVERSATION_PROFILE_SQL = r"""
WITH log AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_messages
             WHERE role IN ('system', 'user', 'assistant') ORDER BY conv_id, turn)
SELECT conv_id, count(*) AS messages, count(*) FILTER (WHERE role = 'user') AS user_turns,
       count(*) FILTER (WHERE role = 'assistant') AS assistant_turns, bool_or(role = 'system') AS has_system,
       max(turn) - min(turn) + 1 - count(*) AS missing_turns, arg_max(role, turn) = 'user' AS pending,
       CAST(sum(len(regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+'))) AS BIGINT) AS tokens
FROM log GROUP BY conv_id
"""


def index_coverage(spark: SparkSession, base: str) -> DataFrame:
    """One row: how much of the current review feed the stored chunk index covers, and how stale it is.

    Three tagged partial results (per current review, per stored chunk, per
    latest chunk vector) are unioned and reduced by one global aggregation.
    """
    cur = current_reviews(read_table(spark, base, "reviews"), ("review",)).filter(~is_blank("review"))
    rv = read_table(spark, base, "review_vectors")
    per_review = rv.groupBy("review_id").agg(F.max("embedded_at").alias("embedded_at"))
    reviews = cur.join(per_review, "review_id", "left").select(
        F.lit("r").alias("kind"), F.col("embedded_at").isNotNull().alias("embedded"),
        (F.col("updated_at") > F.col("embedded_at")).alias("stale"))
    chunks = rv.groupBy("review_id", "chunk_no").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("embedded_at", "vec_id", "embedding")).alias("v"))
    flagged = chunks.select(
        F.lit("c").alias("kind"), "n", F.col("v.embedding").isNull().alias("null_vector"),
        (F.col("v.embedding").isNotNull()
         & ~F.coalesce(F.exists("v.embedding", lambda x: x != 0), F.lit(False))).alias("zero_vector"))
    u = reviews.unionByName(flagged, allowMissingColumns=True)
    is_r, is_c = F.col("kind") == "r", F.col("kind") == "c"
    return u.agg(
        F.count_if(is_r).alias("reviews"),
        F.count_if(is_r & F.col("embedded")).alias("embedded_reviews"),
        F.count_if(is_r & F.coalesce(F.col("stale"), F.lit(False))).alias("stale_reviews"),
        F.count_if(is_r & ~F.col("embedded")).alias("never_embedded"),
        F.coalesce(F.sum(F.when(is_c, F.col("n"))), F.lit(0)).cast("long").alias("stored_rows"),
        F.count_if(is_c & (F.col("n") > 1)).alias("reembedded_chunks"),
        F.count_if(is_c & F.col("null_vector")).alias("null_vectors"),
        F.count_if(is_c & F.col("zero_vector")).alias("zero_vectors"))


INDEX_COVERAGE_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn
                            FROM reviews) WHERE rn = 1
             AND review IS NOT NULL AND NOT regexp_matches(review, '^[ \t\r\n]*$')),
pr AS (SELECT review_id, max(embedded_at) AS embedded_at FROM review_vectors GROUP BY review_id),
j AS (SELECT cur.updated_at, pr.embedded_at FROM cur LEFT JOIN pr USING (review_id)),
pc AS (SELECT review_id, chunk_no, count(*) AS n FROM review_vectors GROUP BY ALL),
lt AS (SELECT embedding FROM (SELECT *, row_number() OVER (PARTITION BY review_id, chunk_no
                                                            ORDER BY embedded_at DESC, vec_id DESC) AS r
                              FROM review_vectors) WHERE r = 1)
SELECT (SELECT count(*) FROM j) AS reviews,
       (SELECT count(*) FILTER (WHERE embedded_at IS NOT NULL) FROM j) AS embedded_reviews,
       (SELECT count(*) FILTER (WHERE embedded_at IS NOT NULL AND updated_at > embedded_at) FROM j) AS stale_reviews,
       (SELECT count(*) FILTER (WHERE embedded_at IS NULL) FROM j) AS never_embedded,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM pc) AS stored_rows,
       (SELECT count(*) FILTER (WHERE n > 1) FROM pc) AS reembedded_chunks,
       (SELECT count(*) FILTER (WHERE embedding IS NULL) FROM lt) AS null_vectors,
       (SELECT count(*) FILTER (WHERE embedding IS NOT NULL AND (len(embedding) = 0 OR
          list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) = 0)) FROM lt) AS zero_vectors
"""
