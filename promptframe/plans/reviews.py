"""Jobs over the review feed: scans, limits, sampling, documents and chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.chunking import split_column
from promptframe.functions.text import is_blank
from promptframe.operators.documents import chunk_documents
from promptframe.operators.ordering import nth_row
from promptframe.session import job_dir, materialize
from promptframe.sources.reviews import current_reviews, review_documents, review_quarantine
from promptframe.sources.tables import read_table, table_path

# Reference SQL shared by the jobs below: the current revision of every review.
CURRENT_REVIEWS_SQL = """
current_reviews AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn
    FROM reviews) WHERE rn = 1)
"""


def review_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every stored review row as ``product, review``, read by path with SQL (no catalogue table)."""
    path = table_path(base, "reviews").replace("`", "``")
    return spark.sql(f"SELECT title AS product, review FROM parquet.`{path}`")


REVIEW_SCAN_SQL = "SELECT title AS product, review FROM reviews"


def review_limit(spark: SparkSession, base: str, n: int = 500) -> DataFrame:
    """The ``n`` stored rows with the smallest ``(review_id, updated_at)``; a top-n, not a full sort."""
    r = read_table(spark, base, "reviews")
    return (r.orderBy("review_id", "updated_at")
             .limit(n)
             .select("review_id", F.col("title").alias("product"), "brand", "review"))


REVIEW_LIMIT_SQL = """
SELECT review_id, title AS product, brand, review FROM reviews
ORDER BY review_id, updated_at LIMIT 500
"""


def review_nth(spark: SparkSession, base: str, i: int = 7) -> DataFrame:
    """The current review at position ``i`` (from 0) of the ``review_id`` order; none when out of range."""
    reviews = read_table(spark, base, "reviews")
    return _current_of(reviews, nth_row(materialize(reviews.select("review_id").distinct()), "review_id", i))


def _current_of(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """``review_id, product, review`` of a few reviews, whose rows alone are read in full."""
    chosen = [r[0] for r in ids.collect()]
    cur = current_reviews(reviews.filter(F.col("review_id").isin(chosen)), ("title", "review"))
    return cur.select("review_id", F.col("title").alias("product"), "review")


REVIEW_NTH_SQL = "WITH " + CURRENT_REVIEWS_SQL + """
SELECT review_id, title AS product, review FROM current_reviews ORDER BY review_id LIMIT 1 OFFSET 7
"""


def review_sample(spark: SparkSession, base: str, n: int = 1, seed: int = 42) -> DataFrame:
    """``n`` current reviews drawn uniformly without replacement, repeatable for ``seed``.

    Each review_id gets a pseudo-random rank from a seeded hash of its id, so the
    pick depends only on the seed and the ids, not on partitioning. The n smallest
    ranks are found from the id column alone; ``n`` is a small number of reviews to look at.
    """
    reviews = read_table(spark, base, "reviews")
    rank = F.xxhash64(F.lit(int(seed)), F.col("review_id"))
    return _current_of(reviews, reviews.select("review_id").distinct().orderBy(rank, "review_id").limit(n))


def documents_tables(spark: SparkSession, base: str) -> tuple[str, str]:
    """Write the documents table and its quarantine (with a reason per row); return both paths.

    Both are overwritten as a whole, so a rerun after a stop gives the same tables.
    """
    reviews = materialize(current_reviews(read_table(spark, base, "reviews")))
    root = job_dir(spark, "review_documents", table_path(base, "reviews"))
    docs_path, quarantine_path = f"{root}/documents", f"{root}/quarantine"
    review_documents(reviews).write.mode("overwrite").parquet(docs_path)
    review_quarantine(reviews).write.mode("overwrite").parquet(quarantine_path)
    return docs_path, quarantine_path


def review_documents_load(spark: SparkSession, base: str) -> DataFrame:
    """Documents (latest revision per review, text kept exactly) written and read back."""
    docs_path, _ = documents_tables(spark, base)
    return spark.read.parquet(docs_path)


REVIEW_DOCUMENTS_LOAD_SQL = "WITH " + CURRENT_REVIEWS_SQL + """
SELECT review_id AS doc_id, review AS page_content, title AS product, brand, updated_at
FROM current_reviews
WHERE review IS NOT NULL AND NOT regexp_matches(review, '^[ \\t\\r\\n]*$')
"""


def current_review_chunks(reviews: DataFrame, chunk_size: int = 3000, chunk_overlap: int = 0) -> DataFrame:
    """``review_id, chunk_no, page_content`` for every current review with text."""
    cur = current_reviews(reviews, ("review",))
    return chunk_documents(cur, ["review_id"], "review", chunk_size, chunk_overlap)


def review_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Chunks of at most 3,000 code points, no overlap, written as the chunk table and read back."""
    path = job_dir(spark, "review_chunks", table_path(base, "reviews")) + "/chunks"
    current_review_chunks(read_table(spark, base, "reviews")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_chunks_small(spark: SparkSession, base: str) -> DataFrame:
    """Chunks of at most 300 code points carrying up to 50 code points of overlap."""
    return current_review_chunks(read_table(spark, base, "reviews"), 300, 50)


def review_chunk_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row: raw rows read, documents loaded, reviews quarantined and 3,000-point chunks."""
    r = read_table(spark, base, "reviews")
    per_review = (r.groupBy("review_id")
                   .agg(F.max(F.struct("updated_at", "review")).alias("_cur"), F.count(F.lit(1)).alias("n"))
                   .select("n", F.col("_cur.review").alias("review")))
    blank = is_blank("review")
    chunks = F.when(blank, F.lit(0)).otherwise(F.size(split_column(F.col("review"), 3000, 0)))
    return per_review.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(~blank).cast("long").alias("documents"),
        F.count_if(blank).cast("long").alias("quarantined"),
        F.coalesce(F.sum(chunks), F.lit(0)).cast("long").alias("chunks"),
    )
