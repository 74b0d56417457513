"""Jobs for the embedding index, vector search and question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import EchoChat, FingerprintChat, HashedEmbedder, backend_key
from promptframe.functions.templates import template
from promptframe.functions.text import is_blank
from promptframe.operators.documents import chunk_documents, vector_norm
from promptframe.operators.inference import complete, embed, generate, request_json
from promptframe.operators.retrieval import approx_top_k, exact_top_k, latest_vectors, nearest_to
from promptframe.plans.reviews import current_review_chunks
from promptframe.session import job_dir, materialize
from promptframe.sources.reviews import current_reviews
from promptframe.sources.tables import read_table, table_path
from promptframe.sources.versions import newest_version, read_version, write_version

K = 4
MAX_ANSWER_TOKENS = 128

# Question answering prompt: retrieved context, then the question.
QA_TEMPLATE = template(
    "Answer the question using only the review passages below. "
    "If they do not hold the answer, say that you do not know.\n\n"
    "Passages:\n{context}\n\nQuestion: {question}\nAnswer:"
)


def _latest_question_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "question_vectors").select("query_id", "embedding").dropDuplicates(["query_id"])


def question_vector_search(spark: SparkSession, base: str, k: int = K) -> DataFrame:
    """Exact top-k stored review chunks per stored question vector, by cosine."""
    index = latest_vectors(read_table(spark, base, "review_vectors"))
    queries = _latest_question_vectors(spark, base)
    return exact_top_k(index, queries, k=k)


QUESTION_VECTOR_SEARCH_SQL = """
WITH idx AS (
  SELECT review_id, chunk_no, embedding FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id, chunk_no ORDER BY embedded_at DESC, vec_id DESC) rn
    FROM review_vectors) WHERE rn = 1),
q AS (SELECT DISTINCT ON (query_id) query_id, embedding FROM question_vectors),
ok_idx AS (SELECT * FROM idx WHERE embedding IS NOT NULL
           AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) > 0),
ok_q AS (SELECT * FROM q WHERE embedding IS NOT NULL
         AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) > 0),
scored AS (
  SELECT ok_q.query_id, ok_idx.review_id, ok_idx.chunk_no,
         round(list_cosine_similarity(ok_q.embedding::DOUBLE[], ok_idx.embedding::DOUBLE[]), 6) AS score
  FROM ok_q JOIN ok_idx ON len(ok_q.embedding) = len(ok_idx.embedding)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, review_id, chunk_no) AS rank
  FROM scored)
SELECT query_id, CAST(rank AS INTEGER) AS rank, review_id, chunk_no, score FROM ranked WHERE rank <= 4
"""


def single_query_search(spark: SparkSession, base: str, query_id: int | None = None, k: int = K) -> DataFrame:
    """Top-k stored chunks for one question vector (by default the smallest query_id)."""
    qv = read_table(spark, base, "question_vectors")
    if query_id is None:
        query_id = qv.agg(F.min("query_id")).first()[0]
    one = qv.filter(F.col("query_id") == F.lit(query_id)).first()
    return nearest_to(latest_vectors(read_table(spark, base, "review_vectors")), one and one["embedding"], k)


SINGLE_QUERY_SEARCH_SQL = QUESTION_VECTOR_SEARCH_SQL.replace(
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, review_id, chunk_no, score FROM ranked WHERE rank <= 4",
    "SELECT CAST(rank AS INTEGER) AS rank, review_id, chunk_no, score FROM ranked WHERE rank <= 4 "
    "AND query_id = (SELECT min(query_id) FROM question_vectors)")


def question_search_approx(spark: SparkSession, base: str, k: int = K) -> DataFrame:
    """About k nearest stored chunks per question vector with a bounded-recall clustered search."""
    index = latest_vectors(read_table(spark, base, "review_vectors"))
    queries = _latest_question_vectors(spark, base)
    return approx_top_k(index, queries, k=k)


def assemble_context(hits: DataFrame, chunks: DataFrame, questions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``query_id, query, context, sources`` (plus ``keep`` columns) per non-blank question, hits in rank order.

    Hits are at most k per question, so the per-question collection is bounded.
    Questions without hits keep a row with an empty context.
    """
    texts = hits.join(chunks, ["review_id", "chunk_no"], "inner")
    per_q = (texts.groupBy("query_id")
                  .agg(F.array_sort(F.collect_list(F.struct("rank", "review_id", "chunk_no", "page_content")))
                       .alias("h")))
    q = questions.filter(~is_blank("query")).select("query_id", "query", *keep)
    out = q.join(per_q, "query_id", "left")
    h = F.coalesce(F.col("h"), F.array())
    return out.select(
        "query_id", "query", *keep,
        F.array_join(F.transform(h, lambda x: x["page_content"]), "\n\n").alias("context"),
        F.transform(h, lambda x: F.struct(x["review_id"].alias("review_id"),
                                          x["chunk_no"].alias("chunk_no"))).alias("sources"),
    )


def question_context_assembly(spark: SparkSession, base: str, k: int = K) -> DataFrame:
    """Each question with its k nearest stored chunks joined into one context, in rank order."""
    hits = materialize(question_vector_search(spark, base, k))
    found = read_table(spark, base, "reviews").join(hits.select("review_id").distinct(), "review_id", "left_semi")
    return assemble_context(hits, current_review_chunks(found), read_table(spark, base, "questions"))


INDEX_COLUMNS = ["review_id", "revision", "chunk_no", "page_content", "embedding", "norm", "error"]


def _revisions(reviews: DataFrame) -> DataFrame:
    """Current reviews with text, and ``revision``: the time of their last change in microseconds."""
    cur = current_reviews(reviews, ("review",)).filter(F.col("review").rlike(r"[^\x20\x09-\x0D]"))
    return cur.select("review_id", F.coalesce(F.unix_micros("updated_at"), F.lit(0)).alias("revision"), "review")


def embedded_chunks(revisions: DataFrame, embedder) -> DataFrame:
    """``INDEX_COLUMNS`` of every chunk; failed calls keep their row with an error."""
    out = embed(chunk_documents(revisions, ["review_id", "revision"], "review"), "page_content", embedder)
    return out.withColumn("norm", F.when(F.col("embedding").isNotNull(), vector_norm("embedding"))).select(*INDEX_COLUMNS)


def saved_review_index(spark: SparkSession, base: str, embedder, rebuild: bool = False) -> DataFrame:
    """The saved review index for ``embedder``, brought up to date with the review feed.

    Only reviews that are new or changed since the last time, or whose call failed
    then, are embedded. An index that covers the feed is returned as it is.
    """
    path = job_dir(spark, "review_index", table_path(base, "reviews"), backend_key(embedder))
    revisions = _revisions(read_table(spark, base, "reviews"))
    version = newest_version(spark, path)
    if rebuild or not version:
        return write_version(embedded_chunks(revisions, embedder), path, version + 1)
    stored = read_version(spark, path, version)
    covered = stored.groupBy("review_id", "revision").agg(F.count("error").alias("failed")).filter("failed = 0").drop("failed")
    revisions = materialize(revisions)
    changed = revisions.join(covered, ["review_id", "revision"], "left_anti")
    gone = stored.join(revisions, ["review_id", "revision"], "left_anti")
    if changed.isEmpty() and gone.isEmpty():
        return stored
    kept = stored.join(covered.join(revisions, ["review_id", "revision"], "left_semi"), ["review_id", "revision"], "left_semi")
    return write_version(kept.select(*INDEX_COLUMNS).unionByName(embedded_chunks(changed, embedder)), path, version + 1)


def review_index_build(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    """Embed every 3,000-point chunk of the current reviews and save the searchable index."""
    embedder = embedder or HashedEmbedder()
    idx = saved_review_index(spark, base, embedder, rebuild=True)
    return idx.select("review_id", "chunk_no", "page_content", "embedding", "norm", "error")


def embed_questions(questions: DataFrame, embedder) -> DataFrame:
    q = questions.filter(~is_blank("query")).select("query_id", "query")
    return embed(q, "query", embedder)


def question_embedding(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    """Embed every non-blank question with the index's model and write the question vectors."""
    embedder = embedder or HashedEmbedder()
    path = job_dir(spark, "question_vectors", table_path(base, "questions"), backend_key(embedder)) + "/vectors"
    embed_questions(read_table(spark, base, "questions"), embedder).select(
        "query_id", "embedding", "error").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def passage_search(spark: SparkSession, base: str, embedder=None, k: int = K) -> DataFrame:
    """From raw reviews to ranked passages: the k best chunks for each question text.

    Reuses the saved review index for the same model when one exists.
    """
    embedder = embedder or HashedEmbedder()
    idx = saved_review_index(spark, base, embedder)
    qv = materialize(embed_questions(read_table(spark, base, "questions"), embedder))
    hits = exact_top_k(idx.filter(F.col("embedding").isNotNull()), qv, k=k)
    return (hits.join(idx.select("review_id", "chunk_no", "page_content"), ["review_id", "chunk_no"])
                .select("query_id", "rank", "review_id", "chunk_no", "score", "page_content"))


def answer_questions(questions: DataFrame, index: DataFrame, embedder, chat, k: int = K,
                     max_tokens: int = MAX_ANSWER_TOKENS) -> DataFrame:
    """Retrieval QA: ``query_id, sources, answer, error`` per non-blank question."""
    qv = materialize(embed_questions(questions, embedder))
    hits = exact_top_k(index.filter(F.col("embedding").isNotNull()), qv.filter(F.col("embedding").isNotNull()), k=k)
    ctx = assemble_context(hits, index.select("review_id", "chunk_no", "page_content"),
                           qv.select("query_id", "query", F.col("error").alias("embed_error")), keep=("embed_error",))
    prompt = F.when(F.col("embed_error").isNull(), QA_TEMPLATE.render(context="context", question="query"))
    out = generate(ctx.withColumn("prompt", prompt), "prompt", "answer", chat, max_tokens=max_tokens)
    return out.select("query_id", "sources", "answer",
                      F.coalesce(F.col("embed_error"), F.col("error")).alias("error"))


def question_answering(spark: SparkSession, base: str, embedder=None, chat=None) -> DataFrame:
    """Answer every question from its four most similar review chunks, capped at 128 tokens."""
    embedder = embedder or HashedEmbedder()
    chat = chat or EchoChat()
    idx = saved_review_index(spark, base, embedder)
    return answer_questions(read_table(spark, base, "questions"), idx, embedder, chat)


def index_from_sources(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    """One index over review texts and rewrite request texts, keyed by source."""
    embedder = embedder or HashedEmbedder()
    reviews = current_reviews(read_table(spark, base, "reviews"), ("review",)).select(
        F.lit("reviews").alias("source"), F.col("review_id").alias("doc_id"), F.col("review").alias("text"))
    requests = read_table(spark, base, "rewrite_requests").select(
        F.lit("rewrite_requests").alias("source"), F.col("request_id").alias("doc_id"), "text")
    chunks = chunk_documents(reviews.unionByName(requests), ["source", "doc_id"], "text")
    path = job_dir(spark, "combined_index", table_path(base, "reviews"), table_path(base, "rewrite_requests"),
                   backend_key(embedder)) + "/index"
    embed(chunks, "page_content", embedder).select(
        "source", "doc_id", "chunk_no", "page_content", "embedding").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def completion_requests_of(questions: DataFrame, max_tokens: int = MAX_ANSWER_TOKENS) -> DataFrame:
    """Default request adapter: one user message holding the query, with an output cap."""
    return (questions.filter(F.col("query").isNotNull())
                     .select("query_id",
                             F.array(F.struct(F.lit("user").alias("role"), F.col("query").alias("content")))
                              .alias("messages"),
                             F.lit(max_tokens).cast("int").alias("max_tokens")))


def completion_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every non-null question wrapped as a completion request capped at 128 tokens."""
    return completion_requests_of(read_table(spark, base, "questions"))


COMPLETION_REQUESTS_SQL = """
SELECT query_id, [{'role': 'user', 'content': query}] AS messages, 128 AS max_tokens
FROM questions WHERE query IS NOT NULL
"""


def complete_generate(spark: SparkSession, base: str, chat=None, adapter=completion_requests_of) -> DataFrame:
    """A completion per question through a request adapter (default: one user message, 128 tokens).

    An adapter turns questions into ``query_id`` and the fields of a request, whatever
    they are. The backend gets exactly those, as a hosted completion endpoint would.
    """
    chat = chat or FingerprintChat()
    questions = read_table(spark, base, "questions")
    req = adapter(questions)
    body = request_json([c for c in req.columns if c != "query_id"])
    out = complete(req.select("query_id", body.alias("request")), "request", "completion", chat)
    return (questions.select("query_id").join(out.select("query_id", "completion", "error"), "query_id", "left"))


COMPLETE_GENERATE_SQL = """
SELECT q.query_id,
       CASE WHEN q.query IS NULL THEN NULL
            ELSE md5(to_json({'messages': [{'role': 'user', 'content': q.query}], 'max_tokens': 128})) END
         AS completion,
       CAST(NULL AS VARCHAR) AS error
FROM questions q
"""


def chat_generate(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """One chat reply per question, the query sent as stored as a single user message."""
    chat = chat or FingerprintChat()
    q = read_table(spark, base, "questions").select("query_id", "query")
    return generate(q, "query", "reply", chat, temperature=0.1).select("query_id", "reply", "error")


CHAT_GENERATE_SQL = "SELECT query_id, md5(query) AS reply, CAST(NULL AS VARCHAR) AS error FROM questions"


def refresh_index(reviews: DataFrame, stored: DataFrame, embedder) -> tuple[DataFrame, DataFrame]:
    """The current chunks with a usable stored vector, and the others, to be embedded.

    A review is stale when its current revision is newer than its latest stored
    embedding, or it has none; all its chunks are embedded again. Of other reviews,
    only chunks without a stored vector are. Chunks of reviews that are gone or
    blank, and surplus chunk numbers, drop out.
    """
    chunks = chunk_documents(current_reviews(reviews, ("review",)), ["review_id", "updated_at"], "review")
    stamp = stored.groupBy("review_id").agg(F.max("embedded_at").alias("stamp"))
    found = materialize(chunks.join(stamp, "review_id", "left").join(latest_vectors(stored), ["review_id", "chunk_no"], "left").withColumn(
        "todo", F.col("stamp").isNull() | (F.col("updated_at") > F.col("stamp")) | F.col("embedding").isNull()))
    kept = found.filter(~F.col("todo")).select(
        "review_id", "chunk_no", "page_content", "embedding", F.lit(False).alias("refreshed"), F.col("stamp").alias("embedded_at"))
    todo = found.filter("todo").select("review_id", "chunk_no", "page_content", F.greatest("updated_at", "stamp").alias("embedded_at"))
    return kept, todo


def review_index_refresh(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    """Refresh the stored chunk index: re-embed changed or new reviews, drop vanished ones.

    The refreshed index is saved and counts as stored the next time. When nothing
    has changed since, it is returned as it is and no call is made.
    """
    embedder = embedder or HashedEmbedder()
    path = job_dir(spark, "review_index_refresh", table_path(base, "reviews"), table_path(base, "review_vectors"), backend_key(embedder))
    stored = read_table(spark, base, "review_vectors").select("review_id", "chunk_no", "vec_id", "embedding", "embedded_at")
    columns = ["review_id", "chunk_no", "page_content", "embedding", "refreshed"]
    version = newest_version(spark, path)
    saved = read_version(spark, path, version) if version else None
    if saved is not None:
        # At equal times the refreshed vector is the newer one.
        stored = stored.unionByName(saved.select("review_id", "chunk_no", F.lit((1 << 63) - 1).alias("vec_id"), "embedding", "embedded_at"))
    kept, todo = refresh_index(read_table(spark, base, "reviews"), stored, embedder)
    if saved is not None and todo.isEmpty() and saved.join(kept, ["review_id", "chunk_no"], "left_anti").isEmpty():
        return saved.select(*columns)
    fresh = embed(todo, "page_content", embedder).withColumn("refreshed", F.lit(True))
    return write_version(kept.unionByName(fresh.select(*columns, "embedded_at")), path, version + 1).select(*columns)
