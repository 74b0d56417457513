"""Runnable stream jobs over a table folder; each returns its final result table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.backends import EchoChat, FingerprintChat, HashedEmbedder, backend_key
from promptframe.functions.chunking import split_column
from promptframe.functions.text import is_blank
from promptframe.operators.folds import fold_by_key
from promptframe.operators.inference import embed
from promptframe.operators.memory_state import ReplayMemory, SummaryBuffer
from promptframe.plans.extraction import EXTRACTION_COLUMNS, parse_replies
from promptframe.plans.memory import REPLAY_SCHEMA, Replay
from promptframe.plans.retrieval import answer_questions, saved_review_index
from promptframe.session import job_dir
from promptframe.sources.chat_log import ROLES
from promptframe.sources.reviews import current_reviews
from promptframe.sources.tables import SCHEMAS, stream_table, table_path
from promptframe.streaming.common import batch_writer, latest_per_key, read_batches, run_once
from promptframe.streaming.memory_state import POLICIES, memory_updates

LOG_SCHEMA = T.StructType([f for f in SCHEMAS["chat_messages"].fields])


def _dirs(spark: SparkSession, job: str, *inputs: str) -> tuple[str, str]:
    root = job_dir(spark, job, *inputs)
    return f"{root}/checkpoint", f"{root}/out"


def message_log_ingest(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream chat messages into a clean log: invalid roles quarantined, re-deliveries dropped.

    Deduplication keeps every seen ``(conv_id, turn)`` in the state store, so a
    re-delivery is dropped however late it comes.
    """
    src = stream_table(spark, base, "chat_messages", max_files_per_trigger)
    ck, out = _dirs(spark, "message_log", table_path(base, "chat_messages"))
    valid = F.col("role").isin(*ROLES) & F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    log = src.filter(valid).dropDuplicates(["conv_id", "turn"])
    run_once(log.writeStream.foreachBatch(batch_writer(f"{out}/log")), f"{ck}/log")
    bad = src.filter(~F.coalesce(valid, F.lit(False))).withColumn("reason", F.lit("bad_role_or_key"))
    run_once(bad.writeStream.foreachBatch(batch_writer(f"{out}/quarantine")), f"{ck}/quarantine")
    return read_batches(spark, f"{out}/log", LOG_SCHEMA).drop("batch_id")


def _stream_memory(spark: SparkSession, base: str, policy: str, max_files_per_trigger: int | None) -> DataFrame:
    src = stream_table(spark, base, "chat_messages", max_files_per_trigger)
    msgs = src.filter(F.col("role").isin(*ROLES)).select("conv_id", "turn", "role", "text")
    ck, out = _dirs(spark, f"stream_memory_{policy}", table_path(base, "chat_messages"))
    run_once(memory_updates(msgs, policy).writeStream.outputMode("update").foreachBatch(batch_writer(out)), ck)
    schema = POLICIES[policy][2]
    return latest_per_key(read_batches(spark, out, schema), ["conv_id"])


def stream_memory_buffer(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Full-buffer memory of every conversation, kept as stream state."""
    return _stream_memory(spark, base, "buffer", max_files_per_trigger)


def stream_memory_window(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Two-exchange window memory of every conversation, kept as bounded stream state."""
    return _stream_memory(spark, base, "window", max_files_per_trigger)


def stream_memory_tokens(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """50-token budget memory of every conversation, kept as bounded stream state."""
    return _stream_memory(spark, base, "tokens", max_files_per_trigger)


MESSAGE_SCHEMA = T.StructType([f for f in LOG_SCHEMA.fields if f.name != "sent_at"])


def _ingest_messages(spark: SparkSession, base: str, roles: tuple[str, ...], root: str, max_files_per_trigger: int | None) -> DataFrame:
    """Brings the saved message table up to date with all input there is; re-deliveries are dropped."""
    src = stream_table(spark, base, "chat_messages", max_files_per_trigger)
    msgs = src.filter(F.col("role").isin(*roles)).select("conv_id", "turn", "role", "text").dropDuplicates(["conv_id", "turn"])
    run_once(msgs.writeStream.foreachBatch(batch_writer(f"{root}/messages")), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/messages", MESSAGE_SCHEMA)


def _apply_messages(spark: SparkSession, messages: DataFrame, root: str, schema: T.StructType, fold, redo_late: bool) -> DataFrame:
    """Folds messages that came in since the last run into each conversation's saved state.

    ``schema`` holds ``conv_id``, ``applied`` (the last turn folded for good) and
    ``state``; ``fold`` takes messages with the state they go on from. Only touched
    conversations are read. With ``redo_late`` the turns after ``applied`` are folded
    again when more arrive, with the conversation's system rows, and a turn from
    before it makes its conversation start again. What one run writes is committed as a whole.
    """
    saved = read_batches(spark, f"{root}/applied", schema)
    done = saved.agg(F.max("batch_id")).first()[0]
    newest = messages.agg(F.max("batch_id")).first()[0]
    if newest is None or done is not None and newest <= done:
        return saved
    new = messages.filter(F.col("batch_id") > (-1 if done is None else done))
    states = saved.filter("state IS NOT NULL").groupBy("conv_id").agg(F.max_by(F.struct("applied", "state"), "batch_id").alias("last"))
    touched = new.groupBy("conv_id").agg(F.min("turn").alias("first_new")).join(states, "conv_id", "left")
    if redo_late:
        goes_on = F.col("first_new") > F.col("last.applied")
        touched = touched.select("conv_id", *[F.when(goes_on, F.col(f"last.{c}")).alias(c) for c in ("applied", "state")])
        todo = messages.join(touched, "conv_id").filter(
            F.col("applied").isNull() | (F.col("turn") > F.col("applied")) | (F.col("role") == "system"))
    else:
        todo = new.join(touched.select("conv_id", "last.applied", "last.state"), "conv_id")
    fold(todo).write.mode("overwrite").parquet(f"{root}/applied/batch_id={newest}")
    return read_batches(spark, f"{root}/applied", schema)


def _fold(messages: DataFrame, make_state, step, finish, schema: T.StructType) -> DataFrame:
    """``fold_by_key`` in which each conversation goes on from the state that its rows bring."""
    rows = messages.select(
        F.to_json(F.struct("conv_id", "state")).alias("key"), "turn", "role", "text",
        F.when(F.col("role") == "system", 0).otherwise(1).alias("system_first"))
    return fold_by_key(rows, "key", ["system_first", "turn"], ["key", "turn", "role", "text", "system_first"],
                       lambda key: make_state(json.loads(key)), step, finish, schema)


SUMMARY_STATE = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("kept_history", T.StringType()),
    T.StructField("summary", T.StringType()), T.StructField("calls", T.LongType()),
    T.StructField("applied", T.LongType()), T.StructField("state", T.StringType()),
])


class SummaryRun:
    """Summary memory of one conversation between runs.

    An exchange is folded for good once the next user message is there. The last
    one may still grow, so that the state from before it is saved, and with it what
    came of it: if it has not grown by the next run, that is taken over without a
    call. A trailing user message waits for its answer.
    """

    def __init__(self, key: dict, limit: int, chat):
        self.conv_id, self.chat = key["conv_id"], chat
        self.memory = SummaryBuffer(limit)
        self.applied, self.ahead = -1, None
        if key.get("state"):
            saved = json.loads(key["state"])
            self.applied, self.ahead = saved.pop("applied"), saved.pop("ahead")
            vars(self.memory).update(saved)
        self.open: list[list[str | None]] = []

    def take(self, row: dict) -> list[dict]:
        if row["role"] == "system":
            self.memory.add("system", row["text"])
            return []
        if row["role"] == "user" and self.open:
            self._close()
            self.applied = int(row["turn"]) - 1
        self.open.append([row["role"], row["text"]])
        return []

    def _saved(self) -> dict:
        return vars(self.memory) | {"system": []}  # system rows are read again each time

    def _close(self) -> None:
        if self.ahead and self.ahead["exchange"] == self.open:
            vars(self.memory).update(self.ahead["memory"] | {"system": self.memory.system})
        else:
            for role, text in self.open:
                self.memory.add(role, text)
            self.memory.summarise(self.memory.prune(), self.chat)
        self.open, self.ahead = [], None

    def result(self) -> list[dict]:
        state = json.loads(json.dumps(self._saved())) | {"applied": self.applied, "ahead": None}
        if self.open and [role for role, _ in self.open] != ["user"]:
            exchange = self.open
            self._close()
            if self.memory.error is None:
                state["ahead"] = {"exchange": exchange, "memory": self._saved()}
        m = self.memory
        return [{"conv_id": self.conv_id, "kept_history": m.kept_history(), "summary": m.summary, "calls": m.calls,
                 "applied": self.applied, "state": json.dumps(state)}]


def stream_memory_summary(spark: SparkSession, base: str, chat=None, limit: int = 25,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Summary-buffer memory (25 tokens verbatim plus a running summary) kept current as messages stream in.

    Messages are first taken in, then applied in turn order, so that the order of
    their arrival makes no difference. Saved state is the summary and the tokens kept.
    """
    chat = chat or FingerprintChat()
    root = job_dir(spark, "stream_memory_summary", table_path(base, "chat_messages"), backend_key(chat), str(limit))
    messages = _ingest_messages(spark, base, ROLES, root, max_files_per_trigger)

    def fold(todo: DataFrame) -> DataFrame:
        return _fold(todo, lambda key: SummaryRun(key, limit, chat), lambda run, row: run.take(row), lambda run: run.result(), SUMMARY_STATE)

    applied = _apply_messages(spark, messages, root, SUMMARY_STATE, fold, redo_late=True)
    return latest_per_key(applied, ["conv_id"]).drop("applied", "state")


REPLY_STATE = T.StructType([*REPLAY_SCHEMA.fields, T.StructField("applied", T.LongType()), T.StructField("state", T.StringType())])


def _replay_from(key: dict, policy: str, size: int | None, chat) -> Replay:
    replay = Replay(key["conv_id"], ReplayMemory(policy, size, chat))
    if key.get("state"):
        saved = json.loads(key["state"])
        replay.error = saved.pop("stopped")
        vars(replay.memory.held).update(saved)
    return replay


def _replay_state(replay: Replay) -> list[dict]:
    state = json.dumps(vars(replay.memory.held) | {"stopped": replay.error})
    return [{"conv_id": replay.key, "turn": None, "reply": None, "error": None, "applied": None, "state": state}]


def stream_conversation_replies(spark: SparkSession, base: str, chat=None, policy: str = "window", size: int | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer each user turn once as it streams in, remembering this job's replies per conversation.

    All input there is is taken in before any of it is answered, so a turn that
    arrives early waits for those before it. One that only turns up in a later run
    is answered from what is remembered by then.
    """
    chat = chat or FingerprintChat()
    root = job_dir(spark, "stream_replies", table_path(base, "chat_messages"), backend_key(chat), policy, str(size))
    messages = _ingest_messages(spark, base, ("system", "user"), root, max_files_per_trigger)

    def fold(todo: DataFrame) -> DataFrame:
        return _fold(todo, lambda key: _replay_from(key, policy, size, chat),
                     lambda replay, row: [out | {"applied": None, "state": None} for out in replay.take(row, chat)],
                     _replay_state, REPLY_STATE)

    applied = _apply_messages(spark, messages, root, REPLY_STATE, fold, redo_late=False)
    return applied.filter("turn IS NOT NULL").select("conv_id", "turn", "reply", "error")


CHANGE_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("chunk_no", T.IntegerType()), T.StructField("page_content", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def stream_review_index(spark: SparkSession, base: str, embedder=None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the chunk embedding index current as review revisions stream in.

    Each batch writes the new chunks of changed reviews (or a tombstone for a
    review whose text is now blank); the index is the newest version per review.
    Revisions that earlier batches have covered are left out before embedding.
    """
    embedder = embedder or HashedEmbedder()
    src = stream_table(spark, base, "reviews", max_files_per_trigger).select("review_id", "updated_at", "review")
    ck, out = _dirs(spark, "stream_review_index", table_path(base, "reviews"), backend_key(embedder))
    changes = f"{out}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        known = read_batches(spark, changes, CHANGE_SCHEMA).filter(F.col("batch_id") < batch_id) \
            .groupBy("review_id").agg(F.max("updated_at").alias("known"))
        new = current_reviews(batch, ("review",)).join(known, "review_id", "left") \
            .filter(F.col("known").isNull() | (F.col("updated_at") > F.col("known")))
        chunks = new.select("review_id", "updated_at",
                            F.when(is_blank("review"), F.array()).otherwise(split_column("review", 3000, 0)).alias("_c"))
        rows = chunks.select("review_id", "updated_at", F.posexplode_outer("_c").alias("chunk_no", "page_content"))
        rows = embed(rows.withColumn("chunk_no", F.col("chunk_no").cast("int")), "page_content", embedder)
        rows.select(*[f.name for f in CHANGE_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{changes}/batch_id={batch_id}")

    run_once(src.writeStream.foreachBatch(write), ck)
    all_changes = read_batches(spark, changes, CHANGE_SCHEMA)
    latest = all_changes.groupBy("review_id").agg(F.max("updated_at").alias("_u"))
    return (all_changes.join(latest, "review_id")
                       .filter((F.col("updated_at") == F.col("_u")) & F.col("chunk_no").isNotNull())
                       .select("review_id", "chunk_no", "page_content", "embedding", "updated_at"))


PARSED_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()), T.StructField("review_id", T.LongType()),
    T.StructField("gift", T.BooleanType()), T.StructField("delivery_days", T.IntegerType()),
    T.StructField("price_value", T.ArrayType(T.StringType())), T.StructField("parse_error", T.StringType()),
    T.StructField("reply", T.StringType()),
])


def stream_reply_parsing(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse extraction replies into the typed table as they arrive; malformed ones quarantined."""
    src = stream_table(spark, base, "model_replies", max_files_per_trigger)
    ex = src.filter(F.col("task") == "extract").dropDuplicates(["reply_id"])
    ck, out = _dirs(spark, "stream_reply_parsing", table_path(base, "model_replies"))

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/parsed/batch_id={batch_id}"
        parse_replies(batch).select(*EXTRACTION_COLUMNS).write.mode("overwrite").parquet(path)
        spark.read.schema(PARSED_SCHEMA).parquet(path).filter(F.col("parse_error").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}")

    run_once(ex.select("reply_id", "review_id", "reply").writeStream.foreachBatch(write), ck)
    return read_batches(spark, f"{out}/parsed", PARSED_SCHEMA).drop("batch_id")


ANSWER_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("sources", T.ArrayType(T.StructType([T.StructField("review_id", T.LongType()),
                                                       T.StructField("chunk_no", T.IntegerType())]))),
    T.StructField("answer", T.StringType()), T.StructField("error", T.StringType()),
])


def stream_question_answering(spark: SparkSession, base: str, embedder=None, chat=None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer questions from the saved review index as they stream in, each one once."""
    embedder = embedder or HashedEmbedder()
    chat = chat or EchoChat()
    index = saved_review_index(spark, base, embedder)
    src = stream_table(spark, base, "questions", max_files_per_trigger)
    qs = src.filter(~is_blank("query")).dropDuplicates(["query_id"]).select("query_id", "query")
    ck, out = _dirs(spark, "stream_answers", table_path(base, "questions"), table_path(base, "reviews"), backend_key(embedder),
                    backend_key(chat))

    def write(batch: DataFrame, batch_id: int) -> None:
        answer_questions(batch, index, embedder, chat).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_once(qs.writeStream.foreachBatch(write), ck)
    return read_batches(spark, out, ANSWER_SCHEMA).drop("batch_id")


def memory_snapshot_upsert(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a per-conversation two-exchange memory snapshot current as messages arrive.

    Each conversation's state holds only the messages a two-exchange window can
    still need, so a micro-batch costs what it touches. Every batch writes new
    snapshot rows for just the conversations it touched; the snapshot table is
    the newest row per ``conv_id``, and a replayed batch overwrites its own folder,
    so merging it twice changes nothing.
    """
    return _stream_memory(spark, base, "snapshot", max_files_per_trigger)


# Reference SQL for stream results that have a batch equivalent.
def _memory_sql():
    from promptframe.plans import memory as m
    return m


STREAM_MEMORY_WINDOW_SQL = "WITH " + _memory_sql().LOG_SQL + "," + _memory_sql().WINDOW_STARTS_SQL + r""",
st AS (SELECT last.conv_id, u.turn AS start_turn FROM last LEFT JOIN u ON u.conv_id = last.conv_id AND u.r = 2)
SELECT st.conv_id, coalesce(string_agg(np.line, chr(10) ORDER BY np.is_sys DESC, np.turn), '') AS history,
       count(np.turn) FILTER (WHERE NOT np.is_sys) AS kept
FROM st LEFT JOIN np ON np.conv_id = st.conv_id
     AND (np.is_sys OR st.start_turn IS NULL OR np.turn >= st.start_turn)
GROUP BY st.conv_id
"""

MEMORY_SNAPSHOT_UPSERT_SQL = "WITH " + _memory_sql().LOG_SQL + "," + _memory_sql().WINDOW_STARTS_SQL + r""",
st AS (SELECT last.conv_id, last.last_turn, u.turn AS start_turn
       FROM last LEFT JOIN u ON u.conv_id = last.conv_id AND u.r = 2)
SELECT st.conv_id, coalesce(string_agg(np.line, chr(10) ORDER BY np.is_sys DESC, np.turn), '') AS history,
       st.last_turn
FROM st LEFT JOIN np ON np.conv_id = st.conv_id
     AND (np.is_sys OR st.start_turn IS NULL OR np.turn >= st.start_turn)
GROUP BY st.conv_id, st.last_turn
"""

MESSAGE_LOG_INGEST_SQL = """
SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text, sent_at FROM chat_messages
WHERE role IN ('system', 'user', 'assistant') ORDER BY conv_id, turn
"""

STREAM_MEMORY_BUFFER_SQL = _memory_sql().MEMORY_BUFFER_FINAL_SQL
STREAM_MEMORY_TOKENS_SQL = _memory_sql().MEMORY_TOKENS_FINAL_SQL


def _extraction_sql():
    from promptframe.plans import extraction as x
    return x


STREAM_REPLY_PARSING_SQL = _extraction_sql().EXTRACTION_REPLY_PARSE_SQL
