"""Jobs over the conversation log: memory policies, token statistics and replies."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.backends import FingerprintChat, MessageChat, backend_key
from promptframe.functions.templates import render_sql
from promptframe.functions.text import count_tokens
from promptframe.operators import memory as mem
from promptframe.operators.folds import fold_by_key
from promptframe.operators.inference import attempt, complete, generate, request_json
from promptframe.operators.memory_state import CONVERSATION_TEMPLATE, SUMMARY_TEMPLATE, ReplayMemory, SummaryBuffer
from promptframe.session import job_dir, materialize
from promptframe.sources.chat_log import message_log
from promptframe.sources.tables import read_table, table_path

# Reference SQL prelude: the log without re-deliveries, rendered lines, token
# counts, each conversation's last message and the non-pending messages.
LOG_SQL = r"""
log AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text, sent_at FROM chat_messages
        WHERE role IN ('system', 'user', 'assistant') ORDER BY conv_id, turn),
m AS (SELECT conv_id, turn, role, text, sent_at,
             CASE role WHEN 'system' THEN 'System: ' WHEN 'user' THEN 'Human: ' ELSE 'AI: ' END
               || coalesce(text, '') AS line,
             CAST(len(regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+')) AS BIGINT) AS tokens,
             role = 'system' AS is_sys
      FROM log),
last AS (SELECT conv_id, max(turn) AS last_turn, arg_max(role, turn) AS last_role, count(*) AS n
         FROM m GROUP BY conv_id),
np AS (SELECT m.* FROM m JOIN last USING (conv_id)
       WHERE NOT (last.last_role = 'user' AND m.turn = last.last_turn))
"""


def chat_log(spark: SparkSession, base: str) -> DataFrame:
    """The de-duplicated log, materialised once for jobs that read it in several branches."""
    return materialize(message_log(read_table(spark, base, "chat_messages")))


def chat_log_once(spark: SparkSession, base: str) -> DataFrame:
    """The de-duplicated log for jobs that read it a single time."""
    return message_log(read_table(spark, base, "chat_messages"))


def memory_buffer_final(spark: SparkSession, base: str) -> DataFrame:
    """Full remembered history of every conversation after its last answered exchange."""
    return mem.buffer_final(chat_log(spark, base))


MEMORY_BUFFER_FINAL_SQL = "WITH " + LOG_SQL + r""",
h AS (SELECT conv_id, string_agg(line, chr(10) ORDER BY is_sys DESC, turn) AS history, count(*) AS messages
      FROM np GROUP BY conv_id)
SELECT last.conv_id, coalesce(h.history, '') AS history, coalesce(h.messages, 0) AS messages,
       CASE WHEN last.last_role = 'user' THEN coalesce(p.text, '') END AS pending_input
FROM last LEFT JOIN h USING (conv_id) LEFT JOIN m p ON p.conv_id = last.conv_id AND p.turn = last.last_turn
"""


def memory_buffer_per_turn(spark: SparkSession, base: str) -> DataFrame:
    """Every user turn with the full history before it (output grows with the square of length)."""
    return mem.buffer_per_turn(chat_log(spark, base))


MEMORY_BUFFER_PER_TURN_SQL = "WITH " + LOG_SQL + r"""
SELECT u.conv_id, u.turn, coalesce(u.text, '') AS input,
       coalesce(string_agg(p.line, chr(10) ORDER BY p.is_sys DESC, p.turn), '') AS history
FROM m u LEFT JOIN m p ON p.conv_id = u.conv_id AND p.turn < u.turn
WHERE u.role = 'user' GROUP BY u.conv_id, u.turn, u.text
"""


def memory_window_final(spark: SparkSession, base: str) -> DataFrame:
    """Each conversation's memory keeping its last k exchanges, for k = 1 and k = 2."""
    return mem.window_final(chat_log(spark, base), [1, 2])


WINDOW_STARTS_SQL = r"""
u AS (SELECT conv_id, turn, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS r
      FROM np WHERE role = 'user')
"""

MEMORY_WINDOW_FINAL_SQL = "WITH " + LOG_SQL + "," + WINDOW_STARTS_SQL + r""",
st AS (SELECT last.conv_id, v.k, u.turn AS start_turn
       FROM last CROSS JOIN (VALUES (1), (2)) v(k) LEFT JOIN u ON u.conv_id = last.conv_id AND u.r = v.k)
SELECT st.conv_id, CAST(st.k AS INTEGER) AS k,
       coalesce(string_agg(np.line, chr(10) ORDER BY np.is_sys DESC, np.turn), '') AS history,
       count(np.turn) FILTER (WHERE NOT np.is_sys) AS kept
FROM st LEFT JOIN np ON np.conv_id = st.conv_id
     AND (np.is_sys OR st.start_turn IS NULL OR np.turn >= st.start_turn)
GROUP BY st.conv_id, st.k
"""


def memory_window_per_turn(spark: SparkSession, base: str) -> DataFrame:
    """Every user turn with the history a two-exchange window memory shows it."""
    return mem.window_per_turn(chat_log(spark, base), 2)


MEMORY_WINDOW_PER_TURN_SQL = "WITH " + LOG_SQL + r""",
e AS (SELECT *, sum(CASE WHEN role = 'user' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ex
      FROM m WHERE NOT is_sys),
p AS (SELECT conv_id, turn, line, is_sys, ex FROM e
      UNION ALL SELECT conv_id, turn, line, is_sys, NULL FROM m WHERE is_sys)
SELECT u.conv_id, u.turn, coalesce(u.text, '') AS input,
       coalesce(string_agg(p.line, chr(10) ORDER BY p.is_sys DESC, p.turn), '') AS history
FROM e u LEFT JOIN p ON p.conv_id = u.conv_id
     AND (p.is_sys OR (p.turn < u.turn AND p.ex BETWEEN u.ex - 2 AND u.ex - 1))
WHERE u.role = 'user' GROUP BY u.conv_id, u.turn, u.text
"""


def memory_tokens_final(spark: SparkSession, base: str) -> DataFrame:
    """Each conversation's memory under a 50-token budget (newest whole messages that fit)."""
    return mem.tokens_final(chat_log(spark, base), 50)


SUFFIX_SQL = r"""
s AS (SELECT *, sum(tokens) OVER (PARTITION BY conv_id ORDER BY turn DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS suffix
      FROM np WHERE NOT is_sys)
"""

MEMORY_TOKENS_FINAL_SQL = "WITH " + LOG_SQL + "," + SUFFIX_SQL + r""",
kept AS (SELECT conv_id, turn, line, is_sys, tokens FROM s WHERE suffix <= 50
         UNION ALL SELECT conv_id, turn, line, is_sys, tokens FROM np WHERE is_sys)
SELECT last.conv_id, coalesce(string_agg(kept.line, chr(10) ORDER BY kept.is_sys DESC, kept.turn), '') AS history,
       count(kept.turn) FILTER (WHERE NOT kept.is_sys) AS kept,
       CAST(coalesce(sum(kept.tokens) FILTER (WHERE NOT kept.is_sys), 0) AS BIGINT) AS kept_tokens
FROM last LEFT JOIN kept USING (conv_id) GROUP BY last.conv_id
"""


def memory_tokens_per_turn(spark: SparkSession, base: str) -> DataFrame:
    """Every user turn with the history a 50-token budget memory shows it."""
    return mem.tokens_per_turn(chat_log(spark, base), 50)


MEMORY_TOKENS_PER_TURN_SQL = "WITH " + LOG_SQL + r""",
ns AS (SELECT *, coalesce(sum(tokens) OVER (PARTITION BY conv_id ORDER BY turn
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
       FROM m WHERE NOT is_sys),
p AS (SELECT conv_id, turn, line, is_sys, tokens, before FROM ns
      UNION ALL SELECT conv_id, turn, line, is_sys, 0, NULL FROM m WHERE is_sys)
SELECT u.conv_id, u.turn, coalesce(u.text, '') AS input,
       coalesce(string_agg(p.line, chr(10) ORDER BY p.is_sys DESC, p.turn), '') AS history,
       CAST(coalesce(sum(p.tokens) FILTER (WHERE NOT p.is_sys), 0) AS BIGINT) AS kept_tokens
FROM ns u LEFT JOIN p ON p.conv_id = u.conv_id
     AND (p.is_sys OR (p.turn < u.turn AND p.before >= u.before - 50))
WHERE u.role = 'user' GROUP BY u.conv_id, u.turn, u.text
"""


def memory_summary_split(spark: SparkSession, base: str) -> DataFrame:
    """Each conversation's messages kept verbatim under 25 tokens and those handed to summarisation."""
    return mem.summary_split(chat_log(spark, base), 25)


MEMORY_SUMMARY_SPLIT_SQL = "WITH " + LOG_SQL + "," + SUFFIX_SQL.replace("FROM np", "FROM np") + r""",
x AS (SELECT conv_id, turn, line, is_sys, suffix <= 25 AS keep FROM s
      UNION ALL SELECT conv_id, turn, line, is_sys, true FROM np WHERE is_sys)
SELECT last.conv_id,
       coalesce(string_agg(x.line, chr(10) ORDER BY x.is_sys DESC, x.turn) FILTER (WHERE x.keep), '') AS kept_history,
       coalesce(string_agg(x.line, chr(10) ORDER BY x.turn) FILTER (WHERE NOT x.keep), '') AS evicted_lines,
       count(x.turn) FILTER (WHERE NOT x.keep) AS evicted
FROM last LEFT JOIN x USING (conv_id) GROUP BY last.conv_id
"""


def pending_turns(spark: SparkSession, base: str) -> DataFrame:
    """Conversations whose last message is from the user, with that message."""
    convs, _ = mem.split_pending(chat_log_once(spark, base))
    return (convs.filter(F.col("pending_turn").isNotNull())
                 .select("conv_id", F.col("pending_turn").alias("turn"), F.col("pending_raw").alias("input"),
                         F.col("pending_sent_at").alias("waiting_since"),
                         (F.col("n_messages") - 1).cast("long").alias("prior_messages")))


PENDING_TURNS_SQL = "WITH " + LOG_SQL + r"""
SELECT last.conv_id, last.last_turn AS turn, p.text AS input, p.sent_at AS waiting_since, last.n - 1 AS prior_messages
FROM last JOIN m p ON p.conv_id = last.conv_id AND p.turn = last.last_turn WHERE last.last_role = 'user'
"""


def message_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every logged message and the conversation's running non-system total."""
    log = chat_log(spark, base).withColumn("tokens", count_tokens("text"))
    counted = F.when(F.col("role") == "system", F.lit(0)).otherwise(F.col("tokens"))
    out = mem.running_sum(log, "conv_id", "turn", counted, "running_tokens")
    return out.select("conv_id", "turn", "role", "tokens", "running_tokens")


MESSAGE_TOKEN_COUNTS_SQL = "WITH " + LOG_SQL + r"""
SELECT conv_id, turn, role, tokens,
       CAST(sum(CASE WHEN is_sys THEN 0 ELSE tokens END)
            OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_tokens
FROM m
"""


def message_token_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per role: message count, approximate p50/p90/p99 of tokens and the exact maximum.

    ``percentile_approx`` keeps a bounded sketch per role and merges sketches
    map-side, so a role holding most messages costs no more than the others.
    """
    log = chat_log_once(spark, base).withColumn("tokens", count_tokens("text"))
    q = F.percentile_approx("tokens", [0.5, 0.9, 0.99], accuracy)
    return (log.groupBy("role")
               .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("tokens").alias("max_tokens"))
               .select("role", "messages", F.col("_q")[0].cast("long").alias("p50"),
                       F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"),
                       F.col("max_tokens").cast("long")))


def clean_exchanges(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(saved exchanges without repeats and with both sides, rejected ones with a reason)."""
    ex = read_table(spark, base, "saved_exchanges").dropDuplicates(["exchange_id"])
    ok = ex.filter(F.col("input").isNotNull() & F.col("output").isNotNull())
    bad = (ex.filter(F.col("input").isNull() | F.col("output").isNull())
             .withColumn("reason", F.when(F.col("input").isNull(), F.lit("null_input")).otherwise(F.lit("null_output"))))
    return ok, bad


def exchange_numbers(exchanges: DataFrame) -> DataFrame:
    """Adds ``_j``: each exchange's position (from 0) in its conversation's ``(saved_at, exchange_id)`` order.

    Counted in two levels with day blocks of ``saved_at``, so one conversation
    with very many saved exchanges is numbered by many tasks.
    """
    day = F.floor(F.unix_micros("saved_at") / F.lit(86_400_000_000))
    return mem.running_sum(exchanges, "conv_id", ["saved_at", "exchange_id"], F.lit(1), "_j", inclusive=False,
                           block_of=day)


def appended_log(log: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The log plus each exchange as a user and an assistant row after the conversation's last turn."""
    last = log.groupBy("conv_id").agg(F.max("turn").alias("_m"))
    ex = (exchange_numbers(exchanges)
                   .join(last, "conv_id", "left")
                   .withColumn("_b", F.coalesce(F.col("_m") + 1, F.lit(0)) + 2 * F.col("_j")))
    new = ex.select("conv_id", F.explode(F.array(
        F.struct(F.col("_b").alias("turn"), F.lit("user").alias("role"), F.col("input").alias("text")),
        F.struct((F.col("_b") + 1).alias("turn"), F.lit("assistant").alias("role"), F.col("output").alias("text")),
    )).alias("_r")).select("conv_id", F.col("_r.turn").cast("long").alias("turn"), "_r.role", "_r.text",
                           F.lit(True).alias("appended"))
    old = log.select("conv_id", "turn", "role", "text", F.lit(False).alias("appended"))
    return old.unionByName(new)


def exchange_append(spark: SparkSession, base: str) -> DataFrame:
    """Append saved input/output pairs to the log without a model call; rejects are written aside."""
    ok, bad = clean_exchanges(spark, base)
    root = job_dir(spark, "exchange_append", table_path(base, "chat_messages"), table_path(base, "saved_exchanges"))
    bad.write.mode("overwrite").parquet(f"{root}/rejected")
    appended_log(chat_log(spark, base), ok).write.mode("overwrite").parquet(f"{root}/log")
    return spark.read.parquet(f"{root}/log")


EXCHANGE_APPEND_SQL = "WITH " + LOG_SQL + r""",
ex AS (SELECT DISTINCT ON (exchange_id) * FROM saved_exchanges ORDER BY exchange_id),
ok AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY saved_at, exchange_id) - 1 AS j
       FROM ex WHERE input IS NOT NULL AND output IS NOT NULL),
b AS (SELECT ok.*, coalesce(last.last_turn + 1, 0) + 2 * ok.j AS t FROM ok LEFT JOIN last USING (conv_id))
SELECT conv_id, turn, role, text, false AS appended FROM log
UNION ALL SELECT conv_id, t, 'user', input, true FROM b
UNION ALL SELECT conv_id, t + 1, 'assistant', output, true FROM b
"""


def conversation_memory_cost(spark: SparkSession, base: str) -> DataFrame:
    """Per conversation, tokens each memory policy would send with the next prompt."""
    log = chat_log(spark, base)
    convs, msgs = mem.split_pending(log)
    starts = mem.window_starts(msgs, [1, 2]).groupBy("conv_id").pivot("k", [1, 2]).agg(F.first("start_turn"))
    cuts = mem.budget_cut(msgs, 50)
    x = (msgs.join(starts, "conv_id", "left").join(cuts, "conv_id", "left"))

    def in_window(col: str):
        return F.col("is_sys") | F.col(col).isNull() | (F.col("turn") >= F.col(col))

    def tok_sum(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("tokens")).otherwise(0)), F.lit(0)).cast("long")

    per = x.groupBy("conv_id").agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        tok_sum(F.lit(True)).alias("buffer_tokens"),
        tok_sum(in_window("1")).alias("window1_tokens"),
        tok_sum(in_window("2")).alias("window2_tokens"),
        tok_sum(F.col("is_sys") | F.col("cut_turn").isNull() | (F.col("turn") > F.col("cut_turn"))).alias("budget50_tokens"),
    )
    zero = F.lit(0).cast("long")
    return (convs.select("conv_id").join(per, "conv_id", "left")
                 .select("conv_id", *[F.coalesce(c, zero).alias(c) for c in
                                      ["messages", "buffer_tokens", "window1_tokens", "window2_tokens",
                                       "budget50_tokens"]]))


CONVERSATION_MEMORY_COST_SQL = "WITH " + LOG_SQL + "," + WINDOW_STARTS_SQL + "," + SUFFIX_SQL + r""",
st AS (SELECT conv_id, max(turn) FILTER (WHERE r = 1) AS w1, max(turn) FILTER (WHERE r = 2) AS w2
       FROM u GROUP BY conv_id),
np2 AS (SELECT np.*, s.suffix FROM np LEFT JOIN s USING (conv_id, turn))
SELECT last.conv_id, count(np2.turn) AS messages,
       CAST(coalesce(sum(np2.tokens), 0) AS BIGINT) AS buffer_tokens,
       CAST(coalesce(sum(np2.tokens) FILTER (WHERE np2.is_sys OR st.w1 IS NULL OR np2.turn >= st.w1), 0) AS BIGINT)
         AS window1_tokens,
       CAST(coalesce(sum(np2.tokens) FILTER (WHERE np2.is_sys OR st.w2 IS NULL OR np2.turn >= st.w2), 0) AS BIGINT)
         AS window2_tokens,
       CAST(coalesce(sum(np2.tokens) FILTER (WHERE np2.is_sys OR np2.suffix <= 50), 0) AS BIGINT) AS budget50_tokens
FROM last LEFT JOIN st USING (conv_id) LEFT JOIN np2 USING (conv_id) GROUP BY last.conv_id
"""


def _policy_history(log: DataFrame, policy: str, chat) -> DataFrame:
    if policy == "buffer":
        return mem.buffer_final(log).select("conv_id", "history")
    if policy == "window":
        return mem.window_final(log, [2]).select("conv_id", "history")
    if policy == "tokens":
        return mem.tokens_final(log, 50).select("conv_id", "history")
    if policy == "summary":
        return summary_progressive(log, chat, 25).select("conv_id", "history")
    raise ValueError(f"unknown memory policy {policy!r}")


def reply_to_pending(log: DataFrame, chat, policy: str = "buffer", seeds: DataFrame | None = None) -> DataFrame:
    """``conv_id, turn, history, reply, error`` for every pending user turn.

    With ``seeds`` (``conv_id, history``) the conversations go on from that memory instead of their own log.
    """
    convs, _ = mem.split_pending(log)
    pending = convs.filter(F.col("pending_turn").isNotNull())
    hist = _policy_history(log, policy, chat) if seeds is None else seeds.select("conv_id", "history")
    x = pending.join(hist, "conv_id", "left").withColumn("history", F.coalesce("history", F.lit("")))
    prompt = CONVERSATION_TEMPLATE.render(history="history", input="pending_raw")
    out = generate(x.withColumn("prompt", prompt), "prompt", "reply", chat, temperature=0.1)
    return out.select("conv_id", (F.col("pending_turn") + 1).alias("turn"), "history", "reply", "error")


def save_replies(replies: DataFrame, root: str) -> DataFrame:
    """Writes ``replies`` to ``root``, and those that succeeded as new assistant rows of the log beside them."""
    replies.write.mode("overwrite").parquet(f"{root}/replies")
    saved = replies.sparkSession.read.parquet(f"{root}/replies")
    new_rows = saved.filter(F.col("reply").isNotNull()).select(
        "conv_id", "turn", F.lit("assistant").alias("role"), F.col("reply").alias("text"),
        F.lit(None).cast("timestamp").alias("sent_at"))
    new_rows.write.mode("overwrite").parquet(f"{root}/log_rows")
    return saved


def conversation_reply(spark: SparkSession, base: str, chat=None, policy: str = "buffer", seeded: bool = False) -> DataFrame:
    """Answer every pending user turn from its memory and write the replies as new assistant rows of the log.

    With ``seeded`` the memory is the one that ``memory_seed_summary`` builds from saved exchanges.
    The new rows are written beside the log, which is not copied.
    """
    chat = chat or FingerprintChat()
    log = chat_log(spark, base)
    root = job_dir(spark, "conversation_reply", table_path(base, "chat_messages"), policy, str(seeded), backend_key(chat))
    seeds = seeded_memory(spark, base, chat) if seeded else None
    return save_replies(reply_to_pending(log, chat, policy, seeds), root)


CONVERSATION_REPLY_SQL = "WITH " + LOG_SQL + r""",
h AS (SELECT conv_id, string_agg(line, chr(10) ORDER BY is_sys DESC, turn) AS history FROM np GROUP BY conv_id),
x AS (SELECT last.conv_id, last.last_turn, coalesce(h.history, '') AS history, p.text AS input
      FROM last LEFT JOIN h USING (conv_id) JOIN m p ON p.conv_id = last.conv_id AND p.turn = last.last_turn
      WHERE last.last_role = 'user')
SELECT conv_id, last_turn + 1 AS turn, history, md5(""" + render_sql(
    CONVERSATION_TEMPLATE, history="history", input="input") + r""") AS reply, CAST(NULL AS VARCHAR) AS error FROM x
"""


def conversation_reply_window_table(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Every pending turn answered under each of the four memory policies, to compare prompts and replies."""
    chat = chat or FingerprintChat()
    log = chat_log(spark, base)
    pending = mem.split_pending(log)[0].filter(F.col("pending_turn").isNotNull())
    none = F.lit("")
    kept = {
        "buffer": mem.buffer_final(log).withColumnRenamed("history", "kept_history").withColumn("summary", none),
        "window": mem.window_final(log, [2]).withColumnRenamed("history", "kept_history").withColumn("summary", none),
        "tokens": mem.tokens_final(log, 50).withColumnRenamed("history", "kept_history").withColumn("summary", none),
        "summary": summary_progressive(log, chat, 25),
    }
    rows = reduce(DataFrame.unionByName, [
        m.withColumn("unsummarised", F.col("unsummarised") if "unsummarised" in m.columns else none)
        .select("conv_id", F.lit(policy).alias("policy"), "kept_history", "summary", "unsummarised") for policy, m in kept.items()])
    rows = rows.join(pending, "conv_id").withColumn("history", summary_history())
    rows = rows.withColumn("prompt", CONVERSATION_TEMPLATE.render(history="history", input="pending_raw"))
    out = generate(materialize(rows), "prompt", "reply", chat, temperature=0.1)
    return out.select("conv_id", "policy", (F.col("pending_turn") + 1).alias("turn"), "kept_history", "summary", "prompt",
                      F.when(F.col("prompt").isNotNull(), count_tokens("prompt")).alias("prompt_tokens"), "reply", "error")


def pending_messages(log: DataFrame, max_tokens: int = 128) -> DataFrame:
    """The request for every pending turn: the conversation as messages with roles, and an output cap."""
    last = log.groupBy("conv_id").agg(F.max_by(F.struct("turn", "role", "text"), "turn").alias("last")).filter("last.role = 'user'")
    message = F.struct(F.col("role") != "system", "turn", F.struct("role", F.coalesce("text", F.lit("")).alias("content")).alias("message"))
    asked = log.join(last, "conv_id").groupBy("conv_id").agg(
        F.first("last").alias("last"), F.transform(F.array_sort(F.collect_list(message)), lambda m: m["message"]).alias("messages"))
    answerable = F.col("last.text").isNotNull()
    return asked.select("conv_id", (F.col("last.turn") + 1).alias("turn"), F.when(answerable, F.col("messages")).alias("messages"),
                        F.when(answerable, F.lit(max_tokens)).alias("max_tokens"))


def pending_turn_chat(spark: SparkSession, base: str, chat=None, adapter=pending_messages) -> DataFrame:
    """Answer every pending turn by sending its conversation to the model as a list of messages with roles.

    An ``adapter`` turns the log into ``conv_id, turn`` and the fields of a request, which the model gets as they are.
    There is no call where all of these are null.
    """
    chat = chat or MessageChat()
    requests = materialize(adapter(chat_log(spark, base)))
    fields = [c for c in requests.columns if c not in ("conv_id", "turn")]
    asked = reduce(or_, [F.col(f).isNotNull() for f in fields])
    return complete(requests.withColumn("request", F.when(asked, request_json(fields))), "request", "reply", chat).drop("request")


# ---------------------------------------------------------------- ordered folds

_FOLD_IN = ["conv_id", "turn", "role", "text", "_sys_first"]


def _fold_input(msgs: DataFrame) -> DataFrame:
    return msgs.withColumn("_sys_first", F.when(F.col("role") == "system", 0).otherwise(1))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("kept_history", T.StringType()),
    T.StructField("summary", T.StringType()), T.StructField("calls", T.LongType()),
    T.StructField("evicted", T.LongType()), T.StructField("error", T.StringType()),
    T.StructField("unsummarised", T.StringType()),
])


def summary_fold(msgs: DataFrame, chat, limit: int) -> DataFrame:
    """Progressive summary memory per conversation over ``conv_id, turn, role, text`` rows.

    After each exchange (a user message and the replies up to the next user
    message) the oldest messages beyond ``limit`` tokens are evicted and, if any
    were, the model folds them into the running summary with one call.
    """

    class St:
        def __init__(self, k):
            self.k = k
            self.buf = SummaryBuffer(limit)
            self.open = False

    def close_exchange(st: St) -> None:
        st.buf.summarise(st.buf.prune(), chat)

    def step(st: St, row: dict) -> list[dict]:
        role = row["role"]
        if role == "user" and st.open:
            close_exchange(st)
        if role != "system":
            st.open = True
        st.buf.add(role, row["text"])
        return []

    def finish(st: St) -> list[dict]:
        if st.open:
            close_exchange(st)
        b = st.buf
        return [{"conv_id": st.k, "kept_history": b.kept_history(), "summary": b.summary,
                 "calls": b.calls, "evicted": b.evicted, "error": b.error,
                 "unsummarised": "".join(ln + "\n" for ln in b.unsummarised)}]

    return fold_by_key(_fold_input(msgs), "conv_id", ["_sys_first", "turn"], _FOLD_IN, St, step, finish,
                       SUMMARY_SCHEMA)


def summary_progressive(log: DataFrame, chat, limit: int = 25) -> DataFrame:
    convs, msgs = mem.split_pending(log)
    folded = summary_fold(msgs.select("conv_id", "turn", "role", "text"), chat, limit)
    return (convs.select("conv_id").join(folded, "conv_id", "left")
                 .select("conv_id", F.coalesce("kept_history", F.lit("")).alias("kept_history"),
                         F.coalesce("summary", F.lit("")).alias("summary"),
                         F.coalesce("calls", F.lit(0)).cast("long").alias("calls"), "error",
                         F.coalesce("unsummarised", F.lit("")).alias("unsummarised"))
                 .withColumn("history", summary_history()))


def summary_history():
    """The summary, lines whose summary call failed, and the lines kept, as a prompt shows them."""
    summary = F.when(F.col("summary") != "", F.concat(F.lit("System: "), F.col("summary"), F.lit("\n"))).otherwise("")
    return F.concat(summary, "unsummarised", "kept_history")


def memory_summary_progressive(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Running model-written summary of evicted messages plus the newest 25 tokens verbatim."""
    chat = chat or FingerprintChat()
    out = summary_progressive(chat_log(spark, base), chat, 25)
    return out.select("conv_id", "kept_history", "summary", "calls", "history")


def memory_summary_oneshot(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """One summary call per conversation over all messages outside a 25-token budget."""
    chat = chat or FingerprintChat()
    split = mem.summary_split(chat_log(spark, base), 25)
    prompt = F.when(F.col("evicted") > 0, SUMMARY_TEMPLATE.render(summary=F.lit(""), new_lines="evicted_lines"))
    out = generate(split.withColumn("prompt", prompt), "prompt", "summary", chat, temperature=0.1)
    summary = F.coalesce(F.col("summary"), F.lit(""))
    hist = F.when(summary != "", F.concat(F.lit("System: "), summary, F.lit("\n"), F.col("kept_history"))) \
            .otherwise(F.col("kept_history"))
    return out.select("conv_id", "kept_history", F.when(F.col("evicted") > 0, 1).otherwise(0).cast("long").alias("calls"),
                      summary.alias("summary"), hist.alias("history"))


SPLIT_25_SQL = r"""
x AS (SELECT conv_id, turn, line, is_sys, suffix <= 25 AS keep FROM s
      UNION ALL SELECT conv_id, turn, line, is_sys, true FROM np WHERE is_sys),
sp AS (SELECT last.conv_id,
         coalesce(string_agg(x.line, chr(10) ORDER BY x.is_sys DESC, x.turn) FILTER (WHERE x.keep), '') AS kept_history,
         coalesce(string_agg(x.line, chr(10) ORDER BY x.turn) FILTER (WHERE NOT x.keep), '') AS evicted_lines,
         count(x.turn) FILTER (WHERE NOT x.keep) AS evicted
       FROM last LEFT JOIN x USING (conv_id) GROUP BY last.conv_id)
"""

MEMORY_SUMMARY_ONESHOT_SQL = "WITH " + LOG_SQL + "," + SUFFIX_SQL + "," + SPLIT_25_SQL + r""",
sm AS (SELECT *, CASE WHEN evicted > 0 THEN md5(""" + render_sql(
    SUMMARY_TEMPLATE, summary="''", new_lines="evicted_lines") + r""") ELSE '' END AS summary FROM sp)
SELECT conv_id, kept_history, CAST(CASE WHEN evicted > 0 THEN 1 ELSE 0 END AS BIGINT) AS calls, summary,
       CASE WHEN summary <> '' THEN 'System: ' || summary || chr(10) || kept_history ELSE kept_history END AS history
FROM sm
"""


def memory_seed_summary(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Seed summary memory from saved exchanges (25 tokens verbatim plus a running summary)."""
    return seeded_memory(spark, base, chat or FingerprintChat()).select(
        "conv_id", "kept_history", "evicted", "calls", "summary")


def seeded_memory(spark: SparkSession, base: str, chat) -> DataFrame:
    """``conv_id, history`` and its parts for every conversation with saved exchanges."""
    rows = exchange_rows(spark, base)
    return summary_fold(rows, chat, 25).withColumn("history", summary_history())


def exchange_rows(spark: SparkSession, base: str) -> DataFrame:
    """Valid saved exchanges as user and assistant rows, ``conv_id, turn, role, text``."""
    ok, _ = clean_exchanges(spark, base)
    ex = exchange_numbers(ok)
    return ex.select("conv_id", F.explode(F.array(
        F.struct((2 * F.col("_j")).cast("long").alias("turn"), F.lit("user").alias("role"), F.col("input").alias("text")),
        F.struct((2 * F.col("_j") + 1).cast("long").alias("turn"), F.lit("assistant").alias("role"),
                 F.col("output").alias("text")),
    )).alias("_r")).select("conv_id", "_r.turn", "_r.role", "_r.text")


REPLAY_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("reply", T.StringType()), T.StructField("error", T.StringType()),
])


class Replay:
    """One conversation on its way: its memory of new replies, and the failure that stopped it, if any."""

    def __init__(self, key, memory: ReplayMemory, error: str | None = None):
        self.key, self.memory, self.error = key, memory, error

    def take(self, row: dict, chat) -> list[dict]:
        """Remembers a system row, or answers a user row with one call (retried if it fails)."""
        if row["role"] == "system":
            self.memory.add_system(row["text"])
            return []
        if row["role"] != "user":
            return []
        out = {"conv_id": self.key, "turn": row["turn"], "reply": None, "error": None}
        if self.error is not None:
            return [out | {"error": f"not sent: an earlier turn failed ({self.error})"}]
        question = row["text"] or ""
        prompt = CONVERSATION_TEMPLATE.format(history=self.memory.history(), input=question)
        out["reply"], self.error = attempt(lambda p: str(chat.generate(p, temperature=0.1)), prompt)
        if self.error is None:
            self.memory.add(question, out["reply"])
        return [out | {"error": self.error}]


def replay_fold(msgs: DataFrame, chat, policy: str = "window", size: int | None = None) -> DataFrame:
    """Replays each conversation's user turns in order, remembering new replies by one of four policies."""
    ReplayMemory(policy)
    return fold_by_key(_fold_input(msgs), "conv_id", ["_sys_first", "turn"], _FOLD_IN,
                       lambda key: Replay(key, ReplayMemory(policy, size, chat)), lambda st, row: st.take(row, chat),
                       lambda st: [], REPLAY_SCHEMA)


def conversation_replay(spark: SparkSession, base: str, chat=None, policy: str = "window", size: int | None = None) -> DataFrame:
    """Replay every conversation's user turns through the model, each reply feeding the next prompt.

    ``policy`` is ``buffer``, ``window``, ``tokens`` or ``summary``; ``size`` its exchanges or tokens.
    """
    chat = chat or FingerprintChat()
    log = chat_log_once(spark, base).filter(F.col("role").isin("system", "user"))
    return replay_fold(log.select("conv_id", "turn", "role", "text"), chat, policy, size)


SEEDED_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()), T.StructField("kept_history", T.StringType()),
    T.StructField("summary", T.StringType()), T.StructField("reply", T.StringType()), T.StructField("error", T.StringType()),
])


def seeded_conversation_replay(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Answer every conversation's user turns in order, going on from memory seeded with its saved exchanges.

    Memory is a running summary and the newest 25 tokens, for seeds and new exchanges alike.
    """
    chat = chat or FingerprintChat()
    # System rows come first, then saved exchanges, then the turns to answer.
    seeds = exchange_rows(spark, base).withColumn("role", F.concat(F.lit("saved "), "role")).withColumn("_sys_first", F.lit(1))
    log = chat_log_once(spark, base).filter(F.col("role").isin("system", "user")).select("conv_id", "turn", "role", "text") \
        .withColumn("_sys_first", F.when(F.col("role") == "system", 0).otherwise(2))

    class Seeded(Replay):
        question = ""

        def step(self, row: dict) -> list[dict]:
            if row["role"] == "saved user":
                self.question = row["text"]
                return []
            if row["role"] == "saved assistant":
                self.memory.add(self.question, row["text"])
                return []
            shown = {"kept_history": self.memory.held.verbatim(), "summary": self.memory.held.summary}
            return [out | shown for out in self.take(row, chat)]

    return fold_by_key(log.unionByName(seeds), "conv_id", ["_sys_first", "turn"], _FOLD_IN,
                       lambda key: Seeded(key, ReplayMemory("summary", 25, chat)), lambda st, row: st.step(row), lambda st: [], SEEDED_SCHEMA)
