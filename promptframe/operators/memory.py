"""Conversation memory over a message log of many conversations.

The log has one row per ``(conv_id, turn)`` with ``role`` (system, user or
assistant) and ``text``; null text counts as empty and order is always ``turn``.
If a conversation's highest-turn message is a user row, it is *pending*: the
final-state memory omits it and a reply job answers it.

Memory renders as lines ``System: ``, ``Human: `` or ``AI: `` plus the text, in
turn order, joined by one newline, with system rows first; system rows count
against neither a window nor a token budget. Tokens are maximal runs of
characters other than space, tab, CR and LF.

Scale notes:

* Final-state policies never sort a whole conversation. A window of k exchanges
  starts at the k-th last user row, and a budget of L tokens is cut by at most
  L + 1 newest messages with tokens; both are row-limited windows that Spark
  limits map-side (``WindowGroupLimit``) before the shuffle.
* Rendering is a two-level ordered aggregation: lines are first joined per block
  of ``BLOCK`` turns, then blocks per conversation, so one very long conversation
  is spread over many tasks instead of being collected by one.
* Per-turn histories use window frames that advance incrementally over a
  conversation sorted by turn; their output is as large as the histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.functions.text import count_tokens

BLOCK = 256
PREFIXES = {"system": "System: ", "user": "Human: ", "assistant": "AI: "}


def line_of(role: Column, text: Column, prefixes: dict[str, str] = PREFIXES) -> Column:
    expr = None
    for r, p in prefixes.items():
        expr = (F.when(role == r, F.lit(p)) if expr is None else expr.when(role == r, F.lit(p)))
    return F.concat(expr.otherwise(F.lit("")), F.coalesce(text, F.lit("")))


def prepare(log: DataFrame, prefixes: dict[str, str] = PREFIXES) -> DataFrame:
    """Adds ``line``, ``tokens`` and ``is_sys`` to a log."""
    return (log.withColumn("line", line_of(F.col("role"), F.col("text"), prefixes))
               .withColumn("tokens", count_tokens("text"))
               .withColumn("is_sys", F.col("role") == "system"))


def last_message(log: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id, last_turn, last_role, last_text, last_sent_at, n_messages``."""
    return (log.groupBy("conv_id")
               .agg(F.max(F.struct("turn", "role", "text", "sent_at")).alias("_l"), F.count(F.lit(1)).alias("n_messages"))
               .select("conv_id", F.col("_l.turn").alias("last_turn"), F.col("_l.role").alias("last_role"),
                       F.col("_l.text").alias("last_text"), F.col("_l.sent_at").alias("last_sent_at"),
                       "n_messages"))


def split_pending(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations with their pending text, prepared non-pending messages).

    The first frame has one row per conversation: ``conv_id, pending_turn,
    pending_input`` (null when nothing is pending).
    """
    last = last_message(log)
    convs = last.select(
        "conv_id",
        F.when(F.col("last_role") == "user", F.col("last_turn")).alias("pending_turn"),
        F.when(F.col("last_role") == "user", F.coalesce(F.col("last_text"), F.lit(""))).alias("pending_input"),
        F.when(F.col("last_role") == "user", F.col("last_text")).alias("pending_raw"),
        F.when(F.col("last_role") == "user", F.col("last_sent_at")).alias("pending_sent_at"),
        "n_messages",
    )
    msgs = (prepare(log).join(convs.select("conv_id", "pending_turn"), "conv_id")
                        .filter(F.col("pending_turn").isNull() | (F.col("turn") != F.col("pending_turn")))
                        .drop("pending_turn"))
    return convs, msgs


def render(msgs: DataFrame, keys: list[str], out: str = "history") -> DataFrame:
    """Joins ``line`` per ``keys`` in (system first, turn) order: ``keys..., out, lines``.

    Two levels: lines are joined per block of turns, then blocks per key.
    """
    grp = F.when(F.col("is_sys"), F.lit(0)).otherwise(F.lit(1))
    lvl1 = (msgs.withColumn("_g", grp).withColumn("_b", F.floor(F.col("turn") / BLOCK))
                .groupBy(*keys, "_g", "_b")
                .agg(F.array_sort(F.collect_list(F.struct("turn", "line"))).alias("_ls"))
                .select(*keys, "_g", "_b", F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("_t"),
                        F.size("_ls").alias("_n")))
    return (lvl1.groupBy(*keys)
                .agg(F.array_sort(F.collect_list(F.struct("_g", "_b", "_t"))).alias("_bs"), F.sum("_n").alias("lines"))
                .select(*keys, F.array_join(F.transform("_bs", lambda x: x["_t"]), "\n").alias(out),
                        F.col("lines").cast("long")))


def _with_history(convs: DataFrame, rendered: DataFrame, keys: list[str], out: str = "history") -> DataFrame:
    return (convs.join(rendered, keys, "left")
                 .withColumn(out, F.coalesce(F.col(out), F.lit("")))
                 .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)).cast("long")))


def buffer_final(log: DataFrame) -> DataFrame:
    """``conv_id, history, messages, pending_input``: every non-pending message."""
    convs, msgs = split_pending(log)
    out = _with_history(convs, render(msgs, ["conv_id"]), ["conv_id"])
    return out.select("conv_id", "history", F.col("lines").alias("messages"), "pending_input")


def window_starts(msgs: DataFrame, ks: list[int]) -> DataFrame:
    """Per conversation and k: the turn where the window of k exchanges starts (null: keep all)."""
    kmax = max(ks)
    w = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    top = (msgs.filter(F.col("role") == "user")
               .withColumn("_r", F.row_number().over(w))
               .filter(F.col("_r") <= kmax))
    per = top.groupBy("conv_id").agg(F.map_from_entries(F.collect_list(F.struct("_r", "turn"))).alias("_m"))
    return (per.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
               .select("conv_id", "k", F.element_at("_m", F.col("k").cast("int")).alias("start_turn")))


def window_kept(log: DataFrame, ks: list[int]) -> tuple[DataFrame, DataFrame]:
    """(conversations x k, kept non-system messages with ``k``) for windows of k exchanges.

    Exchange numbers count user rows, so the k highest present start at the
    k-th last user row; with fewer user rows everything is kept. k = 0 keeps none.
    """
    convs, msgs = split_pending(log)
    starts = window_starts(msgs, [k for k in ks if k > 0] or [1])
    base = convs.select("conv_id").withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    base = base.join(starts, ["conv_id", "k"], "left")
    body = msgs.filter(~F.col("is_sys")).join(base, "conv_id")
    kept = body.filter((F.col("k") > 0) & (F.col("start_turn").isNull() | (F.col("turn") >= F.col("start_turn"))))
    system = msgs.filter(F.col("is_sys")).join(base.select("conv_id", "k"), "conv_id")
    return base.select("conv_id", "k"), kept.drop("start_turn").unionByName(system)


def window_final(log: DataFrame, ks: list[int] = (1, 2)) -> DataFrame:
    """``conv_id, k, history, kept`` for each window size k."""
    base, kept = window_kept(log, list(ks))
    kept_n = kept.filter(~F.col("is_sys")).groupBy("conv_id", "k").agg(F.count(F.lit(1)).alias("kept"))
    out = _with_history(base, render(kept, ["conv_id", "k"]), ["conv_id", "k"])
    return (out.join(kept_n, ["conv_id", "k"], "left")
               .select("conv_id", F.col("k").cast("int"), "history",
                       F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept")))


def budget_cut(msgs: DataFrame, limit: int) -> DataFrame:
    """Per conversation, the newest turn evicted by a budget of ``limit`` tokens (null: none).

    Only the newest ``limit + 1`` messages with tokens can decide the cut, since
    each holds at least one token; they are picked with a row-limited window.
    """
    w = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    top = (msgs.filter(~F.col("is_sys") & (F.col("tokens") > 0))
               .withColumn("_r", F.row_number().over(w))
               .filter(F.col("_r") <= limit + 1)
               .withColumn("_suffix", F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return top.filter(F.col("_suffix") > limit).groupBy("conv_id").agg(F.max("turn").alias("cut_turn"))


def budget_split(log: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """(conversations with ``cut_turn``, non-pending messages with ``kept`` flag; system rows kept)."""
    convs, msgs = split_pending(log)
    cuts = budget_cut(msgs, limit)
    convs = convs.join(cuts, "conv_id", "left")
    flagged = (msgs.join(cuts, "conv_id", "left")
                   .withColumn("kept", F.col("is_sys") | F.col("cut_turn").isNull() | (F.col("turn") > F.col("cut_turn")))
                   .drop("cut_turn"))
    return convs, flagged


def tokens_final(log: DataFrame, limit: int = 50) -> DataFrame:
    """``conv_id, history, kept, kept_tokens`` under a token budget."""
    convs, flagged = budget_split(log, limit)
    kept = flagged.filter("kept")
    stats = (kept.filter(~F.col("is_sys")).groupBy("conv_id")
                 .agg(F.count(F.lit(1)).alias("kept"), F.sum("tokens").alias("kept_tokens")))
    out = _with_history(convs.select("conv_id"), render(kept, ["conv_id"]), ["conv_id"])
    return (out.join(stats, "conv_id", "left")
               .select("conv_id", "history", F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                       F.coalesce("kept_tokens", F.lit(0)).cast("long").alias("kept_tokens")))


def summary_split(log: DataFrame, limit: int = 25) -> DataFrame:
    """``conv_id, kept_history, evicted_lines, evicted``: what a summary memory keeps and hands off."""
    convs, flagged = budget_split(log, limit)
    kept = render(flagged.filter("kept"), ["conv_id"], "kept_history").drop("lines")
    ev = render(flagged.filter(~F.col("kept")), ["conv_id"], "evicted_lines").withColumnRenamed("lines", "evicted")
    return (convs.select("conv_id").join(kept, "conv_id", "left").join(ev, "conv_id", "left")
                 .select("conv_id", F.coalesce("kept_history", F.lit("")).alias("kept_history"),
                         F.coalesce("evicted_lines", F.lit("")).alias("evicted_lines"),
                         F.coalesce("evicted", F.lit(0)).cast("long").alias("evicted")))


def _system_block(msgs: DataFrame) -> DataFrame:
    return render(msgs.filter(F.col("is_sys")), ["conv_id"], "system_history").drop("lines")


def _join_lines(a: Column, b: Column) -> Column:
    return (F.when(a.isNull() | (a == ""), F.coalesce(b, F.lit("")))
             .when(b.isNull() | (b == ""), a)
             .otherwise(F.concat(a, F.lit("\n"), b)))


def _lines_of(arr: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(arr), lambda x: x["line"]), "\n")


def running_sum(df: DataFrame, key: str, order: str | list[str], value: Column, out: str, inclusive: bool = True,
                block: int = BLOCK, block_of: Column | None = None) -> DataFrame:
    """Per-key running sum of ``value`` in ``order``, computed in two levels.

    Rows are grouped into blocks of ``block`` consecutive order values: block
    totals are aggregated (map-side combined), offsets come from a window over
    the few block rows of each key, and the running sum inside a block is a
    window partitioned by (key, block). A key with very many rows therefore
    spreads over many tasks instead of one. ``order`` may list several columns;
    then ``block_of`` (non-decreasing in that order) names the blocks.
    """
    order = [order] if isinstance(order, str) else list(order)
    blk = block_of if block_of is not None else F.floor(F.col(order[0]) / block)
    d = df.withColumn("_v", value).withColumn("_blk", blk)
    sums = d.groupBy(key, "_blk").agg(F.sum("_v").alias("_bs"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offs = sums.select(key, "_blk", F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(key, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    return (d.join(offs, [key, "_blk"])
             .withColumn(out, (F.col("_off") + F.coalesce(F.sum("_v").over(within), F.lit(0))).cast("long"))
             .drop("_v", "_blk", "_off"))


def _user_numbers(msgs: DataFrame) -> DataFrame:
    """Adds ``_u``: the count of user rows at or before each message (its exchange number)."""
    return running_sum(msgs, "conv_id", "turn", F.when(F.col("role") == "user", 1).otherwise(0), "_u")


def _histories(users: DataFrame, placed: DataFrame, system: DataFrame | None) -> DataFrame:
    """Renders, per user row, the lines placed under its ``(conv_id, _u)`` key."""
    per = (placed.groupBy("conv_id", "_u")
                 .agg(F.collect_list(F.struct(F.when(F.col("is_sys"), 0).otherwise(1).alias("g"), "turn", "line"))
                      .alias("_prev")))
    out = users.join(per, ["conv_id", "_u"], "left").withColumn("_h", _lines_of(F.coalesce("_prev", F.array())))
    if system is not None:
        out = out.join(system, "conv_id", "left").withColumn("_h", _join_lines(F.col("system_history"), F.col("_h")))
    return out


def buffer_per_turn(log: DataFrame) -> DataFrame:
    """``conv_id, turn, input, history``: every user turn with all messages before it.

    The output is quadratic in conversation length by definition. A growing
    window frame builds each history from the previous one inside the sorted
    conversation, which is far cheaper than shuffling every line once per later
    turn; the price is that one conversation's rows pass through one task.
    """
    msgs = prepare(log)
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.collect_list(F.struct(F.when(F.col("is_sys"), 0).otherwise(1).alias("g"), "turn", "line")).over(w)
    return (msgs.withColumn("_prev", prev)
                .filter(F.col("role") == "user")
                .select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("input"),
                        _lines_of(F.col("_prev")).alias("history")))


def _non_system_with_system(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    msgs = prepare(log)
    return msgs.filter(~F.col("is_sys")), _system_block(msgs)


def window_per_turn(log: DataFrame, k: int = 2) -> DataFrame:
    """``conv_id, turn, input, history`` with the last k exchanges before each user turn.

    A non-system message of exchange x belongs to the windows of user turns
    x + 1 .. x + k only, so it is sent to those k keys and joined by exchange
    number: no window frame spans a conversation.
    """
    body, system = _non_system_with_system(log)
    body = _user_numbers(body)
    users = body.filter(F.col("role") == "user").select("conv_id", "turn", "_u", "text")
    placed = (body.withColumn("_d", F.explode(F.sequence(F.lit(1), F.lit(max(k, 1)))))
                  .filter(F.lit(k > 0))
                  .withColumn("_u", F.col("_u") + F.col("_d"))
                  .select("conv_id", "_u", "turn", "line", "is_sys"))
    out = _histories(users, placed, system)
    return out.select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("input"), F.col("_h").alias("history"))


def tokens_per_turn(log: DataFrame, limit: int = 50) -> DataFrame:
    """``conv_id, turn, input, history, kept_tokens`` under a token budget per user turn.

    With ``before`` = tokens of earlier non-system messages, message m is kept
    for a later user turn u iff ``before(u) - before(m) <= limit``. Bucketing
    ``before`` by width ``limit`` means m can only meet users in its own bucket or
    the next, so candidates come from an equi-join on ``(conv_id, bucket)``
    rather than from a window over the whole conversation.
    """
    body, system = _non_system_with_system(log)
    body = running_sum(body, "conv_id", "turn", F.col("tokens"), "_before", inclusive=False)
    width = max(limit, 1)
    users = (body.filter(F.col("role") == "user")
                 .select("conv_id", F.col("turn").alias("u_turn"), F.col("_before").alias("_p"), "text")
                 .withColumn("_pb", F.floor(F.col("_p") / width)))
    first = F.floor(F.col("_before") / width)
    msgs = (body.select("conv_id", "turn", "line", "tokens", "_before")
                .withColumn("_pb", F.explode(F.array(first, first + 1))))
    pairs = (msgs.join(users.select("conv_id", "_pb", "u_turn", "_p"), ["conv_id", "_pb"])
                 .filter((F.col("turn") < F.col("u_turn")) & (F.col("_p") - F.col("_before") <= limit)))
    per = (pairs.groupBy("conv_id", "u_turn")
                .agg(F.collect_list(F.struct(F.lit(1).alias("g"), "turn", "line")).alias("_prev"),
                     F.sum("tokens").alias("kept_tokens")))
    out = (users.join(per, ["conv_id", "u_turn"], "left")
                .join(system, "conv_id", "left"))
    history = _join_lines(F.col("system_history"), _lines_of(F.coalesce("_prev", F.array())))
    return out.select("conv_id", F.col("u_turn").alias("turn"), F.coalesce("text", F.lit("")).alias("input"),
                      history.alias("history"), F.coalesce("kept_tokens", F.lit(0)).cast("long").alias("kept_tokens"))
