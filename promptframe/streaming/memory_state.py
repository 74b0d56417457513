"""Per-conversation memory as streaming state.

State per ``conv_id`` is a small JSON document holding the messages the policy
still needs, keyed by turn (so re-deliveries are dropped and late or early rows
fall into place). Full-buffer memory must keep every message; window and token
policies drop messages that can no longer affect the memory, so their state
stays bounded. Each update emits the conversation's current memory, rendered
with the same rules as the batch jobs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from promptframe.functions.text import count_tokens_py
from promptframe.operators.memory_state import line
from promptframe.session import ship_package

STATE_SCHEMA = T.StructType([T.StructField("blob", T.StringType())])


def _split(msgs: dict[int, tuple[str, str]]):
    """(system lines, non-pending non-system (turn, role, text) in order, pending text or None)."""
    turns = sorted(msgs)
    pending = None
    if turns and msgs[turns[-1]][0] == "user":
        pending = msgs[turns[-1]][1] or ""
        turns = turns[:-1]
    system = [line("system", msgs[t][1]) for t in sorted(msgs) if msgs[t][0] == "system"]
    body = [(t, msgs[t][0], msgs[t][1]) for t in turns if msgs[t][0] != "system"]
    return system, body, pending


def render_buffer(msgs) -> dict:
    system, body, pending = _split(msgs)
    lines = system + [line(r, x) for _, r, x in body]
    return {"history": "\n".join(lines), "messages": len(lines), "pending_input": pending}


def window_kept(body, k: int):
    users = [t for t, r, _ in body if r == "user"]
    if k <= 0:
        return []
    if len(users) < k:
        return body
    start = users[-k]
    return [m for m in body if m[0] >= start]


def render_window(msgs, k: int) -> dict:
    system, body, _ = _split(msgs)
    kept = window_kept(body, k)
    return {"history": "\n".join(system + [line(r, x) for _, r, x in kept]), "kept": len(kept)}


def tokens_kept(body, limit: int):
    kept, total = [], 0
    for m in reversed(body):
        n = count_tokens_py(m[2])
        if total + n > limit:
            break
        kept.append(m)
        total += n
    return list(reversed(kept)), total


def render_tokens(msgs, limit: int) -> dict:
    system, body, _ = _split(msgs)
    kept, total = tokens_kept(body, limit)
    return {"history": "\n".join(system + [line(r, x) for _, r, x in kept]), "kept": len(kept),
            "kept_tokens": total}


def trim_window(msgs, k: int):
    """(messages, floor): rows before the (k+1)-th last user row can never re-enter a k window."""
    users = sorted(t for t, (r, _) in msgs.items() if r == "user")
    if len(users) <= k + 1:
        return msgs, None
    start = users[-(k + 1)]
    return {t: m for t, m in msgs.items() if t >= start or m[0] == "system"}, start


def trim_tokens(msgs, limit: int):
    """(messages, floor): keep the newest message and the newest run before it that fits the budget.

    The first message that does not fit is the cut; it and anything older can
    never be kept again, because later messages only move the cut forward.
    """
    turns = sorted(t for t, (r, _) in msgs.items() if r != "system")
    if not turns:
        return msgs, None
    keep = {turns[-1]}
    total = 0
    cut = None
    for t in reversed(turns[:-1]):
        n = count_tokens_py(msgs[t][1])
        if total + n > limit:
            cut = t
            break
        keep.add(t)
        total += n
    if cut is None:
        return msgs, None
    return {t: m for t, m in msgs.items() if t in keep or m[0] == "system"}, cut + 1


def render_snapshot(msgs) -> dict:
    """Two-exchange window memory plus the highest turn seen."""
    out = render_window(msgs, 2)
    return {"history": out["history"], "last_turn": max(msgs) if msgs else None}


POLICIES = {
    "buffer": (render_buffer, lambda m: (m, None), T.StructType([
        T.StructField("conv_id", T.LongType()), T.StructField("history", T.StringType()),
        T.StructField("messages", T.LongType()), T.StructField("pending_input", T.StringType())])),
    "window": (lambda m: render_window(m, 2), lambda m: trim_window(m, 2), T.StructType([
        T.StructField("conv_id", T.LongType()), T.StructField("history", T.StringType()),
        T.StructField("kept", T.LongType())])),
    "snapshot": (render_snapshot, lambda m: trim_window(m, 2), T.StructType([
        T.StructField("conv_id", T.LongType()), T.StructField("history", T.StringType()),
        T.StructField("last_turn", T.LongType())])),
    "tokens": (lambda m: render_tokens(m, 50), lambda m: trim_tokens(m, 50), T.StructType([
        T.StructField("conv_id", T.LongType()), T.StructField("history", T.StringType()),
        T.StructField("kept", T.LongType()), T.StructField("kept_tokens", T.LongType())])),
}


def memory_updates(messages: DataFrame, policy: str) -> DataFrame:
    """Streaming memory per conversation: emits the current memory of every conversation touched."""
    ship_package()
    render, trim, schema = POLICIES[policy]
    names = [f.name for f in schema.fields]

    def update(key, pdfs: Iterator[pd.DataFrame], state):
        msgs: dict[int, tuple[str, str]] = {}
        floor = None
        if state.exists:
            doc = json.loads(state.get[0])
            floor = doc["floor"]
            msgs = {int(t): (r, x) for t, r, x in doc["msgs"]}
        for pdf in pdfs:
            for t, r, x in zip(pdf["turn"], pdf["role"], pdf["text"]):
                t = int(t)
                if t in msgs or (floor is not None and t < floor and r != "system"):
                    continue
                msgs[t] = (r, None if x is None or (isinstance(x, float) and pd.isna(x)) else x)
        msgs, new_floor = trim(msgs)
        if new_floor is not None:
            floor = new_floor if floor is None else max(floor, new_floor)
        state.update((json.dumps({"floor": floor,
                                  "msgs": [[t, r, x] for t, (r, x) in sorted(msgs.items())]}),))
        out = render(msgs)
        out["conv_id"] = int(key[0])
        yield pd.DataFrame([out], columns=names)

    return messages.groupBy("conv_id").applyInPandasWithState(
        update, schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
