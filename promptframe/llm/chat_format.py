"""Chat formatting: repairing the order of roles at the least cost, then rendering.

A legal conversation is an optional system turn followed by user and assistant
turns in alternation, ending with the assistant. Each message is kept, merged
into the turn before it, given another role, or preceded by an empty turn; the end
may need an empty turn too. No message is dropped. Dynamic programming over the
automaton of legal turns finds the cheapest repair of the whole conversation.

A step of the automaton only depends on the message's role, and steps combine
like matrices whose entries add up along a path and are compared between paths.
So every block of a conversation is first reduced to one small matrix, the
matrices give the state at each block's ends, and each block is then repaired and
rendered on its own. A conversation of any length is spread over many tasks.

Messages are ordered by turn; those without one come last, and equal turns are
ordered by role and text. A null text is empty. An unknown or null role fits any turn
at a small cost. Control marks inside texts are broken up with a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import whole_text
from promptframe.session import materialize, ship_package

ROLES = ("system", "user", "assistant")
# States: before the first turn, then after a turn of each role. Next roles that are legal in each.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
LEGAL = {START: ("system", "user"), AFTER_SYSTEM: ("user",), AFTER_USER: ("assistant",), AFTER_ASSISTANT: ("user",)}
MERGE, INSERT, RELABEL, GUESS = 1, 2, 3, 1
BLOCK = 1024  # turns

State = int
Step = tuple[int, tuple[str, ...], bool, str]  # cost, inserted roles, merged, role given


def _after(role: str) -> State:
    return ROLES.index(role) + 1


@lru_cache(maxsize=None)
def _inserted(state: State) -> dict[State, tuple[str, ...]]:
    """The shortest run of empty turns from ``state`` to every state it can reach."""
    found, waiting = {state: ()}, [state]
    for at in waiting:
        for role in LEGAL[at]:
            if _after(role) not in found:
                found[_after(role)] = (*found[at], role)
                waiting.append(_after(role))
    return found


@lru_cache(maxsize=None)
def steps(role: str | None) -> dict[tuple[State, State], Step]:
    """The cheapest way for a message of ``role`` to lead from one state to another."""
    best: dict[tuple[State, State], Step] = {}
    for state in LEGAL:
        for at, empty in _inserted(state).items():
            ways = [(r, False) for r in LEGAL[at]] + ([(ROLES[at - 1], True)] if at != START and not empty else [])
            for given, merged in ways:
                change = 0 if given == role else GUESS if role not in ROLES else RELABEL
                way = (INSERT * len(empty) + MERGE * merged + change, empty, merged, given)
                if (state, _after(given)) not in best or way < best[state, _after(given)]:
                    best[state, _after(given)] = way
    return best


@lru_cache(maxsize=None)
def _matrix(role: str | None) -> np.ndarray:
    costs = np.full((4, 4), np.inf)
    for (a, b), step in steps(role).items():
        costs[a, b] = step[0]
    return costs


def _ending(state: State) -> tuple[str, ...]:
    """Empty turns that bring a conversation to its legal end."""
    return _inserted(state)[AFTER_ASSISTANT]


def repair(roles: list[str | None], entry: State = START, leave: State | None = None) -> list[Step]:
    """The cheapest steps for messages of ``roles`` from one state to another, or to the legal end if none is given."""
    costs, choices = {entry: 0}, []
    for role in roles:
        reached: dict[State, tuple[int, State]] = {}
        for (a, b), step in steps(role).items():
            if a in costs and (b not in reached or (costs[a] + step[0], a) < reached[b]):
                reached[b] = (costs[a] + step[0], a)
        costs = {b: cost for b, (cost, _) in reached.items()}
        choices.append({b: a for b, (_, a) in reached.items()})
    at = leave if leave is not None else min(costs, key=lambda s: (costs[s] + INSERT * len(_ending(s)), s))
    path = []
    for role, came in zip(reversed(roles), reversed(choices)):
        path.append(steps(role)[came[at], at])
        at = came[at]
    return path[::-1]


def render(messages: list[tuple[str | None, str]], entry: State = START, leave: State | None = None, last: bool = True) -> dict:
    """The repaired text of a block and what was changed. Blocks rendered in order join to the whole conversation."""
    path = repair([role for role, _ in messages], entry, leave)
    text, open_, state = [], entry != START, entry

    def turn(role: str, content: str) -> None:
        nonlocal open_, state
        text.append(("<|end|>\n" if open_ else "") + f"<|{role}|>\n{content}")
        open_, state = True, _after(role)

    for (_, content), (_, empty, merged, role) in zip(messages, path):
        for r in empty:
            turn(r, "")
        content = content.replace("<|", "< |")
        if merged:
            text.append("\n" + content)
        else:
            turn(role, content)
    ending = _ending(state) if last else ()
    for r in ending:
        turn(r, "")
    if last:
        text.append("<|end|>\n")
    inserted = sum(len(s[1]) for s in path) + len(ending)
    return {
        "rendered": "".join(text), "messages": len(messages), "merged": sum(s[2] for s in path),
        "relabelled": sum(s[3] != role for s, (role, _) in zip(path, messages)), "inserted": inserted,
        "cost": sum(s[0] for s in path) + INSERT * len(ending),
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One matrix of path costs per block, from its messages in order."""
    schema = pa.schema([("conversation", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.float64()))])
    done = []
    for (conversation, block), rows in groupby(_rows(batches), lambda r: (r["conversation"], r["block"])):
        costs = None
        for row in rows:
            step = _matrix(row["role"])
            costs = step if costs is None else (costs[:, :, None] + step).min(axis=1)
        done.append({"conversation": conversation, "block": block, "costs": costs.ravel().tolist()})
        if len(done) == 10_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema)


def _block_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states at both ends of every block on the cheapest path through its conversation."""
    schema = pa.schema([("conversation", pa.int64()), ("block", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("part", pa.int32()), ("last", pa.bool_())])
    endings = np.array([INSERT * len(_ending(s)) for s in range(4)])
    done = []
    for conversation, rows in groupby(_rows(batches), lambda r: r["conversation"]):
        blocks, came = [], []
        costs = np.where(np.arange(4) == START, 0, np.inf)
        for row in rows:
            through = costs[:, None] + np.array(row["costs"]).reshape(4, 4)
            blocks.append(row["block"])
            came.append(through.argmin(axis=0))
            costs = through.min(axis=0)
        leave = int((costs + endings).argmin())
        for i in range(len(blocks) - 1, -1, -1):
            entry = int(came[i][leave])
            done.append({"conversation": conversation, "block": blocks[i], "entry": entry, "leave": leave,
                         "part": i + 1, "last": i == len(blocks) - 1})
            leave = entry
        if len(done) >= 10_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema)


RENDERED = "conversation bigint, part int, rendered string, messages bigint, merged bigint, relabelled bigint, inserted bigint, cost bigint"


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Renders every block; the first of its rows holds the states at its ends."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RENDERED.split(", "))])
    done, chars = [], 0
    for (conversation, _), rows in groupby(_rows(batches), lambda r: (r["conversation"], r["block"])):
        ends = next(rows)
        done.append({"conversation": conversation, "part": ends["part"], **render(
            [(r["role"], r["text"]) for r in rows], ends["entry"], ends["leave"], ends["last"])})
        chars += len(done[-1]["rendered"])
        if chars > 1_000_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done, chars = [], 0
    yield pa.RecordBatch.from_pylist(done, schema)


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired and rendered conversations: one row each, or one per 1,024 turns of a long one, in order of ``part``.

    Returns ``conversation`` by its own name, ``part, rendered, messages, merged, relabelled, inserted, cost``.
    """
    ship_package(messages.sparkSession)
    rows = messages.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), whole_text(F.col(text)).alias("text"),
    ).withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit((1 << 63) - 1)))
    place = ["conversation", "block"]
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text_hash")]
    roles = rows.select(*place, "turn", "role", F.xxhash64("text").alias("text_hash"))
    costs = roles.repartition(*place).sortWithinPartitions(*place, *order) \
        .mapInArrow(_block_costs, "conversation bigint, block bigint, costs array<double>")
    ends = costs.repartition("conversation").sortWithinPartitions(*place) \
        .mapInArrow(_block_states, "conversation bigint, block bigint, entry int, leave int, part int, last boolean")
    # A block's states travel as its first row: the texts are shuffled once and need no join.
    together = materialize(ends).unionByName(rows.withColumn("text_hash", F.xxhash64("text")), allowMissingColumns=True)
    return together.repartition(*place).sortWithinPartitions(*place, F.col("part").asc_nulls_last(), *order) \
        .mapInArrow(_rendered, RENDERED).withColumnRenamed("conversation", conversation)
