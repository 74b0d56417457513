"""Ordered folds over many conversations, one pass per partition.

Some memory work is order-dependent: a reply feeds the next prompt, a summary
feeds the next summary. Such work cannot be a window function, so each
conversation is folded in turn order by a small Python step function. The
input is hash-partitioned by key and sorted within partitions, then
``mapInPandas`` streams the sorted rows: state is held for one key at a time and
emitted when the key changes, so a long conversation is never collected into
memory as a whole and conversations are processed in parallel across tasks.

The time a fold takes is that of its model calls, so keys are packed into tasks by
their number of rows. Keys with a notable share of a task's rows, of which there
can only be a few per task, are placed one by one, longest first, each with the
task that has least so far. All others are dealt by hash to the room that is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.operators.inference import call_tasks
from promptframe.session import ship_package

# A key is placed on its own from this part of a task's even share on.
NOTABLE = 1 / 8
# Hash values per task by which the other keys are dealt.
SLOTS_PER_TASK = 32
# Rows held as Python objects at a time, since each may have a long text.
ROWS_AT_ONCE = 512


def pack_keys(loads: list[tuple[int, int]], total: int, tasks: int) -> tuple[dict[int, int], list[int]]:
    """Places the keys of ``(key, rows)`` longest first; returns their tasks, and the task of every hash slot.

    ``total`` counts the rows of all keys; those not in ``loads`` share the slots, which follow the room left.
    """
    least = [(0, task) for task in range(tasks)]
    placed = {}
    for rows, key in sorted(((rows, key) for key, rows in loads), reverse=True):
        held, task = heapq.heappop(least)
        placed[key] = task
        heapq.heappush(least, (held + rows, task))
    room = [max(0.0, total / tasks - held) for held, _ in sorted(least, key=lambda x: x[1])]
    if not any(room):
        room = [1.0] * tasks
    slots, filled, n = [], 0.0, tasks * SLOTS_PER_TASK
    for task, own in enumerate(room):
        filled += own
        slots += [task] * (round(n * filled / sum(room)) - len(slots))
    return placed, slots


def balanced(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """``df`` with all rows of a key in one partition and about equally many rows in each."""
    tasks = tasks or call_tasks(df.sparkSession)
    hashed = F.xxhash64(key)
    sizes = df.groupBy(hashed.alias("key")).count().persist()  # read twice; ``df`` may be slow to make
    total = sizes.agg(F.sum("count")).first()[0] or 0
    placed, slots = pack_keys([tuple(r) for r in sizes.filter(F.col("count") > NOTABLE * total / tasks).collect()], total, tasks)
    sizes.unpersist()
    # As Arrow tables they are constants of the plan, which takes no job to broadcast.
    table = lambda **columns: df.sparkSession.createDataFrame(pa.table(columns))
    by_key = table(_packed_key=pa.array(placed.keys(), pa.int64()), _packed_task=pa.array(placed.values(), pa.int32()))
    by_slot = table(_slot=pa.array(range(len(slots)), pa.int32()), _slot_task=pa.array(slots, pa.int32()))
    rows = df.withColumn("_own_key", hashed).join(F.broadcast(by_key), F.col("_own_key") == F.col("_packed_key"), "left") \
        .join(F.broadcast(by_slot), F.pmod("_own_key", F.lit(len(slots))) == F.col("_slot"))
    return rows.repartitionById(tasks, F.coalesce("_packed_task", "_slot_task")).select(df.columns)


def fold_by_key(df: DataFrame, key: str, order: list[str], columns: list[str],
                make_state: Callable[[object], object],
                step: Callable[[object, dict], list[dict]],
                finish: Callable[[object], list[dict]],
                schema: T.StructType, tasks: int | None = None) -> DataFrame:
    """Fold rows of each key in ``order``; ``step`` and ``finish`` return output rows."""
    ship_package()
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key = None
        state = None
        out: list[dict] = []
        for pdf in batches:
            for start in range(0, len(pdf), ROWS_AT_ONCE):
                for row in pdf.iloc[start:start + ROWS_AT_ONCE].to_dict("records"):
                    k = row[key]
                    if state is None or k != cur_key:
                        if state is not None:
                            out.extend(finish(state))
                        cur_key, state = k, make_state(k)
                    out.extend(step(state, row))
                if len(out) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(out, columns=names)
                    out = []
        if state is not None:
            out.extend(finish(state))
        if out:
            yield pd.DataFrame(out, columns=names)

    return balanced(df.select(*columns), key, tasks).sortWithinPartitions(key, *order).mapInPandas(run, schema)
