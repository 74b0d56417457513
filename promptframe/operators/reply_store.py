"""Replies kept under their request, so that no request is sent twice.

A request is a model, its settings and a whole prompt. Tasks write replies to the
store while they run, not when they end: after a stop, or when a task is lost
half-way, only requests without a stored reply are sent. Early replies are written at
once and later ones in groups, so that a task writes few files and can lose a small
share of its calls at most. Failures are not stored, and the next run tries them again.

The store is a folder of Parquet files on a file system that ``pyarrow`` can write
to (a shared mount, HDFS or an object store). Files appear under their final name
only when they are complete.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import backend_key
from promptframe.operators.inference import _at_once, _map_calls, call_tasks
from promptframe.session import materialize, ship_package

STORED = "request string, reply string"
# Part of a task's running time whose replies may still be unwritten.
UNWRITTEN_SHARE = 0.05


def request_key(prompt: Column, backend, apart: Sequence[str] = (), **settings) -> Column:
    """Equal for requests with the same model, settings, prompt and values of the columns ``apart``; null without a prompt."""
    asked_of = json.dumps([backend_key(backend), settings], sort_keys=True)
    return F.sha2(F.concat(F.lit(asked_of + "\n"), *[F.to_json(F.struct(c)) for c in apart], prompt), 256)


def stored_replies(spark: SparkSession, store: str) -> DataFrame:
    """``request, reply``, one row per request."""
    files, path = fs.FileSystem.from_uri(store)
    files.create_dir(path)
    return spark.read.schema(STORED).option("recursiveFileLookup", "true").parquet(store).dropDuplicates(["request"])


class TaskReplies:
    """The replies of one task of one run. A task that starts again finds what it has written before."""

    def __init__(self, folder: str, unwritten_share: float = UNWRITTEN_SHARE):
        self.files, self.path = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.path)
        self.share = unwritten_share
        self.begun = self.written = time.monotonic()
        self.waiting: list[tuple[str, str]] = []

    def known(self) -> set[str]:
        found = [f for f in self.files.get_file_info(fs.FileSelector(self.path)) if f.base_name.endswith(".parquet") and f.base_name[0] != "."]
        return {key for f in found for key in pq.read_table(f.path, filesystem=self.files, columns=["request"])["request"].to_pylist()}

    def add(self, replies: list[tuple[str, str]]) -> None:
        self.waiting += replies
        now = time.monotonic()
        if now - self.written >= self.share * (now - self.begun):
            self.write()

    def write(self) -> None:
        if self.waiting:
            name = f"{uuid.uuid4().hex}.parquet"
            columns = [pa.array(c, pa.string()) for c in zip(*self.waiting)]
            pq.write_table(pa.table(columns, names=["request", "reply"]), f"{self.path}/.{name}", filesystem=self.files)
            self.files.move(f"{self.path}/.{name}", f"{self.path}/{name}")
        self.waiting, self.written = [], time.monotonic()


def send(requests: Iterator[tuple[str, str]], replies: TaskReplies, call: Callable[[str], str], retries: int, at_once: int) -> Iterator[tuple[str, str]]:
    """Calls for every ``(key, prompt)`` without a reply of this task, a few at a time; yields ``(key, error)`` of failures."""
    known = replies.known()
    group: list[tuple[str, str]] = []

    def done() -> list[tuple[str, str]]:
        results = _map_calls(call, [prompt for _, prompt in group], retries, at_once)
        replies.add([(key, reply) for (key, _), (reply, error) in zip(group, results) if error is None])
        failed = [(key, error) for (key, _), (_, error) in zip(group, results) if error is not None]
        group.clear()
        return failed

    for key, prompt in requests:
        if key not in known:
            group.append((key, prompt))
            if len(group) == at_once:
                yield from done()
    if group:
        yield from done()
    replies.write()


def generate_once(df: DataFrame, prompt: str, output: str, backend, store: str, *, error: str = "error", max_tokens: int | None = None,
                  temperature: float | None = None, retries: int = 2, unwritten_share: float = UNWRITTEN_SHARE, apart: Sequence[str] = ()) -> DataFrame:
    """Adds ``output`` and ``error`` for a prompt column, from the store where it has the reply.

    Equal requests are sent once and share their reply, or their error, unless rows differ in
    the columns ``apart``. A null prompt makes no call.
    """
    spark = df.sparkSession
    ship_package(spark)
    keyed = materialize(df.withColumn("_request", request_key(F.col(prompt), backend, apart, max_tokens=max_tokens, temperature=temperature)))
    asked = keyed.filter("_request IS NOT NULL").select(F.col("_request").alias("request"), F.col(prompt).alias("prompt")).dropDuplicates(["request"])
    todo = asked.join(stored_replies(spark, store), "request", "left_anti")
    folder = f"{store}/{uuid.uuid4().hex}"

    def call(text: str) -> str:
        out = backend.generate(text, max_tokens=max_tokens, temperature=temperature)
        if out is None:
            raise RuntimeError("backend returned no text")
        return str(out)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        replies = TaskReplies(f"{folder}/{TaskContext.get().partitionId()}", unwritten_share)
        rows = (row for batch in batches for row in zip(batch["request"], batch["prompt"]))
        for key, message in send(rows, replies, call, retries, _at_once(backend)):
            yield pd.DataFrame({"request": [key], "failure": [message]})

    # Dealt by request, so that a task that starts again gets the same ones.
    failed = materialize(todo.repartition(call_tasks(spark), "request").mapInPandas(run, "request string, failure string"))
    answers = stored_replies(spark, store).select(F.col("request").alias("_request"), F.col("reply").alias(output))
    return keyed.join(answers, "_request", "left").join(failed.withColumnsRenamed({"request": "_request", "failure": error}), "_request", "left").drop("_request")
