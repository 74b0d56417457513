"""Model calls as Arrow-batched pandas UDFs.

Each call site becomes one iterator pandas UDF returning ``struct<text, error>``
(or ``struct<embedding, error>``). The UDF is marked nondeterministic so that the
optimizer neither duplicates it nor pushes filters through it; filter the input
before calling a model. Null inputs are passed through without a call. Failed
calls are retried ``retries`` times and then reported in ``error`` on their row.
Every job that calls a model deals its rows to a few tasks per core first, and each
task makes several calls at once. Calls are at-least-once under task retries:
materialise replies before reusing them in several actions, or keep them with
``operators.reply_store``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.backends import CALLS_AT_ONCE
from promptframe.session import ship_package

REPLY_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])
VECTOR_TYPE = T.StructType([
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("error", T.StringType()),
])


TASKS_PER_CORE = 2
# Prompts held as Python strings at a time; a batch may have ten thousand long ones.
PROMPTS_AT_ONCE = 512


def call_tasks(spark: SparkSession) -> int:
    """How many tasks share the calls of a job: a few per core, however many rows there are."""
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def spread_calls(df: DataFrame) -> DataFrame:
    """Deals rows evenly to a few tasks per core before a model is called for each.

    Rows to call for are few bytes but slow: a small file is read as one partition, and
    after a shuffle Spark merges small partitions. It leaves a stated number of them alone.
    """
    return df.repartition(call_tasks(df.sparkSession))


def attempt(fn, arg, retries: int = 2):
    """``(result, None)``, or ``(None, message)`` after ``retries`` further failures."""
    last = None
    for _ in range(retries + 1):
        try:
            return fn(arg), None
        except Exception as exc:  # reported per row
            last = f"{type(exc).__name__}: {exc}"
    return None, last


def _at_once(backend) -> int:
    return getattr(backend, "calls_at_once", CALLS_AT_ONCE)


def _map_calls(fn, values: list, retries: int, concurrency: int) -> list:
    def one(v):
        if v is None:
            return None, None
        return attempt(fn, v, retries)

    if concurrency > 1 and len(values) > 1:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            return list(pool.map(one, values))
    return [one(v) for v in values]


def chat_column(prompt: Column | str, backend, *, max_tokens: int | None = None,
                temperature: float | None = None, retries: int = 2, concurrency: int | None = None) -> Column:
    """``struct<text, error>`` with one model call per non-null prompt."""
    ship_package()

    def call(p: str) -> str:
        out = backend.generate(p, max_tokens=max_tokens, temperature=temperature)
        if out is None:
            raise RuntimeError("backend returned no text")
        return str(out)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for prompts in batches:
            for start in range(0, len(prompts), PROMPTS_AT_ONCE):
                res = _map_calls(call, prompts.slice(start, PROMPTS_AT_ONCE).to_pylist(), retries, concurrency or _at_once(backend))
                yield pa.StructArray.from_arrays([pa.array([r[i] for r in res], pa.string()) for i in (0, 1)], ["text", "error"])

    udf = F.arrow_udf(run, REPLY_TYPE).asNondeterministic()
    return udf(F.col(prompt) if isinstance(prompt, str) else prompt)


def request_json(fields: list[str]) -> Column:
    """A request for ``complete`` from columns that hold its fields, null ones too."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def complete(df: DataFrame, request: str, output: str, backend, *, error: str = "error", retries: int = 2) -> DataFrame:
    """Add ``output`` and ``error`` for a column of requests in JSON; a request's own output cap holds."""
    ship_package()

    def call(body: str) -> str:
        fields = json.loads(body)
        whole = getattr(backend, "complete", None)
        out = whole(fields) if whole else backend.generate(body, max_tokens=fields.get("max_tokens"))
        if out is None:
            raise RuntimeError("backend returned no text")
        return str(out)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            res = _map_calls(call, [r if isinstance(r, str) else None for r in requests], retries, _at_once(backend))
            yield pd.DataFrame({"text": [r[0] for r in res], "error": [r[1] for r in res]})

    udf = F.pandas_udf(run, REPLY_TYPE).asNondeterministic()
    return spread_calls(df).withColumn("__reply", udf(F.col(request))).withColumns(
        {output: F.col("__reply.text"), error: F.col("__reply.error")}).drop("__reply")


def embed_column(text: Column | str, backend, *, retries: int = 2, concurrency: int | None = None) -> Column:
    """``struct<embedding array<float>, error>`` with one call per non-null text."""
    ship_package()

    def call(t: str) -> list[float]:
        vec = backend.embed(t)
        if vec is None:
            raise RuntimeError("backend returned no vector")
        return [float(x) for x in vec]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = [None if t is None or (isinstance(t, float) and pd.isna(t)) else t for t in texts]
            res = _map_calls(call, values, retries, concurrency or _at_once(backend))
            yield pd.DataFrame({"embedding": [r[0] for r in res], "error": [r[1] for r in res]})

    udf = F.pandas_udf(run, VECTOR_TYPE).asNondeterministic()
    return udf(F.col(text) if isinstance(text, str) else text)


def generate(df: DataFrame, prompt: Column | str, output: str, backend, *, error: str = "error",
             max_tokens: int | None = None, temperature: float | None = None,
             retries: int = 2, concurrency: int | None = None) -> DataFrame:
    """Add ``output`` (reply text) and ``error`` columns for a prompt column."""
    tmp = f"__{output}_reply"
    out = spread_calls(df).withColumn(tmp, chat_column(prompt, backend, max_tokens=max_tokens, temperature=temperature,
                                         retries=retries, concurrency=concurrency))
    return (out.withColumn(output, F.col(f"{tmp}.text"))
               .withColumn(error, F.col(f"{tmp}.error"))
               .drop(tmp))


def embed(df: DataFrame, text: Column | str, backend, *, output: str = "embedding", error: str = "error",
          retries: int = 2, concurrency: int | None = None) -> DataFrame:
    """Add ``output`` (vector) and ``error`` columns for a text column."""
    tmp = f"__{output}_vec"
    out = spread_calls(df).withColumn(tmp, embed_column(text, backend, retries=retries, concurrency=concurrency))
    return (out.withColumn(output, F.col(f"{tmp}.embedding"))
               .withColumn(error, F.col(f"{tmp}.error"))
               .drop(tmp))
