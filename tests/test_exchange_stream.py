"""Exchanges appended as they stream in, whatever the split into batches."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import duck, same_rows
from promptframe.streaming.exchanges import STREAM_EXCHANGE_APPEND_SQL, stream_exchange_append


def _deliver(table, folder, parts):
    for n, rows in enumerate(parts):
        pq.write_table(table.take(pa.array(rows, pa.int64())), f"{folder}/saved_exchanges-{n}.parquet")
        yield n


@pytest.mark.parametrize("order", ["saved", "shuffled"])
def test_any_split_appends_the_same_exchanges(spark, data_root, scratch, order):
    source = f"{data_root}/odd"
    exchanges = pq.read_table(f"{source}/saved_exchanges.parquet")
    pq.write_table(pq.read_table(f"{source}/chat_messages.parquet"), f"{scratch}/chat_messages.parquet")
    keys = exchanges.select(["saved_at", "exchange_id"]).to_pylist()
    rows = sorted(range(len(keys)), key=lambda i: (keys[i]["saved_at"], keys[i]["exchange_id"]))
    if order == "shuffled":
        random.Random(1).shuffle(rows)
    size = -(-len(rows) // 4)
    parts = [rows[i:i + size] for i in range(0, len(rows), size)] + [rows[:9]]  # the last delivers some again
    before = set()
    for _ in _deliver(exchanges, scratch, parts):
        found = {tuple(r) for r in stream_exchange_append(spark, scratch, max_files_per_trigger=1).collect()}
        assert before <= found  # turns never change
        before = found
    turns = [r[:2] for r in before]
    assert len(turns) == len(set(turns))
    con = duck(source)
    expected = con.execute(STREAM_EXCHANGE_APPEND_SQL).fetchall()
    if order == "saved":
        assert before == set(expected)
    assert sorted((r[0], r[2], str(r[3]), str(r[4])) for r in before) == sorted((r[0], r[2], str(r[3]), str(r[4])) for r in expected)
    by_exchange = {}
    for conv, turn, role, _, exchange in before:
        if exchange is not None:
            by_exchange.setdefault(exchange, {})[role] = turn
    assert all(t["assistant"] == t["user"] + 1 for t in by_exchange.values())


def test_one_batch_equals_the_batch_job(spark, data_root):
    base = f"{data_root}/sf0.01"
    ok, message = same_rows(stream_exchange_append(spark, base), duck(base), STREAM_EXCHANGE_APPEND_SQL)
    assert ok, message
