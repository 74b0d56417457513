"""Batch folders folded together while readers and writers go on."""

import random
from datetime import datetime, timedelta

from pyspark.sql import types as T

from promptframe.sources.batches import INDEX_CHANGES, BatchTable, fold_index, fold_latest, index_rows

SEEN = ["review_id", "chunk_no", "vec_id"]


def _changes(n, seed):
    r = random.Random(seed)
    time = lambda: datetime(2025, 1, 1) + timedelta(days=r.randrange(9))
    return [(r.randrange(6), None if r.random() < 0.2 else r.randrange(3), seed * 1000 + i, "m", [1.0], time()) for i in range(n)]


def _plain(changes):
    gone, last = {}, {}
    for review, chunk, vec, _, _, at in changes:
        if chunk is None:
            gone[review] = max(at, gone.get(review, at))
        else:
            last[review, chunk] = max((at, vec), last.get((review, chunk), (at, vec)))
    return {(*key, vec) for key, (at, vec) in last.items() if key[0] not in gone or at > gone[key[0]]}


def test_readers_always_see_what_plain_replay_gives(spark, scratch):
    table = BatchTable(spark, f"{scratch}/index", INDEX_CHANGES, fold_index)
    seen = lambda rows: {tuple(r) for r in index_rows(rows).select(*SEEN).collect()}
    assert seen(table.read()) == set()
    written, earlier = [], None
    for n in range(6):
        new = _changes(12, n)
        written += new
        table.write(spark.createDataFrame(new, INDEX_CHANGES), n)
        assert seen(table.read()) == _plain(written)
        if n in (2, 4):
            earlier, expected = table.read(), _plain(written)
            table.compact()
            assert seen(earlier) == seen(table.read()) == expected
            table.write(spark.createDataFrame(new, INDEX_CHANGES), n)  # a batch repeated after a restart
            assert seen(table.read()) == expected
    table.compact()
    count = table.read().count()
    table.compact()
    assert table.read().count() == count < len(written)
    assert "batch_id=0" in table.remove_replaced() and table.remove_replaced() == []
    assert seen(table.read()) == _plain(written)
    other = BatchTable(spark, f"{scratch}/index", INDEX_CHANGES, fold_index)
    assert other.remove_replaced() == []  # it made none of the folders
    assert seen(other.read()) == _plain(written)


def test_a_stop_half_way_changes_nothing(spark, scratch):
    schema = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("history", T.StringType())])
    table = BatchTable(spark, f"{scratch}/memory", schema, fold_latest("conv_id"))
    for n in range(3):
        table.write(spark.createDataFrame([(1, f"one {n}"), (n + 2, "other")], schema), n)
    latest = lambda: sorted((r.conv_id, r.history) for r in table.fold(table.read()).collect())
    expected = [(1, "one 2"), (2, "other"), (3, "other"), (4, "other")]
    assert latest() == expected
    spark.createDataFrame([(9, "unfinished", 0)], "conv_id bigint, history string, batch_id bigint").write.parquet(f"{scratch}/memory/folded-1")
    assert latest() == expected  # its manifest was never written
    table.compact()
    assert latest() == expected and table.read().count() == 4
    table.write(spark.createDataFrame([(1, "newest")], schema), 3)
    assert latest()[0] == (1, "newest")
