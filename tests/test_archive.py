"""Quiet conversations leave the live set and come back, whatever the split into batches."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import duck, same_rows
from promptframe.streaming import archive


@pytest.mark.parametrize("order", ["arrival", "shuffled"])
def test_any_split_gives_the_whole_memory(spark, data_root, scratch, monkeypatch, order):
    monkeypatch.setattr(archive, "FOLD_EVERY", 2)
    base = f"{data_root}/sf0.01"
    messages = pq.read_table(f"{base}/chat_messages.parquet")
    rows = list(range(len(messages)))
    if order == "shuffled":
        random.Random(5).shuffle(rows)
    size = -(-len(rows) // 5)
    for n in range(5):
        part = rows[n * size:(n + 1) * size] + rows[:20]  # some are delivered again
        pq.write_table(messages.take(pa.array(part)), f"{scratch}/chat_messages-{n}.parquet")
        if n in (2, 4):
            found = archive.stream_conversation_archive(spark, scratch, max_files_per_trigger=1)
    ok, message = same_rows(found, duck(base), archive.STREAM_CONVERSATION_ARCHIVE_SQL)
    assert ok, message
    assert found.filter("archived").count() > found.filter("NOT archived").count() > 0


def test_live_set_is_small_and_a_repeated_batch_changes_nothing(spark, data_root, scratch):
    messages = spark.read.schema(archive.MESSAGE).parquet(f"{data_root}/sf0.01/chat_messages.parquet")
    conversations = archive.ConversationArchive(spark, f"{scratch}/table")
    see = lambda: sorted(map(repr, conversations.memory().collect()))
    first, second = messages.filter("conv_id % 2 = 0 OR turn % 3 > 0"), messages
    conversations.add(first, 0)
    before = see()
    conversations.add(first, 0)
    assert see() == before
    conversations.add(second, 1)
    after = see()
    conversations.add(second, 1)
    assert see() == after != before
    live = conversations.live(2).select("conv_id").distinct().count()
    assert live == conversations.memory().filter("NOT archived").count()
