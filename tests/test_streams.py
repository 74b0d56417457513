"""Streams equal their batch results across micro-batches, late rows and a restart."""

import os
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from helpers import bag
from promptframe.operators import memory as mem
from promptframe.plans import extraction, memory
from promptframe.streaming import jobs


def write_parts(src_table_path, out_dir, name, parts, key):
    """Split one table into part files; rows are dealt by ``key`` so later parts hold late rows."""
    t = pq.read_table(src_table_path)
    rows = t.to_pylist()
    chunks = [[] for _ in range(parts)]
    for r in rows:
        chunks[key(r) % parts].append(r)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(out_dir, f"{name}-part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(c, schema=t.schema), p)
        paths.append(p)
    return paths


def hide(paths):
    """Move part files aside so a first run sees only some of the input."""
    for p in paths:
        os.rename(p, p + ".later")


def show(paths):
    for p in paths:
        os.rename(p + ".later", p)


def test_memory_streams_restart_and_equal_batch(spark, data_root, scratch):
    base = f"{data_root}/odd"
    parts = write_parts(f"{base}/chat_messages.parquet", scratch, "chat_messages", 4,
                        key=lambda r: (r["conv_id"] * 7 + r["turn"] * 3) % 11)
    hide(parts[2:])
    for fn in (jobs.stream_memory_buffer, jobs.stream_memory_window, jobs.stream_memory_tokens,
               jobs.stream_memory_summary, jobs.message_log_ingest):
        fn(spark, scratch, max_files_per_trigger=1)
    show(parts[2:])
    buf = jobs.stream_memory_buffer(spark, scratch, max_files_per_trigger=1)
    assert bag(buf.collect()) == bag(memory.memory_buffer_final(spark, base).collect())
    win = jobs.stream_memory_window(spark, scratch, max_files_per_trigger=1)
    want = memory.memory_window_final(spark, base).filter("k = 2").select("conv_id", "history", "kept")
    assert bag(win.collect()) == bag(want.collect())
    tok = jobs.stream_memory_tokens(spark, scratch, max_files_per_trigger=1)
    assert bag(tok.collect()) == bag(memory.memory_tokens_final(spark, base).collect())
    summ = jobs.stream_memory_summary(spark, scratch, max_files_per_trigger=1).select("conv_id", "kept_history",
                                                                                      "calls")
    batch = memory.memory_summary_progressive(spark, base).select("conv_id", "kept_history", "calls")
    assert bag(summ.collect()) == bag(batch.collect())
    log = jobs.message_log_ingest(spark, scratch, max_files_per_trigger=1)
    assert bag(log.collect()) == bag(memory.chat_log(spark, base).collect())


def test_fixture_microbatches(spark, scratch):
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("sent_at", pa.timestamp("us", tz="UTC"))])
    # A made-up conversation delivered as micro-batches of turns [0, 1], [3], [2, 2].
    msgs = {0: ("user", "a b"), 1: ("assistant", "c"), 2: ("user", "d e f"), 3: ("assistant", "g h")}
    batches = [[0, 1], [3], [2, 2]]
    paths = []
    for i, turns in enumerate(batches):
        p = os.path.join(scratch, f"chat_messages-part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist([{"conv_id": 1, "turn": t, "role": msgs[t][0], "text": msgs[t][1],
                                              "sent_at": None} for t in turns], schema=schema), p)
        paths.append(p)
    hide(paths[2:])
    jobs.stream_memory_tokens(spark, scratch, max_files_per_trigger=1)
    show(paths[2:])
    out = jobs.stream_memory_tokens(spark, scratch, max_files_per_trigger=1).collect()
    assert [(r["history"], r["kept"]) for r in out] == [("Human: a b\nAI: c\nHuman: d e f\nAI: g h", 4)]
    buf = jobs.stream_memory_buffer(spark, scratch, max_files_per_trigger=1).collect()
    assert buf[0]["history"] == "Human: a b\nAI: c\nHuman: d e f\nAI: g h"


def test_reply_parsing_stream(spark, data_root, scratch):
    base = f"{data_root}/odd"
    write_parts(f"{base}/model_replies.parquet", scratch, "model_replies", 3, key=lambda r: r["reply_id"])
    got = jobs.stream_reply_parsing(spark, scratch, max_files_per_trigger=1)
    assert bag(got.collect()) == bag(extraction.extraction_reply_parse(spark, base).collect())


def test_snapshot_upsert_across_batches(spark, data_root, scratch):
    from pyspark.sql import functions as F

    base = f"{data_root}/odd"
    parts = write_parts(f"{base}/chat_messages.parquet", scratch, "chat_messages", 3,
                        key=lambda r: (r["conv_id"] + r["turn"]) % 5)
    hide(parts[1:])
    jobs.memory_snapshot_upsert(spark, scratch, max_files_per_trigger=1)
    show(parts[1:])
    got = jobs.memory_snapshot_upsert(spark, scratch, max_files_per_trigger=1)
    log = memory.chat_log(spark, base)
    hist = mem.window_final(log, [2]).select("conv_id", "history")
    want = hist.join(log.groupBy("conv_id").agg(F.max("turn").alias("last_turn")), "conv_id")
    assert bag(got.collect()) == bag(want.collect())
    again = jobs.memory_snapshot_upsert(spark, scratch, max_files_per_trigger=1)
    assert bag(again.collect()) == bag(want.collect())


def test_review_index_stream_with_late_revisions(spark, data_root, scratch):
    from promptframe.plans import retrieval

    base = f"{data_root}/odd"
    write_parts(f"{base}/reviews.parquet", scratch, "reviews", 4,
                key=lambda r: (r["review_id"] // 7 + r["updated_at"].second) % 9)
    got = jobs.stream_review_index(spark, scratch, max_files_per_trigger=1)
    want = retrieval.review_index_build(spark, base)
    cols = ["review_id", "chunk_no", "page_content", "embedding"]
    assert bag(got.select(*cols).collect()) == bag(want.select(*cols).collect())


def test_question_answering_stream_in_batches(spark, data_root, scratch):
    import shutil

    from promptframe.plans import retrieval

    base = f"{data_root}/sf0.001"
    shutil.copy(f"{base}/reviews.parquet", f"{scratch}/reviews.parquet")
    write_parts(f"{base}/questions.parquet", scratch, "questions", 3, key=lambda r: r["query_id"])
    got = jobs.stream_question_answering(spark, scratch, max_files_per_trigger=1)
    want = retrieval.question_answering(spark, base)
    assert bag(got.collect()) == bag(want.collect())


CHAT = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("sent_at", pa.timestamp("us", tz="UTC"))])


def deliver(folder, number, rows):
    """Adds a part file of made-up messages."""
    os.makedirs(folder, exist_ok=True)
    rows = [{"conv_id": 1, "turn": t, "role": r, "text": x, "sent_at": None} for t, r, x in rows]
    pq.write_table(pa.Table.from_pylist(rows, schema=CHAT), f"{folder}/part-{number}.parquet")


def test_tables_stored_as_folders_are_streamed(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    os.makedirs(f"{scratch}/chat_messages.parquet")
    write_parts(f"{base}/chat_messages.parquet", f"{scratch}/chat_messages.parquet", "part", 3, key=lambda r: r["turn"])
    log = jobs.message_log_ingest(spark, scratch)
    assert log.count() > 0 and bag(log.collect()) == bag(memory.chat_log(spark, base).collect())


class NoisyChat:
    """Replies with the prompt's fingerprint and notes every call."""

    def __init__(self, path, cache_key="noisy"):
        self.path, self.cache_key = path, cache_key

    def generate(self, prompt, max_tokens=None, temperature=None):
        from promptframe.backends import md5_hex
        with open(self.path, "a", encoding="utf-8") as f:
            f.write("call\n")
        return md5_hex(self.cache_key + prompt)

    def calls(self):
        with open(self.path, "a+", encoding="utf-8") as f:
            f.seek(0)
            return len(f.readlines())


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_replies_in_any_order_of_arrival_equal_the_replay(spark, scratch):
    folder, chat = f"{scratch}/chat_messages.parquet", NoisyChat(f"{scratch}/calls")
    deliver(folder, 0, [(3, "user", "third"), (5, "user", "fifth")])
    deliver(folder, 1, [(1, "user", "first"), (0, "system", "be kind"), (2, "assistant", "ignored"), (3, "user", "third")])
    run = lambda c: {r.turn: r.reply for r in jobs.stream_conversation_replies(spark, scratch, c, max_files_per_trigger=1).collect()}
    replay = lambda c: {r.turn: r.reply for r in memory.conversation_replay(spark, scratch, c).collect()}
    assert run(chat) == replay(NoisyChat(f"{scratch}/other")) and chat.calls() == 3
    assert len(run(chat)) == 3 and chat.calls() == 3
    deliver(folder, 2, [(7, "user", "seventh")])
    assert run(chat) == replay(NoisyChat(f"{scratch}/other")) and chat.calls() == 4
    assert run(NoisyChat(f"{scratch}/other", "another model"))[1] != run(chat)[1]


def test_summary_calls_equal_the_batch_when_an_exchange_grows(spark, scratch):
    folder, chat = f"{scratch}/chat_messages.parquet", NoisyChat(f"{scratch}/calls")
    words = lambda n: " ".join(["w"] * n)
    run = lambda: [tuple(r) for r in jobs.stream_memory_summary(spark, scratch, chat).select("kept_history", "summary", "calls").collect()]
    batch = lambda: [tuple(r) for r in memory.memory_summary_progressive(spark, scratch, NoisyChat(f"{scratch}/other")).select("kept_history", "summary", "calls").collect()]
    deliver(folder, 0, [(0, "user", words(20)), (1, "assistant", words(10))])
    assert run() == batch()
    deliver(folder, 1, [(2, "assistant", words(9))])
    assert run() == batch()
    deliver(folder, 2, [(5, "user", words(20)), (6, "assistant", words(3)), (4, "assistant", "late")])
    assert run() == batch()
    calls = chat.calls()
    assert run() == batch() and chat.calls() == calls


def test_no_summary_call_is_repeated_in_later_runs(spark, scratch):
    folder, chat = f"{scratch}/chat_messages.parquet", NoisyChat(f"{scratch}/calls")
    words = lambda n: " ".join(["w"] * n)
    for exchange in range(4):
        deliver(folder, exchange, [(2 * exchange, "user", words(20)), (2 * exchange + 1, "assistant", words(10 + exchange))])
        found = jobs.stream_memory_summary(spark, scratch, chat).select("kept_history", "summary", "calls").first()
        assert found.calls == chat.calls() == exchange + 1
        assert found == memory.memory_summary_progressive(spark, scratch, NoisyChat(f"{scratch}/other")).select("kept_history", "summary", "calls").first()
