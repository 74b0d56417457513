"""Jobs that answer conversations and judge reviews, worked out by hand on made-up rows."""

import datetime as dt
import json
import sys

from pyspark import cloudpickle

from promptframe.backends import md5_hex
from promptframe.functions.text import count_tokens_py
from promptframe.plans import extraction, memory

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES = {
    "chat_messages": "conv_id long, turn long, role string, text string, sent_at timestamp",
    "saved_exchanges": "exchange_id long, conv_id long, input string, output string, saved_at timestamp",
    "model_replies": "reply_id long, task string, review_id long, query_id long, model string, reply string, created_at timestamp, "
                     "latency_ms int, prompt_tokens int, completion_tokens int",
    "reviews": "review_id long, title string, brand string, review string, updated_at timestamp",
}
LOG = [(1, 0, "system", "s", None), (1, 1, "user", "one", None), (1, 2, "assistant", None, None), (1, 3, "user", "two", None),
       (1, 3, "user", "two", None), (2, 0, "user", None, None), (3, 0, "user", "x", None), (3, 1, "assistant", "y", None)]


def _time(day):
    return dt.datetime(2025, 1, day)


def _save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


class Judge:
    """Answers with the last word of the prompt."""

    def generate(self, prompt, max_tokens=None, temperature=None):
        return prompt.split()[-1]


class Roles:
    def complete(self, request):
        return json.dumps(request)


def test_pending_turns_reach_the_model_as_messages(spark, scratch):
    base = _save(spark, scratch, chat_messages=LOG)
    rows = {r.conv_id: r for r in memory.pending_turn_chat(spark, base, Roles()).collect()}
    sent = {"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": "one"}, {"role": "assistant", "content": ""},
                         {"role": "user", "content": "two"}], "max_tokens": 128}
    assert set(rows) == {1, 2} and json.loads(rows[1].reply) == sent and rows[1].turn == 4
    assert (rows[2].messages, rows[2].max_tokens, rows[2].reply, rows[2].error, rows[2].turn) == (None, None, None, None, 1)

    own = lambda log: memory.pending_messages(log, 5).selectExpr("conv_id", "turn", "messages[0].content AS prompt", "max_tokens")
    rows = {r.conv_id: r.reply for r in memory.pending_turn_chat(spark, base, Roles(), own).collect()}
    assert json.loads(rows[1]) == {"prompt": "s", "max_tokens": 5} and rows[2] is None


def test_all_policies_for_each_pending_turn(spark, scratch):
    base = _save(spark, scratch, chat_messages=LOG)
    rows = {(r.conv_id, r.policy): r for r in memory.conversation_reply_window_table(spark, base).collect()}
    assert set(rows) == {(c, p) for c in (1, 2) for p in ("buffer", "window", "tokens", "summary")}
    for (conv, _), r in rows.items():
        if conv == 1:
            assert r.kept_history == "System: s\nHuman: one\nAI: " and r.turn == 4 and r.summary == ""
            assert r.kept_history in r.prompt and r.prompt.endswith("Human: two\nAI:")
            assert r.prompt_tokens == count_tokens_py(r.prompt) and r.reply == md5_hex(r.prompt)
        else:
            assert (r.prompt, r.prompt_tokens, r.reply, r.error) == (None, None, None, None)


def test_seeded_conversations_go_on(spark, scratch):
    words = lambda c, n: " ".join([c] * n)
    saved = [(1, 1, words("a", 10), words("b", 10), _time(1)), (2, 1, words("c", 6), words("d", 6), _time(2)), (3, 1, None, "x", _time(3))]
    base = _save(spark, scratch, chat_messages=LOG, saved_exchanges=saved)
    rows = {(r.conv_id, r.turn): r for r in memory.seeded_conversation_replay(spark, base, Judge()).collect()}
    assert set(rows) == {(1, 1), (1, 3), (2, 0), (3, 0)}
    seeds = [f"AI: {words('b', 10)}", f"Human: {words('c', 6)}", f"AI: {words('d', 6)}"]
    assert rows[1, 1].kept_history.split("\n") == ["System: s", *seeds] and rows[1, 1].summary
    assert rows[1, 3].kept_history.split("\n") == ["System: s", *seeds, "Human: one", f"AI: {rows[1, 1].reply}"]
    assert (rows[3, 0].kept_history, rows[3, 0].summary) == ("", "")


def test_declared_fields_of_current_reviews(spark, scratch):
    base = _save(spark, scratch, reviews=[(1, "P", "b", "fine", _time(1)), (2, "P", "b", None, _time(1))])
    rows = {r.review_id: r for r in extraction.declared_field_extraction(spark, base).collect()}
    stated = json.loads(rows[1].reply)
    assert (rows[1].recommended, rows[1].days_used, rows[1].defects) == (stated["recommended"], stated["days_used"], stated["defects"])
    assert tuple(rows[2])[1:] == (None,) * 5


def test_one_review_by_position_or_chance(spark, scratch):
    from promptframe.plans import reviews

    base = _save(spark, scratch, reviews=[(i, f"t{i}", "b", f"r{i}", _time(1)) for i in range(20)] + [(7, "new", "b", "new", _time(2))])
    assert [tuple(r) for r in reviews.review_nth(spark, base).collect()] == [(7, "new", "new")]
    assert reviews.review_nth(spark, base, 20).count() == 0
    sample = lambda seed: sorted(map(tuple, reviews.review_sample(spark, base, 5, seed).collect()))
    assert sample(1) == sample(1) != sample(2) and len(sample(1)) == 5
    assert all(title == ("new" if i == 7 else f"t{i}") for i, title, _ in sample(1) + sample(2))


def test_documents_chunks_and_counts(spark, scratch):
    from promptframe.plans import reviews

    long = "word " * 1000
    base = _save(spark, scratch, reviews=[(1, "t", "b", long, _time(1)), (2, "t", "b", " ", _time(1)), (3, "t", "b", "old", _time(1)), (3, "t", "b", "new", _time(2))])
    assert [tuple(r) for r in reviews.review_chunk_counts(spark, base).collect()] == [(4, 2, 1, 3)]
    chunks = sorted(map(tuple, reviews.review_chunks(spark, base).collect()))
    assert [(i, n) for i, n, _ in chunks] == [(1, 0), (1, 1), (3, 0)] and chunks[2][2] == "new"
    assert " ".join(c for i, _, c in chunks if i == 1) == long.strip()
    small = sorted(map(tuple, reviews.review_chunks_small(spark, base).where("review_id = 1").collect()))
    assert all(len(c) <= 300 for _, _, c in small) and small[0][2][-49:] == small[1][2][:49]


class Facts:
    """Finds a fixed fact, but fails to answer in JSON for some reviews; notes every call."""

    cache_key = "facts"

    def __init__(self, path):
        self.path = path

    def generate(self, prompt, max_tokens=None, temperature=None):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write("call\n")
        return "no idea" if "riddle" in prompt else '{"gift": true, "delivery_days": 9, "price_value": []}'

    def calls(self):
        with open(self.path, encoding="utf-8") as f:
            return len(f.readlines())


def test_facts_are_asked_for_once(spark, scratch):
    said = lambda n: f'{{"gift": false, "delivery_days": {n}, "price_value": []}}'
    reply = lambda i, review, text, day: (i, "extract", review, None, "m", text, _time(day), 1, 1, 1)
    base = _save(spark, scratch, reviews=[(1, "t", "b", "kept", _time(3)), (2, "t", "b", "edited", _time(5)), (3, "t", "b", "riddle", _time(1)), (4, "t", "b", None, _time(1))],
                 model_replies=[reply(10, 1, said(1), 3), reply(11, 1, said(2), 3), reply(12, 1, "broken", 9), reply(13, 2, said(3), 4), reply(14, 4, said(4), 9)])
    model = Facts(f"{scratch}/calls")
    run = lambda: sorted((r.review_id, r.delivery_days, r.parse_error, r.reply_id) for r in extraction.review_fact_refresh(spark, base, model).collect())
    expected = [(1, 2, None, 11), (2, 9, None, None), (3, None, "invalid_json", None)]
    assert run() == expected and model.calls() == 2
    assert run() == expected and model.calls() == 3
