"""Requests with a stored reply are not sent again, also after a stop half-way."""

import sys

import pytest
from pyspark import cloudpickle

from promptframe.backends import md5_hex
from promptframe.operators.reply_store import TaskReplies, generate_once, send, stored_replies

# Backends defined here travel to the workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Counted:
    """Fingerprint replies; writes down every prompt it gets, and stops the worker or fails on some."""

    calls_at_once = 1

    def __init__(self, log, fail="no such prompt", stop="no such prompt", cache_key="counted"):
        self.log, self.fail, self.stop, self.cache_key = log, fail, stop, cache_key

    def generate(self, prompt, max_tokens=None, temperature=None):
        if self.stop in prompt:
            raise SystemExit("stopped")  # not an error of the call: it ends the task
        with open(self.log, "a") as f:
            f.write(f"{prompt}\n")
        if self.fail in prompt:
            raise RuntimeError("refused")
        return md5_hex(prompt)

    def sent(self):
        with open(self.log) as f:
            return sorted(f.read().split("\n")[:-1])


def test_equal_requests_are_sent_once_and_stored(spark, scratch):
    prompts = ["a", "b", "a", None, "", "bad"] * 5
    df = spark.createDataFrame([(i, p, "x") for i, p in enumerate(prompts)], "id int, prompt string, request string")
    chat = Counted(f"{scratch}/log", fail="bad")
    ask = lambda backend, **kw: sorted(generate_once(df, "prompt", "reply", backend, f"{scratch}/store", retries=0, **kw).collect())
    rows = ask(chat)
    assert [r.prompt for r in rows] == prompts and rows[0].request == "x"
    for r in rows:
        good = r.prompt is not None and r.prompt != "bad"
        assert r.reply == (md5_hex(r.prompt) if good else None)
        assert r.error == ("RuntimeError: refused" if r.prompt == "bad" else None)
    assert chat.sent() == ["", "a", "b", "bad"]
    assert ask(chat) == rows and chat.sent() == ["", "a", "b", "bad", "bad"]  # only the failure is tried again
    ask(chat, temperature=0.5)
    ask(Counted(f"{scratch}/log", cache_key="other"))
    assert chat.sent().count("a") == 3


def test_a_stopped_run_goes_on_where_it_was(spark, scratch):
    df = spark.range(400).selectExpr("cast(id AS string) AS prompt")
    with pytest.raises(Exception, match="stopped|crashed|exited"):
        generate_once(df, "prompt", "reply", Counted(f"{scratch}/log", stop="77"), f"{scratch}/store", unwritten_share=0).collect()
    chat = Counted(f"{scratch}/log")
    stored = stored_replies(spark, f"{scratch}/store").count()
    assert stored == len(chat.sent()) > 0
    assert generate_once(df, "prompt", "reply", chat, f"{scratch}/store").filter("reply = md5(prompt)").count() == 400
    assert len(chat.sent()) == len(set(chat.sent())) == 400


def test_a_task_that_starts_again_skips_what_it_has_written(scratch):
    chat = Counted(f"{scratch}/log", stop="6", fail="3")
    requests = [(str(i), str(i)) for i in range(10)]
    with pytest.raises(SystemExit):
        list(send(iter(requests), TaskReplies(scratch + "/task", 0), chat.generate, 0, 1))
    chat.stop = "no such prompt"
    assert [key for key, _ in send(iter(requests), TaskReplies(scratch + "/task"), chat.generate, 0, 4)] == ["3"]
    assert chat.sent() == sorted([*map(str, range(10)), "3"])
