"""Translated conversations and answers that rest on reviews. All messages and reviews are made up for the tests."""

import datetime as dt
import glob
import random
import sys

import pytest
from pyspark import cloudpickle

from helpers import duck, same_rows, save_tables
from promptframe.operators.ordering import carry_forward
from promptframe.plans import support

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = dt.datetime(2025, 1, 1)


def test_values_are_carried_to_later_rows(spark):
    r = random.Random(5)
    rows = [(key, order, r.choice([None, None, None, f"v{order}"])) for key in (1, 2, 3) for order in r.sample(range(-40, 400), 120)]
    expected, last = {}, {}
    for key, order, value in sorted(rows, key=lambda row: row[:2]):
        expected[key, order] = last.get(key)
        last[key] = value or last.get(key)
    r.shuffle(rows)
    found = carry_forward(spark.createDataFrame(rows, "k int, o int, v string"), "k", "o", "v", "before", block=16).collect()
    assert {(x.k, x.o): x.before for x in found} == expected
    assert len(found) == len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_relay_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    ok, message = same_rows(support.conversation_relay(spark, base), duck(base), support.CONVERSATION_RELAY_SQL)
    assert ok, message


class Interpreter:
    """Knows a message's language by its first word and fails on "??" and, when translating, on "!!"."""

    def generate(self, prompt, max_tokens=None, temperature=None):
        if "??" in prompt or "!!" in prompt and "backticks" in prompt:
            raise ValueError("unreadable")
        if "backticks" in prompt:
            return prompt.split("backticks into ")[1].split(".")[0] + ": " + prompt.split("```")[1]
        return {"hola": "Spanish", "salut": "French"}[prompt.split("\n\n")[1].split()[0]]


def test_replies_go_into_the_customers_language(spark, scratch):
    said = [(1, 0, "assistant", "hello"), (1, 1, "user", "hola"), (1, 2, "system", "s"), (1, 3, "assistant", "yes"), (1, 4, "user", "??"),
            (1, 5, "assistant", "no"), (1, 6, "user", "salut !!"), (1, 7, "assistant", " \n"), (1, 8, "assistant", "ok"), (1, 9, "user", None),
            (2, 0, "assistant", "alone"), (1, 3, "assistant", "yes")]
    base = save_tables(spark, scratch, chat_messages=[(*row, DAY) for row in said])
    found = {(r.conv_id, r.turn): (r.language, r.translation, r.error) for r in support.conversation_relay(spark, base, Interpreter(), "Dutch").collect()}
    failed = "ValueError: unreadable"
    assert found == {
        (1, 0): (None, None, None), (1, 1): ("Spanish", "Dutch: hola", None), (1, 3): ("Spanish", "Spanish: yes", None), (1, 4): (None, None, failed),
        (1, 5): ("Spanish", "Spanish: no", None), (1, 6): ("French", None, failed), (1, 7): (None, None, None), (1, 8): ("French", "French: ok", None),
        (1, 9): (None, None, None), (2, 0): (None, None, None)}


class Helper:
    """Rewrites "and this?" from the first word said before; other replies repeat the passages they got."""

    def generate(self, prompt, max_tokens=None, temperature=None):
        if prompt.startswith("Rewrite"):
            if "broken" in prompt:
                raise ValueError("no question")
            return "about " + prompt.split("Human: ")[1].split()[0]
        assert max_tokens == 128
        return prompt.split("Passages:\n")[1].split("\n\nConversation:")[0]


class Words:
    """Counts a few words."""

    def embed(self, text):
        if "secret" in text:
            raise ValueError("no vector")
        return [float(text.count(w)) for w in ("lamp", "desk", "chair")]


def test_answers_from_reviews_follow_the_conversation(spark, scratch):
    reviews = [(i, "t", "b", text, DAY) for i, text in enumerate(["a lamp", "desk and lamp", "a chair", "desk", "lamp, lamp", None, "desk"])]
    said = [(1, 0, "user", "lamp please"), (1, 1, "assistant", "sure"), (1, 2, "user", "and this?"), (2, 0, "user", "chair"), (3, 0, "user", " "),
            (4, 0, "user", "secret"), (5, 0, "user", "broken"), (5, 1, "assistant", "oh"), (5, 2, "user", "so?"), (6, 0, "user", "x"), (6, 1, "assistant", "y"),
            (7, 0, "user", "nothing known")]
    base = save_tables(spark, scratch, reviews=reviews, chat_messages=[(*row, DAY) for row in said])
    found = {r.conv_id: r for r in support.conversation_review_answers(spark, base, Words(), Helper(), k=2).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 7]
    assert found[1].turn == 3 and found[1].history == "Human: lamp please\nAI: sure" and found[1].question == "about lamp"
    assert [tuple(s) for s in found[1].sources] == [(0, 0), (4, 0)] and found[1].reply == "a lamp\n\nlamp, lamp"
    assert found[2].question == "chair" and [s.review_id for s in found[2].sources] == [2, 0] and found[2].error is None
    assert found[3][3:] == (None, None, None, None)
    assert found[4].question == "secret" and found[4][4:] == (None, None, "ValueError: no vector")
    assert found[5][3:] == (None, None, None, "ValueError: no question")
    assert found[7].sources == [] and found[7].reply == "" and found[7].error is None
    root = spark.conf.get("spark.checkpoint.dir")
    saved = [spark.read.parquet(f) for f in glob.glob(f"{root}/promptframe/review_answers/*/log_rows")]
    assert any({(r.conv_id, r.turn, r.role, r.text) for r in rows.collect()} == {(c, found[c].turn, "assistant", found[c].reply) for c in (1, 2, 7)} for rows in saved)
