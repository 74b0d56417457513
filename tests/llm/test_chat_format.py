"""The conversations here are made up for the tests."""

import itertools
import random

import pytest

from promptframe.llm import chat_format
from promptframe.llm.chat_format import GUESS, INSERT, MERGE, RELABEL, format_chats, repair

LEGAL_START, LEGAL_NEXT = {"system", "user"}, {"system": "user", "user": "assistant", "assistant": "user"}


def _cheapest(roles):
    """The least cost over every way to give roles, merge and fill gaps, by trying them all."""
    best = float("inf")
    for given in itertools.product(["system", "user", "assistant"], repeat=len(roles)):
        change = sum(0 if g == r else GUESS if r not in chat_format.ROLES else RELABEL for g, r in zip(given, roles))
        for merged in itertools.product([False, True], repeat=len(roles) - 1):
            turns, cost, legal = [given[0]], change, True
            for role, merge in zip(given[1:], merged):
                legal &= not merge or role == turns[-1]
                cost += MERGE * merge
                if not merge:
                    turns.append(role)
            gaps = 0
            for before, after in zip([None, *turns], [*turns, None]):
                found = next((n for n in range(4) if any(
                    _legal(before, after, fill) for fill in itertools.product(["system", "user", "assistant"], repeat=n))), None)
                legal &= found is not None
                gaps += found or 0
            if legal:
                best = min(best, cost + INSERT * gaps)
    return best


def _legal(before, after, fill):
    turns = [before, *fill, after]
    for a, b in zip(turns, turns[1:]):
        if b is None:
            if a != "assistant":
                return False
        elif a is None:
            if b not in LEGAL_START:
                return False
        elif LEGAL_NEXT[a] != b:
            return False
    return True


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_repair_is_cheapest(n):
    for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
        path = repair(list(roles))
        state = chat_format._after(path[-1][3])
        assert sum(s[0] for s in path) + INSERT * len(chat_format._ending(state)) == _cheapest(roles), roles


def test_rendering(spark):
    rows = [(1, 0, "user", "Hi <|end|>"), (1, 1, "user", "there"), (1, 2, "assistant", None), (2, 5, "assistant", "Yes"), (None, None, None, "?")]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    assert found[1].rendered == "<|user|>\nHi < |end|>\nthere<|end|>\n<|assistant|>\n<|end|>\n"
    assert found[2].rendered == "<|user|>\n<|end|>\n<|assistant|>\nYes<|end|>\n"
    assert (found[1].merged, found[2].inserted, found[None].messages) == (1, 1, 1)


def test_long_conversation_in_blocks_equals_one_piece(spark, monkeypatch):
    r = random.Random(5)
    rows = [(c, t, r.choice(["user", "assistant", "assistant", "system", "tool"]), f"m{t}") for c in range(3) for t in range(90)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(5)
    whole = {x.conv_id: x for x in format_chats(messages).collect()}
    monkeypatch.setattr(chat_format, "BLOCK", 7)
    parts = sorted(format_chats(messages).collect(), key=lambda x: (x.conv_id, x.part))
    assert len(parts) == 3 * 13
    for c, own in itertools.groupby(parts, key=lambda x: x.conv_id):
        own = list(own)
        assert sum(x.cost for x in own) == whole[c].cost
        text = "".join(x.rendered for x in own)
        assert text.count("<|end|>") == text.count("<|user|>") + text.count("<|assistant|>") + text.count("<|system|>")
        assert [w for w in text.split() if w[0] == "m"] == [w for w in whole[c].rendered.split() if w[0] == "m"]


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
