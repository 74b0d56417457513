import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptframe.llm.quality import QualityRules, drop_poor, judge, measure

RULES = QualityRules()


def _repeated(words, n):
    grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    often = Counter(grams)
    return {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + n)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "bé", "c", "#", "\n", "\u00a0", "\x1c", "  ", "\n\n"]), max_size=80))
def test_measures_match_plain_counting(parts):
    text = " ".join(parts).replace(" \n ", "\n")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n_words, chars, symbols, dup_lines, repeated, _, shares = measure(text, RULES)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    assert (n_words, chars, symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
    assert dup_lines == len(lines) - len(set(lines))
    assert repeated == len(_repeated(words, 8))
    for (n, _), share in zip(RULES.repeat_chars, shares):
        assert share == pytest.approx(sum(len(words[i]) for i in _repeated(words, n)) / max(1, chars))


def test_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = {
        "clean": clean, "short": "one two", "null": None, "looped": "buy it now and then once again here " * 20,
        "signs": " ".join(f"w{i}###" for i in range(60)), "long": " ".join(map(str, range(300_000))),
        "lines": "\n".join(["first line of it all"] * 4 + [f"w{i}" for i in range(20)]),
    }
    docs = spark.createDataFrame(list(texts.items()), "quality string, text string")
    judged = {r.name: r.quality for r in judge(docs.withColumnRenamed("quality", "name")).collect()}
    assert {n for n, q in judged.items() if q.kept} == {"clean", "long"}
    assert {n for n, q in judged.items() if q.base_failed} >= {"short", "null", "looped"}
    assert sorted(r.quality for r in drop_poor(docs).collect()) == ["clean", "long"]
    assert drop_poor(docs.limit(0)).count() == 0
