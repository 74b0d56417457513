import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptframe.llm import fill_middle

TEXTS = ["", None, "a", "one two", "  lead and trail \n", "日本語 с текстом é́ 🙂 " * 9, "has <P> inside", "<M>", "ends with <", "<S", "a\nb\r\n" * 30_000]


def _plain(key, text, seed=1, share=90, suffix_first=20):
    """The expected row, cut by Python's own indexes."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= share:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, s, m = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
    return (n, "spm", a, b - a, s + p + m) if h[3] % 100 < suffix_first else (n, "psm", a, b - a, p + s + m)


def test_texts_equal_those_cut_by_index(spark):
    rows = [(i, t, "x") for i in range(20) for t in TEXTS] + [(None, "no key", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, form string")
    done = fill_middle.with_middle_last(docs)
    assert done.columns == ["doc_id", "text", "form", "fim"]
    found = done.withColumn("again", fill_middle.original_text(done["fim.text"], done["fim.form"])).collect()
    assert sorted(map(repr, ((r.doc_id, r.text, tuple(r.fim)) for r in found))) == sorted(map(repr, ((k, t, _plain(k, t)) for k, t, _ in rows)))
    assert all(r.again == (r.text or "") for r in found)
    assert {r.fim.form for r in found} == {"plain", "psm", "spm"}


@settings(max_examples=300, deadline=None)
@given(st.text("aé日🙂 \n", max_size=70), st.integers(1, 9), st.data())
def test_cuts_fall_where_plain_counting_puts_them(text, block, data):
    raw = text.encode()
    blocks = fill_middle.Blocks(raw, block=block)
    k = data.draw(st.integers(0, blocks.n))
    assert (blocks.n, *blocks.cut(k)) == (len(text), len(text[:k].encode()), k)
    words = fill_middle.Blocks(raw, "word", block)
    starts = [m.start() for m in re.finditer(r"[^ \n]+", text)]
    k = data.draw(st.integers(0, len(starts)))
    at = 0 if k == 0 else [*starts, len(text)][k]
    assert (words.n, *words.cut(k)) == (len(starts), len(text[:at].encode()), at)


def test_word_cuts_other_marks_and_odd_tables(spark):
    docs = spark.createDataFrame([(i, f"one two  three {i}") for i in range(60)], "doc_id int, text string")
    marks = ("[pre]", "[suf]", "[mid]")
    done = fill_middle.with_middle_last(docs, unit="word", marks=marks, into="text2", share=100)
    rows = done.withColumn("again", fill_middle.original_text(done["text2.text"], done["text2.form"], marks)).collect()
    assert all(r.again == r.text and r.text2.n == 4 for r in rows)
    assert all(part == "" or part[0] != " " for r in rows for part in re.split(r"\[...\]", r.text2.text))
    assert fill_middle.with_middle_last(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_middle.with_middle_last(docs, unit="line")
