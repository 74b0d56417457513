import re

from hypothesis import given, settings
from hypothesis import strategies as st

from promptframe.functions.chunking import split_column, split_text


def test_fixture_cases():
    assert split_text("aa bb cc", 8) == ["aa bb cc"]
    assert split_text("aa bb cc", 5) == ["aa bb", "cc"]
    assert split_text("aa bb cc", 6, 3) == ["aa bb", "bb cc"]
    assert split_text("aa\n\nbb cc", 7) == ["aa", "bb cc"]
    assert split_text("abcdefg", 3) == ["abc", "def", "g"]
    for empty in (None, "", "  \n\t\r "):
        assert split_text(empty, 10) == []


def test_braces_and_unicode_are_copied():
    text = "{large} and {{medium}} 🙂 ñandú 乐喁"
    assert "".join(split_text(text, 5)).replace(" ", "") == text.replace(" ", "")


def test_rejects_bad_sizes():
    import pytest

    with pytest.raises(ValueError):
        split_text("x", 10, 10)


_ws = re.compile(r"\s+")
texts = st.text(alphabet=st.sampled_from(list("ab c\n\n\té乐🙂{}")), max_size=400)


@settings(max_examples=300, deadline=None)
@given(texts, st.integers(min_value=1, max_value=40))
def test_chunks_bounded_and_lossless(text, size):
    chunks = split_text(text, size, 0)
    assert all(1 <= len(c) <= size for c in chunks)
    assert all(c == c.strip(" \t\n\r\x0b\x0c") for c in chunks)
    assert _ws.sub("", "".join(chunks)) == _ws.sub("", text)


@settings(max_examples=200, deadline=None)
@given(texts, st.integers(min_value=2, max_value=40), st.data())
def test_overlap_chunks_bounded(text, size, data):
    overlap = data.draw(st.integers(min_value=0, max_value=size - 1))
    chunks = split_text(text, size, overlap)
    assert all(1 <= len(c) <= size for c in chunks)


def test_spark_column_matches_python(spark):
    rows = [(1, "aa bb cc"), (2, "abcdefg"), (3, None), (4, "x\n\ny z " * 50)]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r["id"]: list(r["c"]) for r in df.select("id", split_column("t", 7, 2).alias("c")).collect()}
    for i, t in rows:
        assert got[i] == split_text(t, 7, 2)


def test_load_documents_keeps_other_columns_as_metadata(spark):
    from promptframe.operators.documents import chunk_documents, load_documents

    # Made-up review rows for the test.
    df = spark.createDataFrame([(1, "Lamp", "Acme", "bright\n\nlight"), (2, "Mug", None, None)],
                               "review_id long, title string, brand string, review string")
    docs = load_documents(df, "review", "review_id")
    assert docs.columns == ["doc_id", "page_content", "metadata"]
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert rows[1]["metadata"].asDict() == {"title": "Lamp", "brand": "Acme"}
    chunks = chunk_documents(docs, ["doc_id", "metadata"], chunk_size=8)
    assert [(r["doc_id"], r["chunk_no"], r["page_content"], r["metadata"]["title"]) for r in chunks.collect()] == \
        [(1, 0, "bright", "Lamp"), (1, 1, "light", "Lamp")]
