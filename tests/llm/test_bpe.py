import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from promptframe.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)
OWN = bpe.ByteBpe(bpe._read(FILE))


def _same(text):
    ids = np.frombuffer(OWN.encoder.texts([text])[0], "<i4").tolist()
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids
    assert OWN.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("ab 'stT.\n1", max_size=60)))
def test_ids_equal_the_librarys(text):
    _same(text)


def test_odd_texts(monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_CHARS", 50)
    for text in ["", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "x" * 5000, "the  cat\n\n sat " * 99, "\u0085\x1c  x", "日本語" * 50]:
        _same(text)


def test_columns(spark):
    docs = spark.createDataFrame([(1, "One two"), (2, None), (3, "")], "doc_id int, text string")
    encoded = bpe.with_ids(docs, FILE)
    decoded = bpe.with_text(encoded, FILE, into="again").orderBy("doc_id").collect()
    assert [(r.ids, r.again) for r in decoded] == [(LIBRARY.encode("One two").ids, "One two"), ([], ""), ([], "")]
    odd = spark.createDataFrame([([99999999, 64],), (None,), ([162],)], "ids array<int>")
    assert [r.text for r in bpe.with_text(odd, FILE).collect()] == ["a", "", "�"]


def test_ids_and_text_in_one_pass(spark):
    texts = ["One two", None, "", "<|endoftext|>", "wé né " * 900_000, "last"]
    docs = spark.createDataFrame([(i, t, i / 2, "x") for i, t in enumerate(texts)], "doc_id int, text string, row double, ids string")
    both = bpe.with_ids_and_text(docs, FILE)
    assert both.columns == ["doc_id", "text", "row", "ids", "decoded"]
    rows = sorted(both.collect())
    assert [(r.doc_id, r.text, r.row, r.decoded) for r in rows] == [(i, t, i / 2, t or "") for i, t in enumerate(texts)]
    plain = sorted(bpe.with_ids(docs, FILE).select("doc_id", "ids").collect())
    assert [(r.doc_id, r.ids) for r in rows] == [tuple(r) for r in plain]
    assert bpe.with_ids_and_text(docs.limit(0), FILE).count() == 0
