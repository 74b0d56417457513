import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from promptframe.llm import token_files
from promptframe.llm.simple8b import pack, unpack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " \n", "It's THE end, isn't it?", "<|endoftext|> a<|startoftext|>b", "ΑΣ ΟΔΟΣ É é 日本 x y \x1c.\x1c", "z" * 3000, "w " * 30_000, "1234 5.6"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=400), st.integers(1, 9))
def test_coding_round_trip(values, times):
    values = np.array(values * times, np.uint64)
    words, offsets = pack(values)
    assert np.array_equal(unpack(words, offsets, len(values)), values)


def test_small_values_take_little_space():
    assert len(pack(np.zeros(12_000))[0]) <= 110
    assert len(pack(np.full(12_000, 4000))[0]) <= 2412


def test_signs_after_words_make_no_new_words():
    words = {w.decode() for part in token_files._words("Café. café, café! café?\ncafé... (café) %. ") for w in part}
    assert words == {"café", ".", ",", "!", "?", "...", "(café", ")", "%."}


@pytest.fixture(scope="module")
def encoders():
    with open(FILE, encoding="utf-8") as f:
        return token_files.word_encoder(f.read()), Tokenizer.from_file(FILE)


@settings(max_examples=1500, deadline=None)
@given(text=st.text(st.sampled_from("aSZtéÉ×ΣσİяЯ中5٣'’.,!$%<|>()_ \n\t\x1c\u0301\u00a0\u3000…"), max_size=30), end=st.sampled_from(["", "<|endoftext|>, a. "]))
def test_ids_are_those_of_the_library(encoders, text, end):
    encoder, library = encoders
    ids = library.encode(text + end, add_special_tokens=False).ids
    assert np.frombuffer(encoder.texts([text + end])[0], "<u4").tolist() == ids


@pytest.mark.parametrize("chunk", [1 << 18, 50])
def test_written_documents_are_read_back(spark, scratch, monkeypatch, chunk):
    docs = spark.createDataFrame([(i * 7 % 40, ODD[i % len(ODD)], 1) for i in range(40)] + [(None, "last", 2)], "doc_id bigint, text string, part int")
    monkeypatch.setattr(token_files, "CHUNK_TOKENS", chunk)
    token_files.write_tokens(docs.repartition(4), f"{scratch}/tokens", FILE, end_id=2)
    found = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(FILE)
    start = 0
    for row, own in zip(found, sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id)), strict=True):
        ids = library.encode(own.text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.ids) == (own.doc_id, start, ids)
        start += len(ids)


def test_empty_table(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/none", FILE, end_id=2)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0
