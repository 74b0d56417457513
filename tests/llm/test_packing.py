import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from promptframe.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as f:
    FAST = packing.encoding(f.read())


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("ab 'stT.\n1\x1c\x85", max_size=60)))
def test_ids_equal_the_librarys(text):
    for t in (text, f"{text}<|endoftext|> {text}"):
        assert FAST.encode(t, allowed_special="all") == LIBRARY.encode(t, add_special_tokens=False).ids


def test_every_id_has_one_place(spark):
    texts = [None, "", "short", "word " * 40, "longer text, " * 300, "<|endoftext|>", "short"] * 20
    docs = spark.createDataFrame([(i % 100, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, piece int").repartition(3)
    pieces = packing.pack(docs, FILE, 2, capacity=64)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    rows = pieces.collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        own[r.doc_id].append((r.start, r.piece, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for i in range(60, 100):  # ids that occur once
        ids = LIBRARY.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        parts = sorted(own[i])
        assert b"".join(p[3] for p in parts) == np.array(ids, "<u4").tobytes()
        assert [p[1] for p in parts] == list(range(len(parts)))
        assert all(p[2] == 64 for p in parts[1:])
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(pieces.repartition(5)).collect()}
    assert set(whole) == set(sequences)
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in rows)
    assert packing.pack(docs.limit(0), FILE, 2).count() == 0


def test_best_fit_within_a_bounded_number_of_open_sequences():
    r = np.random.default_rng(5)
    lengths = r.integers(1, 101, 4000).tolist()
    for most in (1, 8, 10_000):
        sequences, left, opened = packing.OpenSequences(100, most), {}, []
        for n in lengths:
            number, offset = sequences.place(n)
            fitting = [free for free in left.values() if free >= n]
            if fitting:
                assert left[number] == min(fitting)
            else:
                assert number not in left and offset == 0
                opened.append(number)
            free = left.pop(number, 100) - n
            assert offset == 100 - free - n
            if free:
                if len(left) == most:
                    closed = min(left.values())
                    numbers = {x for own in sequences.by_space for x in own}
                    gone = [x for x in left if x not in numbers]
                    assert len(gone) == 1 and left.pop(gone[0]) == closed
                left[number] = free
        assert len(opened) * 100 < sum(lengths) * {1: 1.5, 8: 1.15, 10_000: 1.03}[most]
