"""Packing tokenized documents into training sequences of fixed length, by bounded-space online best fit.

Documents are encoded with an end token behind each. Those longer than a sequence
are cut into pieces that fill one each, except for the first piece, which takes the
rest. Every piece goes where it leaves the least space. A task keeps a fixed number
of sequences open. They are filed by their free space, and a bitset of the spaces in
use gives the best fit at once. When one too many is open, the fullest is closed.

Tasks pack what they read on their own, so tokens are never shuffled. The pieces of
one batch are placed longest first, which fills sequences best.

A null or empty text is a document of its end token alone. Repeated rows are packed
as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.bpe import PIECE, byte_characters
from promptframe.llm.common import grouped, whole_text
from promptframe.session import ship_package

OPEN_SEQUENCES = 8192


class OpenSequences:
    """Sequences that still take pieces, at most ``most``, filed by free space."""

    def __init__(self, capacity: int, most: int = OPEN_SEQUENCES):
        self.capacity, self.most = capacity, most
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit n is set while a sequence with n free places is open
        self.open = self.begun = 0

    def _take(self, space: int) -> int:
        own = self.by_space[space]
        number = own.pop()
        if not own:
            self.spaces ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that a piece goes to, and its place there."""
        if fitting := self.spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.begun
            self.begun += 1
        if left := space - length:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.capacity - space


@lru_cache(maxsize=2)
def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A faster encoder with the ids of a byte-level BPE file of the ``tokenizers`` library."""
    spec = json.loads(tokenizer_json)
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this tokenizer do not follow the order of its merges")
    return tiktoken.Encoding("byte_bpe", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens=special)


def cuts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin and the last one ends."""
    return [0, *range(length % capacity or capacity, length + 1, capacity)]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, key: str = "doc_id", text: str = "text",
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``key, piece, start, length, ids, sequence_id, offset`` of every piece of every document.

    ``ids`` holds little-endian 32-bit integers, ``start`` counts the document's ids before the
    piece, and ``offset`` is the piece's place in its sequence. Write the result before using it
    twice if ``docs`` may come in another order when it is read again.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["piece", "start", "length", "ids", "sequence_id", "offset"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(spec.value)
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for keys, texts in grouped(batches):
            owners, rows = [], []
            for owner, own in enumerate(texts):
                ids = bpe.encode_to_numpy(own.as_py(), allowed_special="all").astype("<u4", copy=False).tobytes() + end
                edges = cuts(len(ids) // 4, capacity)
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    owners.append(owner)
                    rows.append([piece, a, b - a, ids[4 * a:4 * b], None, None])
            for row in sorted(rows, key=lambda r: -r[2]):
                number, row[5] = sequences.place(row[2])
                row[4] = first + number
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(owners)), *columns], ["key", *names])

    key_type = docs.select(F.col(key)).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), whole_text(F.col(text)).alias("text"))
    return rows.mapInArrow(packed, f"key {key_type}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint") \
        .withColumnRenamed("key", key)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: whole training sequences, each the ids of its pieces in order."""
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(own, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
