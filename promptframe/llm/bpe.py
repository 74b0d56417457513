"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

The leaves of a piece's tree hold the merge rank of every adjacent pair of
tokens, each inner node the smaller of its children. The root therefore names the
lowest rank and, among equals, the leftmost pair. Merging that pair changes three
leaves and the nodes above them. This goes on until no pair can be merged.

Pieces are words, numbers, runs of signs or of white space, which merges never
cross. The trees of many pieces are kept in one numpy array and take each step
together; pieces met before are not encoded again. Vocabulary and merges come
from a ``tokenizers`` JSON file, whose library gives the same ids.

A null text counts as empty and has no ids. Ids outside the vocabulary decode to
nothing, and bytes that are not UTF-8 to replacement characters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.llm.common import grouped, parts, whole_text
from promptframe.llm.pieces import PieceEncoder, id_lists
from promptframe.session import ship_package

# The published split pattern of this family of byte-level vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space between two other characters always starts a piece; long texts are cut there.
CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
SLICE_CHARS = 1_000_000

NONE = np.iinfo(np.int64).max
# Tree nodes that are worked on together: few enough for a processor cache.
MOST_NODES = 1 << 16


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class ByteBpe:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        characters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in characters])
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        to_byte = {c: b for b, c in enumerate(characters)}
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items() if all(c in to_byte for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes.update((i, text.encode()) for text, i in self.special.items())
        self.at_special = regex.compile("|".join(f"({regex.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.encoder = PieceEncoder(self.cut, self.encode_pieces)

    def cut(self, text: str) -> Iterator[list[str]]:
        """Pieces of consecutive parts of the text; special tokens are pieces of their own."""
        start = 0
        for special in self.at_special.finditer(text):
            yield from self._slices(text, start, special.start())
            yield [special[0]]
            start = special.end()
        yield from self._slices(text, start, len(text))

    @staticmethod
    def _slices(text: str, start: int, end: int) -> Iterator[list[str]]:
        if start or end < len(text):
            text, start, end = text[start:end], 0, end - start
        while end - start > SLICE_CHARS and (cut := CUT.search(text, start + SLICE_CHARS)):
            yield PIECE.findall(text, start, cut.start() + 1)[:-1]
            start = cut.start()
        yield PIECE.findall(text, start)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or ``NONE``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.by_pair[at], NONE)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found: list[bytes] = [b""] * len(pieces)
        raw = []
        for n, piece in enumerate(pieces):
            if piece in self.special:
                found[n] = self.special[piece].to_bytes(4, "little")
            else:
                raw.append((n, piece.encode()))
        raw.sort(key=lambda x: len(x[1]))
        start = 0
        while start < len(raw):
            leaves = 1 << (len(raw[start][1]) - 1).bit_length()
            end = start
            while end < len(raw) and len(raw[end][1]) <= leaves and (end == start or (end - start) * leaves < MOST_NODES):
                end += 1
            for (n, _), ids in zip(raw[start:end], self._merge([b for _, b in raw[start:end]], leaves)):
                found[n] = ids
            start = end
        return found

    def _merge(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        """Merges pieces of up to ``leaves`` bytes, one row of each array per piece."""
        lengths = np.array([len(p) for p in pieces])
        rows = np.arange(len(pieces))
        inside = np.arange(leaves) < lengths[:, None]
        # One more column each: token -1 at the end, which merges with nothing.
        ids = np.full((len(pieces), leaves + 1), -1)
        ids[:, :-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.tile(np.arange(1, leaves + 2), (len(pieces), 1)), lengths[:, None])
        after[after == lengths[:, None]] = leaves
        before = np.tile(np.arange(-1, leaves), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * leaves), NONE)
        both = inside[:, 1:]
        rank = self.ranks(ids[:, :-2][both], ids[:, 1:-1][both])
        position = np.broadcast_to(np.arange(leaves - 1), both.shape)[both]
        tree[:, leaves:-1][both] = np.where(rank < NONE, rank * leaves + position, NONE)
        level = leaves // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] < NONE]):
            rank, left = np.divmod(tree[rows, 1], leaves)
            gone = after[rows, left]
            right = after[rows, gone]
            previous = before[rows, left]
            ids[rows, left] = self.merged[rank]
            ids[rows, gone] = -1
            after[rows, left] = right
            before[rows, right] = left
            first = previous < 0
            with_next = self.ranks(ids[rows, left], ids[rows, right])
            with_previous = self.ranks(ids[rows, previous], ids[rows, left])
            tree[rows, leaves + gone] = NONE
            tree[rows, leaves + left] = np.where(with_next < NONE, with_next * leaves + left, NONE)
            up = np.where(first, left, previous)
            tree[rows, leaves + up] = np.where(first, tree[rows, leaves + left], np.where(with_previous < NONE, with_previous * leaves + up, NONE))
            nodes = np.stack([gone, left, up]) + leaves
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        kept = ids[:, :-1] >= 0
        ends = np.cumsum(kept.sum(axis=1)) * 4
        flat = ids[:, :-1][kept].astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: list[int]) -> str:
        table = self.token_bytes
        return b"".join([table.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def with_ids(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the ids of every whole text; a column named ``into`` is replaced."""
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _loaded(spec.value).encoder
        return pa.concat_arrays([id_lists([]), *(id_lists(encoder.texts(t.as_py() for t in part)) for part in parts(texts))])

    # Marked as if it could give other ids each time: otherwise a later use of the ids would encode the text again.
    return docs.withColumn(into, encode.asNondeterministic()(whole_text(F.col(text))))


def _texts(bpe: ByteBpe, lists: pa.Array) -> pa.Array:
    return pa.array((bpe.decode(own.values.to_numpy(zero_copy_only=False).tolist() if own.is_valid else []) for own in lists), pa.string())


def with_text(docs: DataFrame, tokenizer_file: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """``docs`` with the text that its ids stand for; a column named ``into`` is replaced."""
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _texts(_loaded(spec.value), lists)

    return docs.withColumn(into, decode(F.col(ids)))


def with_ids_and_text(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the ids of every whole text and the text that they decode to, which replace columns of these names.

    The same as ``with_ids`` and ``with_text``, with one Python worker for both and results passed on in small batches.
    """
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), whole_text(F.col(text)))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(spec.value)
        for own, texts in grouped(batches):
            found = id_lists(bpe.encoder.texts(t.as_py() for t in texts))
            yield pa.RecordBatch.from_arrays([own, found, _texts(bpe, found)], ["row", "ids", "decoded"])

    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(both, schema).select(*[F.col("row").getField(c).alias(c) for c in kept], F.col("ids").alias(ids), F.col("decoded").alias(decoded))
