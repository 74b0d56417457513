"""Token-id files: encoded documents in id order, coded word by word.

A written table is a folder of Parquet files whose rows are chunks of whole
documents, in order of ``(part, chunk)``:

    part, chunk   place of the chunk in the corpus
    doc_ids       ids of its documents, ascending
    n_tokens      number of ids of each document
    offsets       first word of every block of 1,024 ids
    words         the ids in 64-bit little-endian words (see ``simple8b``)

Spark commits the files as a whole, so a lost executor leaves no partial output.
Documents without an id come last; equal ids are ordered by a hash of the text. A
null text counts as empty and holds only the end id.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.llm.bpe import byte_characters
from promptframe.llm.common import whole_text
from promptframe.llm.pieces import PieceEncoder
from promptframe.llm.simple8b import pack, unpack
from promptframe.session import materialize, ship_package

CHUNK_TOKENS = 1 << 18
# Chunks whose places in the corpus may be broadcast (about 50 bytes each).
MOST_BROADCAST_CHUNKS = 1_000_000
SLICE_CHARS = 1_000_000
CHUNKS = "part int, chunk int, doc_ids array<bigint>, n_tokens array<int>, offsets array<int>, words binary"


# Signs between a word and white space are a piece of their own. Letters are those of Latin, Cyrillic and CJK texts here,
# except for one that becomes a letter and a sign in lower case.
SIGNS, LETTERS = r"!-/:-@\[-`{-~", r"a-zA-Z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0400-\u0481\u5000-\u9fef"
SIGNS_AFTER_WORD = re.compile(rf"[{SIGNS}](?<=[{LETTERS}][{SIGNS}])[{SIGNS}]*(?=[\t-\r ])")


def _words(text: str) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text) or not start:
        end = text.find(" ", start + SLICE_CHARS)
        end = len(text) if end < 0 else end
        part = text[start:end]
        # Fewer distinct words: in lower case and without the signs that follow them. Either may matter in special tokens.
        if "<|" in part:
            yield part.encode().split()
        else:
            yield SIGNS_AFTER_WORD.sub(r" \g<0>", part).encode().lower().split()
        start = max(end, 1)


# The tokenizer's own pieces, and the characters for which Python's Unicode tables agree with the library's.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
COMMON = re.compile("[\x21-\x7e\x80-\u0557\u3000-\u9fff]+")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> PieceEncoder:
    """Encodes new words with the ``tokenizers`` library, for lower-case byte-level tokenizers that drop white space.

    Each word's ids stand alone there. Words of common characters are normalised
    here and go straight to the library's BPE model, which takes a seventh of the time
    of its whole pipeline.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge = tokenizer.model.tokenize
    special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
    characters = dict(enumerate(byte_characters()))

    def pieces(text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Letter by letter, as the library does it, where a whole word would end in another sigma.
        text = "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()
        found = [text] if text.isalpha() else PIECE.findall(text)
        return found if text.isascii() else [p.encode().decode("latin-1").translate(characters) for p in found]

    def encode(words: list[bytes]) -> list[bytes]:
        texts = b" ".join(words).decode().split(" ")
        some_special = special.search(" ".join(texts))
        ids, ends, rare = array("i"), [0], []
        for text in texts:
            if text.isascii() and text.isalpha():
                ids.extend([t.id for t in merge(text.lower())])
            elif COMMON.fullmatch(text) and not (some_special and special.search(text)):
                for piece in pieces(text):
                    ids.extend([t.id for t in merge(piece)])
            else:
                rare.append(len(ends) - 1)
            ends.append(len(ids))
        held = ids.tobytes()
        found = [held[4 * a:4 * b] for a, b in pairwise(ends)]
        for i, whole in zip(rare, tokenizer.encode_batch_fast([texts[i] for i in rare], add_special_tokens=False)):
            found[i] = array("i", whole.ids).tobytes()
        return found

    return PieceEncoder(_words, encode)


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(tokenizer_json), end_id.to_bytes(4, "little")
    part, chunk = TaskContext.get().partitionId(), 0
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
                        ("offsets", pa.list_(pa.int32())), ("words", pa.binary())])
    doc_ids, tokens, held = [], [], 0

    def packed() -> pa.RecordBatch:
        words, offsets = pack(np.frombuffer(b"".join(tokens), "<u4"))
        row = {"part": part, "chunk": chunk, "doc_ids": doc_ids, "n_tokens": [len(t) // 4 for t in tokens],
               "offsets": offsets, "words": words.astype("<u8").tobytes()}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        texts = (t.as_py() for t in batch.column("text"))
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.texts(texts)):
            doc_ids.append(doc_id)
            tokens.append(ids + end)
            held += len(tokens[-1]) // 4
            if held >= CHUNK_TOKENS:
                yield packed()
                doc_ids, tokens, held, chunk = [], [], 0, chunk + 1
    if tokens:
        yield packed()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text, adds ``end_id`` and writes the documents to ``path`` in ascending order of ``key``."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    rows = docs.select(F.col(key).alias("doc_id"), whole_text(F.col(text)).alias("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(lambda batches: _chunks(batches, spec.value, end_id), CHUNKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all documents before it."""
    ship_package(spark)
    chunks = spark.read.schema(CHUNKS).parquet(path)
    sizes = chunks.select("part", "chunk", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("part_n")) \
        .withColumn("part_start", F.coalesce(F.sum("part_n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)))
    starts = sizes.withColumn("in_part", F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("chunk").rowsBetween(*before)), F.lit(0))) \
        .join(parts, "part").select("part", "chunk", (F.col("part_start") + F.col("in_part")).alias("chunk_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["n_tokens"]])
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["offsets"]), ends[-1]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["chunk_start"] + ends[:-1], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                ], ["doc_id", "start", "ids"])

    starts = materialize(starts)
    if starts.count() <= MOST_BROADCAST_CHUNKS:
        starts = F.broadcast(starts)
    return chunks.join(starts, ["part", "chunk"]).mapInArrow(documents, "doc_id bigint, start bigint, ids array<int>")
