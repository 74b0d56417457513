"""Every operator applied to its whole table: ``(spark, base) -> DataFrame``.

``base`` is a folder of ``<table>.parquet`` files or folders. Texts are read
whole; a null text counts as empty.
"""

from __future__ import annotations

import os
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.llm import bpe, chat_format, exact_dedup, fill_middle, html_text, mixing, packing, quality, simhash, token_files, url_filter
from promptframe.session import checkpoint_root

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def conversation_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation with its roles repaired at the least cost, rendered for training."""
    return chat_format.format_chats(_table(spark, base, "conversations"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = html_text.with_main_text(_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_file(spark: SparkSession, base: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the token ids of all documents to files and returns what a reader finds there for each document."""
    path = f"{checkpoint_root(spark)}/promptframe/document_tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, base, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)

    @F.arrow_udf("bigint")
    def crc32(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(own.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) for own in ids], pa.int64())

    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), crc32("ids").alias("ids_crc32"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of sources takes, with its source's size and target."""
    docs = _table(spark, base, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"))
    return mixing.with_copies(docs, F.col("size"), tie=F.col("tie")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the id of the equal document that stays."""
    return exact_dedup.copy_groups(_table(spark, base, "documents"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to allow every page by its URL, and the rule or path template that says so."""
    pages = _table(spark, base, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict", "template", "purity")


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near copies."""
    return simhash.near_groups(_table(spark, base, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's counts of words, signs and repetitions, and whether the quality rules keep it."""
    judged = quality.judge(_table(spark, base, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")


def document_bpe(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoded(_table(spark, base, "documents"), tokenizer).drop("ids")


def encoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256`` of every row of ``docs``."""
    done = bpe.with_ids_and_text(docs.select("doc_id", "text"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return done.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fill_middle(spark: SparkSession, base: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with digests of the new text and of the text rebuilt from it."""
    docs = fill_middle.with_middle_last(_table(spark, base, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", F.sha2("fim.text", 256).alias("output_sha256"),
        F.sha2(fill_middle.original_text(F.col("fim.text"), F.col("fim.form")), 256).alias("restored_sha256"))


def document_packing(spark: SparkSession, base: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, base, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
