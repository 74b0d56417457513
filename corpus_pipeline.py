"""From raw documents to training tokens, in five stages.

Each stage takes the documents that its predecessor kept, as ``(spark, docs,
base)``, and returns a DataFrame; its result is written as Parquet and read back
for the next one. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from promptframe.llm import exact_dedup, mixing, quality, queries, simhash
from promptframe.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.drop_poor(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one of all documents with equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encodes the documents and returns their token ids, with digests of the ids and of the text decoded from them."""
    return queries.encoded(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents in ``base``."""
    folder = f"{checkpoint_root(spark)}/promptframe/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
