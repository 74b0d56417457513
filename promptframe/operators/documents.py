"""Documents and chunks.

A document is a table row with one text column chosen as ``page_content`` and
the rest kept as metadata. Chunking runs per row in an Arrow UDF and explodes to
one row per chunk; it needs no shuffle, so it scales with the number of
partitions of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.chunking import split_column
from promptframe.functions.text import is_blank


def load_documents(df: DataFrame, content: str, key: str, metadata: list[str] | None = None) -> DataFrame:
    """``doc_id, page_content, metadata struct`` from any table; nothing is collected."""
    rest = metadata if metadata is not None else [c for c in df.columns if c not in (content, key)]
    cols = [F.col(key).alias("doc_id"), F.col(content).alias("page_content")]
    if rest:
        cols.append(F.struct(*[F.col(c) for c in rest]).alias("metadata"))
    return df.select(*cols)


def chunk_documents(docs: DataFrame, keys: list[str], text: str = "page_content",
                    chunk_size: int = 3000, chunk_overlap: int = 0) -> DataFrame:
    """One row per chunk: ``keys..., chunk_no int, page_content``; null or blank texts give none."""
    arr = split_column(F.col(text), chunk_size, chunk_overlap)
    return (docs.filter(~is_blank(text))
                .select(*keys, F.posexplode(arr).alias("chunk_no", "page_content"))
                .withColumn("chunk_no", F.col("chunk_no").cast("int")))


def vector_norm(c: str = "embedding"):
    """Euclidean length of an ``array<float>`` column, in double."""
    return F.sqrt(F.aggregate(F.col(c), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))
