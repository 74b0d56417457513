"""The approximate search index kept current as embeddings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptframe.operators.vector_index import SavedVectorIndex
from promptframe.session import job_dir
from promptframe.sources.tables import read_table, stream_table, table_path
from promptframe.streaming.common import run_once


def stream_vector_index(spark: SparkSession, base: str, k: int = 4, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files chunk embeddings in a saved index as they stream in, then searches it with every stored question vector."""
    root = job_dir(spark, "stream_vector_index", table_path(base, "review_vectors"))
    index = SavedVectorIndex(spark, f"{root}/index")
    source = stream_table(spark, base, "review_vectors", max_files_per_trigger)
    run_once(source.writeStream.foreachBatch(index.add), f"{root}/checkpoint")
    return index.search(read_table(spark, base, "question_vectors").dropDuplicates(["query_id"]), k)
