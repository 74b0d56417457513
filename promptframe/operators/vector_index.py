"""A saved approximate nearest-neighbour index that takes in new vectors as they come.

Vectors are filed under their nearest centroid. A search scores all vectors of the
clusters nearest to the query and passes on only the few best of each. Short codes
instead of whole vectors would not do: where thousands of vectors lie close together,
they get equal codes, and the best cannot be told from the others.

Centroids are fitted to a bounded sample and saved. New vectors are
filed by them without touching older ones. When the index has grown several times since
then, everything is filed anew under more centroids, as a new generation; that happens
ever more rarely. Every batch has a folder of its own, so repeating one changes nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.operators.nearest import codebook
from promptframe.operators.retrieval import cluster_count, clustered_top_k, exact_top_k, usable_vectors, vector_sample
from promptframe.session import materialize, ship_package
from promptframe.sources.versions import newest_version, read_version
from promptframe.streaming.common import read_batches

KEYS = ["review_id", "chunk_no"]
VERSION = ["embedded_at", "vec_id"]
# Vectors that centroids are fitted to, and growth until all is filed anew.
SAMPLE, GROWTH = 50_000, 8


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def filed(vectors: DataFrame, centroids: np.ndarray | None) -> DataFrame:
    """``vectors`` with ``cluster``, null where a vector is unusable or of another length."""
    if centroids is None:
        return vectors.withColumn("cluster", F.lit(None).cast("int"))

    @F.pandas_udf("int")
    def nearest(embeddings: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(embeddings), dtype="Int32")
        fit = [i for i, e in enumerate(embeddings) if e is not None and len(e) == centroids.shape[1] and np.any(e)]
        if fit:
            x = np.stack([embeddings.iloc[i] for i in fit]).astype(np.float64)
            found.iloc[fit] = (x @ centroids.T).argmax(axis=1)
        return found

    return vectors.withColumn("cluster", nearest("embedding"))


class SavedVectorIndex:
    """An index in ``path`` over rows with ``KEYS``, ``VERSION`` and ``embedding``; the latest version of a key counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        ship_package(spark)

    def _schema(self) -> T.StructType:
        return T._parse_datatype_string("review_id bigint, chunk_no int, embedded_at timestamp, vec_id bigint, embedding array<float>, cluster int")

    def _open(self) -> tuple[int, np.ndarray | None, int]:
        """The newest generation, its centroids, and the rows they were fitted for."""
        generation = newest_version(self.spark, self.path)
        if not generation:
            return 0, None, 0
        row = read_version(self.spark, self.path, generation).first()
        return generation, np.array(row.centroids), row.rows

    def rows(self, generation: int | None = None) -> DataFrame:
        generation = newest_version(self.spark, self.path) if generation is None else generation
        return read_batches(self.spark, f"{self.path}/filed-{generation}", self._schema())

    def add(self, vectors: DataFrame, batch_id: int) -> None:
        """Files a batch, and all earlier ones anew if the index has outgrown its centroids."""
        vectors = materialize(vectors.select(*KEYS, *VERSION, "embedding"))
        generation, centroids, fitted_for = self._open()
        before = self.rows(generation).filter(F.col("batch_id") != batch_id).select(*vectors.columns)
        total = before.count() + vectors.count()
        if total > GROWTH * fitted_for:
            everything = usable_vectors(before.unionByName(vectors))
            lengths = everything.groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
            if lengths:
                sample = vector_sample(everything.filter(F.col("dim") == lengths[0]), [*KEYS, "vec_id"], lengths[1], SAMPLE)
                centroids = unit(codebook(sample, cluster_count(total)))
                generation += 1
                filed(before, centroids).write.mode("overwrite").parquet(f"{self.path}/filed-{generation}/batch_id=-1")
                self._write(vectors, centroids, generation, batch_id)
                self.spark.createDataFrame([(centroids.tolist(), total)], "centroids array<array<double>>, rows bigint") \
                    .write.mode("overwrite").parquet(f"{self.path}/version-{generation}")
                return
        self._write(vectors, centroids, generation, batch_id)

    def _write(self, vectors: DataFrame, centroids: np.ndarray | None, generation: int, batch_id: int) -> None:
        filed(vectors, centroids).write.mode("overwrite").parquet(f"{self.path}/filed-{generation}/batch_id={batch_id}")

    def search(self, queries: DataFrame, k: int = 4, query_key: str = "query_id") -> DataFrame:
        """About ``k`` nearest chunks per query: ``query_key, rank, review_id, chunk_no, score``, with exact scores."""
        generation, centroids, _ = self._open()
        latest = self.rows(generation).groupBy(*KEYS).agg(F.max(F.struct(*VERSION, "embedding", "cluster")).alias("v")) \
            .select(*KEYS, "v.embedding", "v.cluster")
        queries = materialize(usable_vectors(queries.select(query_key, "embedding")))
        if centroids is None:
            return exact_top_k(latest, queries, k=k, query_key=query_key)
        dim = F.lit(centroids.shape[1])
        rows = materialize(latest.filter("cluster IS NOT NULL").withColumn("dim", dim))
        hits = materialize(clustered_top_k(rows, queries.filter(F.col("dim") == dim), centroids, k=k, keys=KEYS, query_key=query_key))
        missed = queries.join(hits, query_key, "left_anti")  # vectors of another length, or only outdated ones near them
        return hits if missed.isEmpty() else hits.unionByName(exact_top_k(latest, missed, k=k, query_key=query_key))
