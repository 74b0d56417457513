"""Exact and approximate nearest-neighbour search over vector tables.

Exact search must compare every query with every chunk, but it never materialises the
pairs as rows and never joins all pairs. Both sides are cut into blocks of
bounded size; each (index block, query block) group meets in one
``cogroup().applyInArrow`` call that multiplies the two matrices in NumPy and
emits only its partial top-k per query (see ``operators.nearest``). A window with
a group limit then merges the partial lists (at most k rows per query per index
block). Nothing passes through the driver and no group grows with the data: a
block holds a bounded number of bytes of chunk vectors, and a group a bounded
number of pairs. Every group is a task of its own, as Spark would merge small ones
by their bytes, which say nothing about the time they take.

Scores are cosine similarities in double, rounded to 6 decimals; ties are broken
by the index key columns in ascending order. Null, all-zero and wrong-length
vectors are skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from promptframe.operators.documents import vector_norm
from promptframe.operators.nearest import SCORE_DECIMALS, codebook, search
from promptframe.session import materialize, ship_package


def latest_vectors(review_vectors: DataFrame) -> DataFrame:
    """Per ``(review_id, chunk_no)`` the row with the latest ``embedded_at`` (ties: larger ``vec_id``)."""
    latest = F.max(F.struct("embedded_at", "vec_id", "embedding")).alias("_v")
    return (review_vectors.groupBy("review_id", "chunk_no").agg(latest)
                          .select("review_id", "chunk_no", F.col("_v.embedding").alias("embedding")))


def usable_vectors(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Rows with a non-null, non-zero vector, plus ``dim`` and ``norm`` columns."""
    return (df.filter(F.col(col).isNotNull() & (F.size(col) > 0))
              .withColumn("norm", vector_norm(col))
              .filter(F.col("norm") > 0)
              .withColumn("dim", F.size(col)))


def _blocks(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / max(1, rows_per_block)))


# Scores of centroids that are computed at a time.
SCORE_CELLS = 4_000_000
# Vectors of one block, in single precision.
BLOCK_BYTES = 1 << 25
# Pairs that one task compares at most (about a minute), and that are worth a task of their own.
MOST_PAIRS, FEWEST_PAIRS = 1 << 33, 1 << 30
# Centroids of the approximate search, which tasks get by value.
MOST_CENTROIDS = 4096
# Vectors of the sample per centroid, and rows and queries of a cluster that one group holds.
SAMPLE_ROWS, CLUSTER_PART_ROWS = 64, 65_536


def _top_k_rows(scores: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row, the column positions of the k best scores; ties keep position order.

    Columns are in key order, so "ties keep position order" is the key tie-break.
    Rows are handled together with ``argpartition``; only rows whose k-th score
    is tied with a score outside the chosen k fall back to an exact per-row sort.
    """
    m, n = scores.shape
    if n <= k:
        order = np.lexsort((np.broadcast_to(np.arange(n), scores.shape), -scores), axis=1)
        return list(order)
    part = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    chosen = np.take_along_axis(scores, part, axis=1)
    kth = chosen.min(axis=1)
    tied = (scores >= kth[:, None]).sum(axis=1) > k
    order = np.lexsort((part, -chosen), axis=1)
    out = list(np.take_along_axis(part, order, axis=1))
    for i in np.nonzero(tied)[0]:
        row = scores[i]
        cand = np.nonzero(row >= kth[i])[0]
        out[i] = cand[np.argsort(-row[cand], kind="stable")[:k]]
    return out


def _asking(queries: DataFrame, query_key: str, *others: str) -> DataFrame:
    """Usable query vectors as ``q_embedding``."""
    return usable_vectors(queries.select(query_key, *others, "embedding")).select(query_key, *others, "dim", F.col("embedding").alias("q_embedding"))


def _best_of_groups(idx: DataFrame, qs: DataFrame, group: list[str], k: int, keys: list[str], query_key: str) -> DataFrame:
    """Top-k rows per query over all groups that it meets: ``query_key, rank, keys..., score``."""
    schema = T.StructType([qs.schema[query_key], *(idx.schema[c] for c in keys), T.StructField("score", T.DoubleType())])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    found = search(keys, query_key, k, to_arrow_schema(schema))
    partial = idx.select(*group, *keys, "embedding").groupBy(*group) \
        .cogroup(qs.select(*group, query_key, "q_embedding").groupBy(*group)).applyInArrow(found, schema)
    w = Window.partitionBy(query_key).orderBy(F.desc("score"), *[F.asc(c) for c in keys])
    return (partial.withColumn("rank", F.row_number().over(w))
                   .filter(F.col("rank") <= k)
                   .select(query_key, F.col("rank").cast("int"), *keys, "score"))


def exact_top_k(index: DataFrame, queries: DataFrame, *, k: int = 4,
                index_keys: tuple[str, ...] = ("review_id", "chunk_no"), query_key: str = "query_id",
                index_block_rows: int | None = None, query_block_rows: int | None = None) -> DataFrame:
    """Top-k index rows per query by exact cosine: ``query_key, rank, index_keys..., score``.

    ``index`` has ``index_keys`` and ``embedding``; ``queries`` has ``query_key``
    and ``embedding``. Blocks are sized by bytes and by the pairs they make.
    """
    ship_package()
    keys = list(index_keys)
    idx = usable_vectors(index.select(*keys, "embedding")).drop("norm")
    qs = _asking(queries, query_key)
    n_idx, dim = idx.agg(F.count("*"), F.max("dim")).first()
    n_q = queries.count()
    par = index.sparkSession.sparkContext.defaultParallelism
    if index_block_rows is None:
        most = max(1, BLOCK_BYTES // (4 * (dim or 1)))
        index_block_rows = min(most, max(2048, math.ceil(n_idx / max(1, par))))
    ib = _blocks(n_idx, index_block_rows)
    if query_block_rows is None:
        # A few groups per core where there is enough to do.
        wanted = min(4 * par, n_idx * n_q // FEWEST_PAIRS)
        query_block_rows = min(MOST_PAIRS // index_block_rows, math.ceil(n_q / max(1, wanted // ib)))
    qb = _blocks(n_q, query_block_rows)
    # Every pair of blocks has a task of its own, so no task gets several by chance.
    idx = (idx.withColumn("ib", F.pmod(F.xxhash64(*keys), F.lit(ib)).cast("int"))
              .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    qs = (qs.withColumn("qb", F.pmod(F.xxhash64(query_key), F.lit(qb)).cast("int"))
            .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(ib - 1)))))
    idx, qs = (df.withColumn("task", F.col("ib") * qb + F.col("qb")).repartitionById(ib * qb, F.col("task")) for df in (idx, qs))
    return _best_of_groups(idx, qs, ["dim", "task"], k, keys, query_key)


def top_k_within(index: DataFrame, queries: DataFrame, within: str, *, k: int = 4, index_keys: tuple[str, ...] = ("review_id", "chunk_no"),
                 query_key: str = "query_id", part_rows: int = 16384) -> DataFrame:
    """Top-k index rows per query among those with the same ``within`` value: ``query_key, rank, index_keys..., score``.

    Scores and ties are those of ``exact_top_k``. A value with very many index rows is cut
    into parts, as are its queries, so that no group grows with the data.
    """
    ship_package()
    idx = usable_vectors(index.select(*index_keys, within, "embedding")).drop("norm")
    return _top_k_in_parts(idx, _asking(queries, query_key, within), within, k, list(index_keys), query_key, part_rows)


def _top_k_in_parts(idx: DataFrame, qs: DataFrame, within: str, k: int, keys: list[str], query_key: str, part_rows: int, few: bool = False) -> DataFrame:
    """``top_k_within`` for usable vectors; with ``few`` values of ``within``, their sizes are broadcast."""
    parts = lambda df, name: df.groupBy(within).agg(F.ceil(F.count("*") / part_rows).cast("int").alias(name))
    sizes = materialize(parts(idx, "ib_parts").join(parts(qs, "qb_parts"), within))
    sizes = F.broadcast(sizes) if few else sizes
    own = lambda n, *of: F.pmod(F.xxhash64(*of), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    idx = idx.join(sizes, within).withColumn("ib", own("ib_parts", *keys)).withColumn("qb", each("qb_parts")).drop("ib_parts", "qb_parts")
    qs = qs.join(sizes, within).withColumn("qb", own("qb_parts", query_key)).withColumn("ib", each("ib_parts"))
    return _best_of_groups(idx, qs, [within, "dim", "ib", "qb"], k, keys, query_key)


def nearest_to(index: DataFrame, vector: list[float] | None, k: int = 4, keys: tuple[str, ...] = ("review_id", "chunk_no")) -> DataFrame:
    """Top-k index rows for one vector, which becomes a constant of the plan: a scan and a top-n."""
    norm = math.sqrt(sum(x * x for x in vector or []))
    if not norm:
        return index.limit(0).select(F.lit(0).alias("rank"), *keys, F.lit(0.0).alias("score"))
    own = F.array(*[F.lit(float(x)) for x in vector])
    dot = F.aggregate(F.zip_with("embedding", own, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    best = usable_vectors(index).filter(F.col("dim") == len(vector)) \
        .select(*keys, F.round(dot / F.col("norm") / norm, SCORE_DECIMALS).alias("score")) \
        .orderBy(F.desc("score"), *keys).limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), *keys)).alias("rank"), *keys, "score")


def vector_sample(idx: DataFrame, keys: list[str], rows: int, n: int) -> np.ndarray:
    """About ``n`` of the ``rows`` vectors in ``idx``, chosen by a hash of their keys, as unit vectors."""
    some = idx.filter(F.pmod(F.xxhash64(*keys), F.lit(max(1, rows // n))) == 0).select(*keys, "embedding").limit(2 * n).toPandas()
    if some.empty:
        some = idx.select(*keys, "embedding").limit(1).toPandas()
    x = np.stack(some.sort_values(keys)["embedding"].to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cluster_count(rows: int) -> int:
    """Clusters for an index of so many rows; they grow as slowly as their number."""
    return int(min(MOST_CENTROIDS, max(1, round(math.sqrt(rows) / 8))))


def probe_count(clusters: int) -> int:
    """Clusters that a query is looked up in, so that its work grows much more slowly than the index."""
    return min(clusters, max(8, math.ceil(math.sqrt(clusters))))


def nearest_centroids(centroids: np.ndarray, n: int):
    """A pandas UDF giving the ``n`` nearest centroid ids (by cosine) of each vector, the nearest first."""
    c = centroids / np.linalg.norm(centroids, axis=1)[:, None]
    n = min(n, len(c))
    rows = max(1, SCORE_CELLS // len(c))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(vecs.to_numpy()).astype(np.float64)
        near = [_top_k_rows(x[i:i + rows] @ c.T, n) for i in range(0, len(x), rows)]
        return pd.Series([row.astype(np.int32).tolist() for part in near for row in part])

    return nearest


def clustered_top_k(filed: DataFrame, queries: DataFrame, centroids: np.ndarray, *, k: int, keys: list[str], query_key: str,
                    probes: int | None = None, part_rows: int = CLUSTER_PART_ROWS) -> DataFrame:
    """Top-k rows per query among those filed under the centroids nearest to it, with exact scores.

    ``filed`` has ``cluster`` beside usable vectors of the centroids' length, and is read twice.
    """
    near = nearest_centroids(centroids, probes or probe_count(len(centroids)))
    asking = materialize(queries.withColumn("cluster", near("embedding")))
    asking = asking.select(query_key, "dim", F.col("embedding").alias("q_embedding"), F.explode("cluster").alias("cluster"))
    return _top_k_in_parts(filed, asking, "cluster", k, keys, query_key, part_rows, few=True)


def approx_top_k(index: DataFrame, queries: DataFrame, *, k: int = 4,
                 index_keys: tuple[str, ...] = ("review_id", "chunk_no"), query_key: str = "query_id",
                 clusters: int | None = None, probes: int | None = None,
                 max_cluster_rows: int = CLUSTER_PART_ROWS) -> DataFrame:
    """About k nearest index rows per query with a clustered (inverted-file) search.

    Vectors of another length than most of the index are skipped. Centroids are the
    means of groups (k-means) in a bounded sample of the index. Each index vector is filed
    under its nearest centroid; each query scans only the ``probes`` nearest
    clusters. Every such visit costs as much as scoring some thousand rows, so clusters are
    few and large. Index rows and queries of a cluster are cut into parts of at most ``max_cluster_rows``
    by key hash, so no group exceeds the
    bound even when many vectors are identical. Scores are exact cosines of the
    rows returned, rounded to 6 decimals.
    """
    ship_package()
    keys = list(index_keys)
    idx = usable_vectors(index.select(*keys, "embedding")).drop("norm")
    qs = usable_vectors(queries.select(query_key, "embedding"))
    lengths = idx.groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
    if lengths is None:
        return exact_top_k(index.limit(0), queries.limit(0), k=k, index_keys=index_keys, query_key=query_key)
    dim, n_idx = lengths
    idx, qs = idx.filter(F.col("dim") == dim), qs.filter(F.col("dim") == dim)
    n_c = clusters or cluster_count(n_idx)
    centroids = codebook(vector_sample(idx, keys, n_idx, SAMPLE_ROWS * n_c), n_c)
    idx = materialize(idx.withColumn("cluster", nearest_centroids(centroids, 1)("embedding")[0]))
    return clustered_top_k(idx, qs, centroids, k=k, keys=keys, query_key=query_key, probes=probes, part_rows=max_cluster_rows)
