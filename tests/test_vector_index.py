"""The saved approximate index against exact search, for any split into batches."""

import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from promptframe.operators import vector_index
from promptframe.plans.retrieval import question_vector_search
from promptframe.streaming.vectors import stream_vector_index


@pytest.mark.parametrize("cuts", [[1], [0.002, 0.3, 0.35, 1]])
def test_recall_and_scores(spark, data_root, scratch, cuts):
    base = f"{data_root}/sf0.1"
    vectors = pq.read_table(f"{base}/review_vectors.parquet")
    pq.write_table(pq.read_table(f"{base}/question_vectors.parquet"), f"{scratch}/question_vectors.parquet")
    order = list(range(len(vectors)))
    random.Random(3).shuffle(order)
    start = 0
    for n, cut in enumerate(cuts):
        end = round(cut * len(order))
        pq.write_table(vectors.take(pa.array(order[start:end])), f"{scratch}/review_vectors-{n}.parquet")
        start = end
        if n != 1:  # sometimes two files come at once
            found = {(r.query_id, r.review_id, r.chunk_no): r.score for r in stream_vector_index(spark, scratch, max_files_per_trigger=1).collect()}
    exact = {(r.query_id, r.review_id, r.chunk_no): r.score for r in question_vector_search(spark, base).collect()}
    assert len(found.keys() & exact.keys()) >= 0.9 * len(exact)
    assert {q for q, *_ in found} == {q for q, *_ in exact}
    assert all(abs(score - exact[key]) < 2e-6 for key, score in found.items() if key in exact)
    again = stream_vector_index(spark, scratch).collect()  # the saved index, reopened
    assert {(r.query_id, r.review_id, r.chunk_no) for r in again} == found.keys()


def test_replaced_null_and_odd_vectors(spark, scratch):
    schema = "review_id bigint, chunk_no int, embedded_at timestamp, vec_id bigint, embedding array<float>"
    day = lambda n: datetime(2025, 1, n)
    index = vector_index.SavedVectorIndex(spark, f"{scratch}/index")
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, 0.0, 0.0])], "query_id bigint, embedding array<float>")
    index.add(spark.createDataFrame([(9, 0, day(1), 1, None)], schema), 0)
    assert index.search(queries).count() == 0
    index.add(spark.createDataFrame([(1, 0, day(5), 2, [2.0, 0.0]), (2, 0, day(1), 3, [1.0, 0.0]), (3, 0, day(1), 4, [0.0, 1.0]), (4, 0, day(1), 5, [0.0, 5.0, 0.0])], schema), 1)
    for _ in range(2):  # the second time as after a restart
        index.add(spark.createDataFrame([(2, 0, day(2), 6, None), (1, 0, day(4), 7, [0.0, 1.0]), (3, 0, day(2), 8, [3.0, 4.0])], schema), 2)
    found = [(r.query_id, r["rank"], r.review_id, r.score) for r in index.search(queries).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, 1, 1.0), (1, 2, 3, 0.6), (4, 1, 4, 0.0)]


def test_best_of_a_dense_group_are_told_apart(spark, scratch):
    rng = np.random.default_rng(4)
    topics = rng.normal(size=(60, 64))
    x = (np.repeat(topics, 500, axis=0) + rng.normal(scale=0.05, size=(30_000, 64))).astype("f4")
    q = (topics + rng.normal(scale=0.05, size=topics.shape)).astype("f4")
    lists = lambda m: pa.ListArray.from_arrays(pa.array(range(0, m.size + 1, 64), pa.int32()), pa.array(m.ravel()))
    ids = pa.array(range(len(x)), pa.int64())
    pq.write_table(pa.table({"review_id": ids, "vec_id": ids, "embedding": lists(x)}), f"{scratch}/x.parquet")
    pq.write_table(pa.table({"query_id": pa.array(range(len(q)), pa.int64()), "embedding": lists(q)}), f"{scratch}/q.parquet")
    index = vector_index.SavedVectorIndex(spark, f"{scratch}/index")
    index.add(spark.read.parquet(f"{scratch}/x.parquet").selectExpr("review_id", "0 AS chunk_no", "timestamp'2025-01-01' AS embedded_at", "vec_id", "embedding"), 0)
    found = {(r.query_id, r.review_id) for r in index.search(spark.read.parquet(f"{scratch}/q.parquet")).collect()}
    scores = (q @ x.T) / np.linalg.norm(x, axis=1)
    exact = {(i, j) for i, row in enumerate(scores) for j in np.argsort(-row)[:4]}
    assert len(found & exact) >= 0.9 * len(exact)
