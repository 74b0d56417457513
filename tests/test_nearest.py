"""Scoring within a task against all scores in double precision, and the memory it takes."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptframe.operators import retrieval
from promptframe.operators.nearest import best_rows


def cosines(x, q):
    x, q = x.astype(np.float64), q.astype(np.float64)
    return np.round(q @ x.T / np.linalg.norm(x, axis=1) / np.linalg.norm(q, axis=1)[:, None], 6)


@pytest.mark.parametrize("rows, length, k", [(3, 4, 4), (33, 2, 4), (3000, 8, 1), (9000, 16, 4)])
def test_best_rows_are_those_of_all_scores(rows, length, k):
    rng = np.random.default_rng(rows)
    x, q = rng.normal(size=(rows, length)).round(1).astype("f4") + 0.05, rng.normal(size=(600, length)).round(1).astype("f4") + 0.05
    x[rows // 2:] = x[rng.integers(0, rows // 2, rows - rows // 2)]  # equal rows tie
    x[rows // 3:rows // 2] = x[0]
    found = {}
    for hits in best_rows(x, q, k):
        for query, row, score in zip(*hits):
            found.setdefault(query, []).append((row, score))
    for query, scores in enumerate(cosines(x, q)):
        best = np.argsort(-scores, kind="stable")[:k]
        assert found[query] == list(zip(best, scores[best]))


def test_memory_does_not_grow_with_the_pairs():
    rng = np.random.default_rng(2)
    x, q = rng.normal(size=(16_384, 16)).astype("f4"), rng.normal(size=(3000, 16)).astype("f4")
    tracemalloc.start()
    for _ in best_rows(x, q, 4):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6  # all scores would take 390 MB


def test_search_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "MOST_PAIRS", 1 << 16)
    rng = np.random.default_rng(5)
    x, q = rng.normal(size=(500, 8)), rng.normal(size=(300, 8))
    index = spark.createDataFrame([(i, 0, v) for i, v in enumerate(x.tolist())], "review_id long, chunk_no int, embedding array<double>")
    queries = spark.createDataFrame(list(enumerate(q.tolist())), "query_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.review_id for r in retrieval.exact_top_k(index, queries).collect()}
    assert found == {(i, n): row for i, scores in enumerate(cosines(x, q)) for n, row in enumerate(np.argsort(-scores, kind="stable")[:4], 1)}


@pytest.mark.parametrize("k", [4, 9])
def test_best_rows_among_close_and_far_vectors(k):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(20, 16))
    x = (centres[rng.integers(0, 20, 9000)] + rng.normal(scale=0.2, size=(9000, 16))).astype("f4")
    x[::50] = rng.normal(size=(180, 16))  # far from every centre
    q = np.concatenate([centres + 0.1, x[::50][:30], -centres, rng.normal(size=(30, 16))]).astype("f4")
    found = {}
    for hits in best_rows(x, q, k):
        for query, row, score in zip(*hits):
            found.setdefault(query, []).append((row, score))
    for query, scores in enumerate(cosines(x, q)):
        best = np.argsort(-scores, kind="stable")[:k]
        assert found[query] == list(zip(best, scores[best]))


def test_every_task_compares_one_pair_of_blocks(spark, monkeypatch):
    groups = []
    best = retrieval._best_of_groups
    monkeypatch.setattr(retrieval, "_best_of_groups", lambda idx, qs, group, *rest: groups.append((idx, qs, group)) or best(idx, qs, group, *rest))
    rows = [(i, 0, [1.0, float(i)]) for i in range(200)]
    index = spark.createDataFrame(rows, "review_id long, chunk_no int, embedding array<double>")
    queries = spark.createDataFrame([(i, v) for i, _, v in rows], "query_id long, embedding array<double>")
    retrieval.exact_top_k(index, queries, index_block_rows=25, query_block_rows=25)
    (idx, qs, group), = groups
    for side in (idx, qs):
        held = side.select(F.spark_partition_id().alias("partition"), *group).distinct().groupBy("partition").count().collect()
        assert len(held) == 64 and {r["count"] for r in held} == {1}
