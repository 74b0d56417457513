import datetime as dt
import sys

from pyspark import cloudpickle
import numpy as np

from promptframe.operators.retrieval import approx_top_k, exact_top_k
from promptframe.plans.retrieval import answer_questions

# Backends defined here travel to the workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vectors(spark, rows, key="review_id"):
    return spark.createDataFrame([(i, 0, v) for i, v in rows], f"{key} long, chunk_no int, embedding array<float>")


def test_fixture_search(spark):
    index = vectors(spark, [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None)])
    q = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, 0.0]), (12, None)], "query_id long, embedding array<float>")
    got = [(r["rank"], r["review_id"], r["score"]) for r in exact_top_k(index, q, k=4).orderBy("rank").collect()]
    assert got == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.0)]


def brute_top_k(idx, qs, k):
    out = {}
    for qid, qv in qs:
        qv = np.asarray(qv, dtype=np.float64)
        scored = []
        for rid, v in idx:
            v = np.asarray(v, dtype=np.float64)
            if np.linalg.norm(v) == 0 or len(v) != len(qv):
                continue
            s = round(float(qv @ v / (np.linalg.norm(qv) * np.linalg.norm(v))), 6)
            scored.append((-s, rid))
        out[qid] = [rid for _, rid in sorted(scored)[:k]]
    return out


def test_blocked_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 8)).round(1)
    idx = [(i, base[i % 25].tolist()) for i in range(300)]  # repeats force ties
    idx += [(1000 + i, [0.0] * 8) for i in range(3)] + [(2000, [1.0, 2.0])]
    qs = [(q, rng.normal(size=8).round(1).tolist()) for q in range(30)]
    index = vectors(spark, idx)
    queries = spark.createDataFrame(qs, "query_id long, embedding array<float>")
    got = exact_top_k(index, queries, k=4, index_block_rows=37, query_block_rows=7)
    res = {}
    for r in got.orderBy("query_id", "rank").collect():
        res.setdefault(r["query_id"], []).append(r["review_id"])
    assert res == brute_top_k(idx, qs, 4)


def test_approx_recall(spark):
    rng = np.random.default_rng(3)
    idx = [(i, rng.normal(size=16).tolist()) for i in range(2000)]
    qs = [(q, (np.asarray(idx[q * 7][1]) + rng.normal(scale=0.8, size=16)).tolist()) for q in range(100)]
    index = vectors(spark, idx)
    queries = spark.createDataFrame(qs, "query_id long, embedding array<float>")
    exact = {(r[0], r[1]) for r in exact_top_k(index, queries, k=4).select("query_id", "review_id").collect()}
    approx = approx_top_k(index, queries, k=4, max_cluster_rows=50)
    rows = approx.collect()
    found = {(r["query_id"], r["review_id"]) for r in rows}
    assert len(found & exact) >= 0.9 * len(exact)
    assert max(sum(1 for r in rows if r["query_id"] == q) for q, _ in qs) <= 4


class OneHot:
    def embed(self, text):
        return [1.0, 0.0] if "x" in text else [0.0, 1.0]


class Echo:
    def generate(self, prompt, max_tokens=None, temperature=None):
        return prompt[-10:]


def test_question_without_hits_keeps_a_row(spark):
    index = spark.createDataFrame([], "review_id long, chunk_no int, page_content string, embedding array<float>")
    qs = spark.createDataFrame([(1, "x?"), (2, "  "), (3, None)], "query_id long, query string")
    rows = answer_questions(qs, index, OneHot(), Echo()).collect()
    assert [(r["query_id"], r["sources"], r["error"]) for r in rows] == [(1, [], None)]
    assert rows[0]["answer"] is not None


def test_nth_row_matches_sorted_positions(spark):
    from promptframe.operators.ordering import nth_row

    keys = [(-(2 ** 62)), 5, 5 + 1, 2 ** 62, 7, 8, 100, 101, 102, -3]
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    ordered = sorted(keys)
    for i in range(-1, len(keys) + 2):
        got = [r["k"] for r in nth_row(df, "k", i, buckets=4).collect()]
        assert got == ([ordered[i]] if 0 <= i < len(keys) else [])


class Counting:
    """Embeds like ``OneHot`` and notes every call in a file, since calls run in other processes."""

    cache_key = "counting"

    def __init__(self, path):
        self.path = path

    def embed(self, text):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(f"{len(text)}\n")
        return OneHot().embed(text)

    def calls(self):
        with open(self.path, "a+", encoding="utf-8") as f:
            f.seek(0)
            return len(f.readlines())


REVIEWS = "review_id long, title string, brand string, review string, updated_at timestamp"


def _time(day):
    return dt.datetime(2025, 1, day)


def test_saved_index_follows_the_feed(spark, scratch):
    from promptframe.plans.retrieval import saved_review_index

    # Made-up reviews for the test.
    first = [(1, "a", "b", "x one", _time(1)), (2, "a", "b", "two", _time(1)), (3, "a", "b", "three", _time(1)), (4, "a", "b", " \f", _time(1))]
    write = lambda rows: spark.createDataFrame(rows, REVIEWS).write.mode("overwrite").parquet(f"{scratch}/reviews.parquet")
    texts = lambda: sorted((r.review_id, r.page_content) for r in saved_review_index(spark, scratch, model).collect())
    model = Counting(f"{scratch}/calls")
    write(first)
    assert texts() == [(1, "x one"), (2, "two"), (3, "three")] and model.calls() == 3
    assert len(texts()) == 3 and model.calls() == 3
    write([first[0], (2, "a", "b", "two again", _time(2)), (5, "a", "b", "five", _time(2))])
    assert texts() == [(1, "x one"), (2, "two again"), (5, "five")] and model.calls() == 5


def test_second_refresh_changes_nothing(spark, scratch):
    from promptframe.plans.retrieval import review_index_refresh

    rows = [(1, "a", "b", "old", _time(1)), (2, "a", "b", "new", _time(9)), (3, "a", "b", "unseen", _time(1)), (5, "a", "b", "no vector", _time(1))]
    spark.createDataFrame(rows, REVIEWS).write.parquet(f"{scratch}/reviews.parquet")
    stored = [(7, 1, 0, "m", [5.0], _time(3)), (8, 2, 0, "m", [6.0], _time(3)), (9, 4, 0, "m", [7.0], _time(3)), (10, 5, 0, "m", None, _time(3))]
    spark.createDataFrame(stored, "vec_id long, review_id long, chunk_no int, model string, embedding array<float>, embedded_at timestamp") \
        .write.parquet(f"{scratch}/review_vectors.parquet")
    model = Counting(f"{scratch}/calls")
    once = sorted(map(tuple, review_index_refresh(spark, scratch, model).collect()))
    assert [(r[0], r[3], r[4]) for r in once] == [(1, [5.0], False), (2, [0.0, 1.0], True), (3, [0.0, 1.0], True), (5, [0.0, 1.0], True)]
    assert sorted(map(tuple, review_index_refresh(spark, scratch, model).collect())) == once
    assert model.calls() == 3


def test_one_vector_search_equals_blocked_search(spark, data_root):
    from promptframe.operators.retrieval import latest_vectors, nearest_to
    from promptframe.sources.tables import read_table

    index = latest_vectors(read_table(spark, f"{data_root}/odd", "review_vectors"))
    one = read_table(spark, f"{data_root}/odd", "question_vectors").where("embedding is not null").orderBy("query_id").limit(1)
    best = nearest_to(index, one.first()["embedding"])
    assert "Python" not in best._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, best.collect())) == sorted(tuple(r)[1:] for r in exact_top_k(index, one).collect())


def test_approximate_search_skips_odd_lengths(spark):
    index = vectors(spark, [(i, [1.0, float(i)]) for i in range(20)] + [(99, [1.0]), (98, None)])
    queries = spark.createDataFrame([(1, [1.0, 3.0]), (2, [1.0]), (3, None)], "query_id long, embedding array<float>")
    rows = approx_top_k(index, queries, k=1).collect()
    assert [(r.query_id, r.review_id) for r in rows] == [(1, 3)]


def test_context_reads_the_hits_in_order(spark):
    from promptframe.plans.retrieval import assemble_context

    hits = spark.createDataFrame([(1, 2, 10, 0), (1, 1, 11, 1)], "query_id long, rank int, review_id long, chunk_no int")
    chunks = spark.createDataFrame([(10, 0, "second"), (11, 1, "first"), (12, 0, "other")], "review_id long, chunk_no int, page_content string")
    questions = spark.createDataFrame([(1, "q"), (2, "none"), (3, " ")], "query_id long, query string")
    rows = {r.query_id: r for r in assemble_context(hits, chunks, questions).collect()}
    assert rows[1].context == "first\n\nsecond" and [tuple(s) for s in rows[1].sources] == [(11, 1), (10, 0)]
    assert rows[2].context == "" and set(rows) == {1, 2}
