"""Opinions on products and questions that name one, against plain counting and search."""

import re
import sys

import duckdb
from pyspark import cloudpickle

from promptframe.functions.templates import template
from promptframe.operators.condense import condense, pack_requests
from promptframe.operators.name_match import longest_names
from promptframe.plans import products

# Backends defined here travel to the workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Sum:
    """Replies with the sum of all numbers in pointed brackets, and fails on one that is too large."""

    def generate(self, prompt, max_tokens=None, temperature=None):
        assert max_tokens == 128
        numbers = [int(n) for n in re.findall(r"<(\d+)>", prompt)]
        assert max(numbers) < 10**9
        return f"<{sum(numbers)}>"


def test_every_text_is_condensed_once(spark):
    rows = [("hot", i, p, f"<{i}> " + "x" * (i % 30)) for i in range(2500) for p in range(2)]
    rows += [(f"topic {t}", i, 0, f"<{i}>") for t in range(300) for i in range(t % 9 + 1)] + [("bad", 1, 0, "<5>"), ("bad", 2, 0, f"<{10**9}>"), ("bad", 3, 0, "x" * 40)]
    texts = spark.createDataFrame(rows, "topic string, place bigint, part int, text string")
    packed = pack_requests(texts, 50).collect()
    assert all(r["size"] <= 50 for r in packed)
    assert sum(r.held for r in packed) == len(rows)
    assert sum(len(re.findall(r"<\d+>", r.texts)) for r in packed) == len(rows) - 1
    again = "{topic}: {texts}"
    found = {r.topic: (r.result, r.error) for r in condense(texts, Sum(), template("{topic} says {texts}"), template(again), most=50).collect()}
    assert found.pop("bad")[0] is None
    expected = {}
    for topic, i, *_ in rows:
        expected[topic] = expected.get(topic, 0) + i
    expected.pop("bad")
    assert found == {t: (f"<{n}>", None) for t, n in expected.items()}
    assert condense(texts.limit(0), Sum(), template("{topic}{texts}"), template(again)).count() == 0


def test_opinions_cover_every_product(spark, data_root):
    base = f"{data_root}/odd"
    found = {r["product"]: (r.reviews, r.chunks) for r in products.product_opinion_digest(spark, base).collect()}
    rows = duckdb.sql(f"""SELECT title, count(*) FROM (SELECT * FROM '{base}/reviews.parquet' QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) = 1)
                          WHERE title IS NOT NULL AND regexp_matches(review, '[^ \\t\\r\\n]') GROUP BY title""").fetchall()
    assert {t: n for t, (n, _) in found.items()} == dict(rows)
    assert all(chunks >= reviews for reviews, chunks in found.values())


def test_longest_name_in_a_text(spark):
    names = ["desk", "desk lamp", "lamp", "a", "b", "", None, "é lamp", "lamp é"]
    texts = {1: "a desk lamp", 2: "ba", 3: "nothing of it", 4: "", 5: None, 6: "é lamp é", 7: "desks"}
    found = longest_names(spark.createDataFrame(list(texts.items()), "id int, said string"), spark.createDataFrame([(n,) for n in names * 2], "name string"), "id", "said", "name")
    assert {r.id: r.name for r in found.collect()} == {1: "desk lamp", 2: "a", 6: "lamp é", 7: "desk"}
    assert longest_names(spark.createDataFrame([], "id int, said string"), spark.createDataFrame([], "name string"), "id", "said", "name").count() == 0


def test_questions_about_a_product(spark, data_root):
    base = f"{data_root}/sf0.1"
    found = {r.query_id: r for r in products.product_question_answers(spark, base).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE TABLE cur AS SELECT * FROM '{base}/reviews.parquet' QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) = 1")
    con.execute(f"""CREATE TABLE named AS SELECT query_id, lower(title) AS product FROM '{base}/questions.parquet' JOIN (SELECT DISTINCT title FROM cur WHERE trim(title) != '')
                    ON contains(lower(query), lower(title)) QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY length(title) DESC, lower(title)) = 1""")
    assert {i: r["product"] for i, r in found.items()} == dict(con.sql("SELECT * FROM named").fetchall())
    hits = con.sql(f"""
        WITH idx AS (SELECT v.*, lower(title) AS product FROM (SELECT * FROM '{base}/review_vectors.parquet'
                       QUALIFY row_number() OVER (PARTITION BY review_id, chunk_no ORDER BY embedded_at DESC, vec_id DESC) = 1) v
                     JOIN cur USING (review_id) WHERE regexp_matches(review, '[^ \\t\\r\\n]') AND list_sum(list_transform(embedding, lambda x: x * x)) > 0
                       AND length(review) <= 3000 AND chunk_no = 0),
             q AS (SELECT DISTINCT query_id, embedding FROM '{base}/question_vectors.parquet' WHERE embedding IS NOT NULL)
        SELECT query_id, review_id, round(list_cosine_similarity(q.embedding::DOUBLE[], idx.embedding::DOUBLE[]), 6) AS score
        FROM named JOIN q USING (query_id) JOIN idx USING (product) ORDER BY query_id, score DESC, review_id""").fetchall()
    long = {r[0] for r in con.sql("SELECT DISTINCT lower(title) FROM cur WHERE length(review) > 3000").fetchall()}
    near = {}
    for query_id, review_id, _ in hits:
        near.setdefault(query_id, []).append(review_id)
    short = {i: [s.review_id for s in r.sources] for i, r in found.items() if r["product"] not in long}
    assert len(short) > 100
    assert short == {i: near.get(i, [])[:4] for i in short}
    assert all(r.error is None and r.answer for r in found.values())
