"""Model calls: one call per non-null row, per-row errors, chains that stop at the first failure."""

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from promptframe import backends
from promptframe.backends import FlakyChat, md5_hex
from promptframe.operators.inference import generate

# Backends defined here travel to the workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Counting:
    """Fingerprint replies that count calls in a Spark accumulator."""

    def __init__(self, acc, fail_on=None):
        self.acc = acc
        self.fail_on = fail_on

    def generate(self, prompt, max_tokens=None, temperature=None):
        self.acc.add(1)
        if self.fail_on and self.fail_on in prompt:
            raise RuntimeError("refused")
        return md5_hex(prompt)


def test_one_call_per_non_null_row(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.range(100).select("id", F.when(F.col("id") % 10 == 0, None).otherwise(F.col("id").cast("string"))
                                 .alias("p"))
    out = generate(df, "p", "reply", Counting(acc), retries=0)
    out.filter(F.col("reply").isNotNull()).write.format("noop").mode("overwrite").save()
    assert acc.value == 90


def test_filter_before_inference_limits_calls(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.range(100).select("id", F.col("id").cast("string").alias("p"))
    out = generate(df.filter("id < 10"), "p", "reply", Counting(acc), retries=0)
    out.select("reply").write.format("noop").mode("overwrite").save()
    assert acc.value == 10


def test_unused_reply_makes_no_call(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.range(20).select(F.col("id").cast("string").alias("p"))
    assert generate(df, "p", "reply", Counting(acc)).count() == 20
    assert acc.value == 0


def test_errors_stay_on_their_row(spark):
    # Made-up prompts; the backend refuses the one holding the marker.
    df = spark.createDataFrame([(1, "ok"), (2, "please FAIL"), (3, None)], "id int, p string")
    rows = {r["id"]: r for r in generate(df, "p", "reply", FlakyChat("FAIL"), retries=1).collect()}
    assert rows[1]["reply"] == md5_hex("ok") and rows[1]["error"] is None
    assert rows[2]["reply"] is None and "FAIL" in rows[2]["error"]
    assert rows[3]["reply"] is None and rows[3]["error"] is None


class Refuses:
    def generate(self, prompt, max_tokens=None, temperature=None):
        raise RuntimeError("router down")


def test_router_failure_nulls_the_rest(spark, data_root):
    from promptframe.plans.routing import subject_routed_answers

    rows = subject_routed_answers(spark, f"{data_root}/sf0.001", chat=Refuses()).collect()
    assert rows and all(r["route_status"] is None and r["prompt"] is None and r["answer"] is None
                        and "router down" in r["error"] for r in rows)


def test_requests_reach_the_backend_as_they_are(spark, scratch):
    from promptframe.backends import MessageChat, md5_hex
    from promptframe.plans.retrieval import complete_generate

    # Made-up questions for the test.
    spark.createDataFrame([(1, "one"), (2, None)], "query_id long, query string").write.parquet(f"{scratch}/questions.parquet")
    rows = {r.query_id: r.completion for r in complete_generate(spark, scratch, MessageChat()).collect()}
    assert rows == {1: f"user:{md5_hex('one')}", 2: None}

    def own_request(questions):
        return questions.where("query is not null").selectExpr("query_id", "query AS prompt", "7 AS max_tokens", "0.5 AS top_p")

    rows = {r.query_id: r.completion for r in complete_generate(spark, scratch, RequestEcho(), own_request).collect()}
    assert rows == {1: "max_tokens=7 prompt=one top_p=0.5", 2: None}


class RequestEcho:
    def complete(self, request):
        return " ".join(f"{k}={request[k]}" for k in sorted(request))


def test_null_request_fields_reach_the_model(spark, data_root):
    from promptframe.plans import memory, retrieval

    adapter = lambda log: log.select("conv_id", "turn", F.lit(None).cast("string").alias("first"), F.lit(5).alias("max_tokens")).limit(3)
    rows = memory.pending_turn_chat(spark, f"{data_root}/sf0.001", RequestEcho(), adapter).collect()
    assert [r.reply for r in rows] == ["first=None max_tokens=5"] * 3
    adapter = lambda q: q.select("query_id", F.lit(None).cast("string").alias("stop"), F.lit("x").alias("prompt"))
    assert {r.completion for r in retrieval.complete_generate(spark, f"{data_root}/sf0.001", RequestEcho(), adapter).collect()} == {"prompt=x stop=None"}


def test_long_batches_are_answered_in_parts(spark):
    from promptframe.backends import FlakyChat, md5_hex
    from promptframe.operators import inference

    n = 2 * inference.PROMPTS_AT_ONCE * inference.call_tasks(spark)
    prompts = spark.range(n).selectExpr("id", "CASE WHEN id % 7 > 0 THEN concat(if(id % 11 = 0, 'FAIL', 'p'), id) END AS prompt")
    for r in inference.generate(prompts, "prompt", "reply", FlakyChat(), retries=0).collect():
        failed = r.id % 7 > 0 and r.id % 11 == 0
        assert r.reply == (None if failed or not r.id % 7 else md5_hex(f"p{r.id}"))
        assert (r.error is not None) == failed


def test_offline_embedder_hashes_a_word_once():
    backends.word_hash.cache_clear()
    vector = backends.HashedEmbedder(8).embed("good kettle good good kettle")
    assert vector == [3.0 * (backends.h("good") % 8 == i) + 2.0 * (backends.h("kettle") % 8 == i) for i in range(8)]
    assert backends.word_hash.cache_info().misses == 2
