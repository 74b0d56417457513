"""Review facts kept current by a stream, with one call per new revision."""

import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from promptframe.backends import ExtractorChat
from promptframe.plans.extraction import review_fact_extraction
from promptframe.streaming.facts import stream_review_facts

# Backends defined here travel to the workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Counted(ExtractorChat):
    cache_key = "counted"

    def __init__(self, log):
        self.log = log

    def generate(self, prompt, max_tokens=None, temperature=None):
        with open(self.log, "a") as f:
            f.write("call\n")
        return super().generate(prompt)

    def calls(self):
        with open(self.log) as f:
            return len(f.readlines())


def test_facts_of_any_split_equal_the_batch_job(spark, data_root, scratch):
    base, chat = f"{data_root}/sf0.01", Counted(f"{scratch}/log")
    reviews = pq.read_table(f"{base}/reviews.parquet")
    rows = list(range(len(reviews)))
    random.Random(2).shuffle(rows)
    size = -(-len(rows) // 3)
    for n in range(3):
        pq.write_table(reviews.take(pa.array(rows[n * size:(n + 1) * size] + rows[:30])), f"{scratch}/reviews-{n}.parquet")
        found = stream_review_facts(spark, scratch, chat)
    columns = ["review_id", "gift", "delivery_days", "price_value", "parse_error", "reply"]
    expected = [r for r in review_fact_extraction(spark, base).select(*columns).collect() if r.reply is not None]
    assert sorted(map(repr, found.select(*columns).collect())) == sorted(map(repr, expected))
    latest = {}
    for review, at in zip(reviews["review_id"].to_pylist(), reviews["updated_at"].to_pylist()):
        latest[review] = max(at, latest.get(review, at))
    assert all(r.updated_at.timestamp() == latest[r.review_id].timestamp() for r in found.select("review_id", "updated_at").collect())
    revisions = {(r["review_id"], r["updated_at"]) for r in reviews.to_pylist() if r["review"] is not None}
    calls = chat.calls()
    assert len(expected) <= calls <= len(revisions)
    assert stream_review_facts(spark, scratch, chat).count() == len(expected) and chat.calls() == calls
