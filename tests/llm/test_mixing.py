import random

import pytest
from pyspark.sql import functions as F

from promptframe.llm import mixing


def _targets(sizes, weights, share, cap):
    """Shares by weight, capped and shared again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > cap * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = cap * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(7)
    rows = [(i, " ".join(["w"] * r.choice([1, 5, 20, 300])), r.choice(["a", "a", "a", "b", "c", "d", "é", "", None]), i) for i in range(3000)]
    rows += [(None, None, "b", 1), (5, "", None, 1), (6, "x " * 20_000, "c", 1)] + [(7, "same words here", "a", 1)] * 500
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, target int")


def _copies(docs):
    return mixing.with_copies(docs, mixing.word_count(F.col("text")), tie=F.xxhash64("text")) \
        .select("row.doc_id", "row.source", "size", "source_size", "target", "copies")


def test_targets_and_words_taken(docs):
    rows = _copies(docs).collect()
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        largest[r.source] = max(largest.get(r.source, 0), r["size"])
        assert 0 <= r.copies <= 2
    expected = _targets(sizes, (3, 1, 2), 1.5, 2.0)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= largest[source] + 0.02 * sizes[source]


def test_reruns_agree_however_rows_are_dealt(docs):
    assert sorted(map(str, _copies(docs).collect())) == sorted(map(str, _copies(docs.repartition(7)).collect()))


def test_mixed_rows_keep_their_columns(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == _copies(docs).agg(F.sum("copies")).first()[0]


def test_empty_table(docs):
    assert mixing.mix(docs.limit(0)).count() == 0
