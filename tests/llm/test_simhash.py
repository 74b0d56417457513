import random

import pytest
import xxhash
from pyspark.sql import functions as F

from promptframe.llm import simhash


def _plain(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    label = list(range(len(prints)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                a_, b_ = sorted((find(i), find(j)))
                label[b_] = a_
    return [find(i) for i in range(len(prints))]


def _flipped(r, value, most):
    for bit in r.sample(range(64), r.randint(0, most)):
        value ^= 1 << bit
    return value


@pytest.mark.parametrize("text", ["", " \t", "One", "one TWO", "a b c", "É É x\u00a0y z É", "a b c d " * 3000, None])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text or "", 3) % 2**64 == _plain(text)


@pytest.mark.parametrize("tile", [4, 1024])
def test_links_connect_exactly_what_is_within_the_radius(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    r = random.Random(3)
    centres = [r.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    prints = list({_flipped(r, r.choice(centres), 4) for _ in range(600)})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print bigint"), 2)
    root = dict(simhash.components(links).select("node", "root").collect())
    groups = {}
    for own, plain in zip((root.get(p, p) for p in signed), _components(prints, 2)):
        groups.setdefault(own, set()).add(plain)
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len(set(_components(prints, 2)))


SCHEMA = "doc_id bigint, text string, print int, root string, component int"


def test_groups_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [(4, base), (2, base + " more"), (9, "Other text " * 9), (None, "x y z"), (7, "x y  z"), (7, "x y z"), (5, None), (6, " ")]
    docs = spark.createDataFrame([(*t, 1, "r", 2) for t in texts], SCHEMA)
    found = simhash.near_groups(docs).select("id", "component").collect()
    near = (simhash.text_fingerprint(texts[0][1], 3) ^ simhash.text_fingerprint(texts[1][1], 3)).bit_count() <= 2
    expected = [(None, 7), (2, 2), (4, 2 if near else 4), (5, 5), (6, 5), (7, 7), (7, 7), (9, 9)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected})


def test_large_group_and_empty_table(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text again").alias("text"))
    assert simhash.near_groups(docs).select("component").distinct().collect() == [(0,)]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0
