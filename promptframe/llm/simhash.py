"""SimHash near-deduplication with exact, tiled comparison of fingerprints.

A text is lower-cased (A-Z), cut into words at ASCII white space and hashed in
overlapping shingles of words. A fingerprint bit is set when it is set in more
than half of the shingles' hashes. Two texts are near copies when their
fingerprints differ in at most ``radius`` bits; chains of near copies form a group.

Distinct fingerprints are compared exactly, by exclusive-or and bit count in
numpy, but never all with all:

* Fingerprints within the radius agree in at least one of ``radius + 1`` bands of
  bits, so only those that share a band meet.
* Where many share one, they are tiled by their number of set bits, and tile
  pairs whose bit counts differ by more than the radius are skipped.

A tile pair returns one link per fingerprint at most, to the smallest one it
reaches there; a group of any size never turns into all its pairs.

Texts with fewer words than a shingle are hashed whole. Null, empty and blank
texts have fingerprint zero and are linked like any other. A group is named by
its smallest id; rows without an id join groups but name one only if no row of it has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import packed, unpacked, whole_text
from promptframe.llm.components import components
from promptframe.session import materialize, ship_package

SEED = 42
TILE = 1024
# Rows of grouped documents that may be broadcast (about 50 bytes each).
MOST_BROADCAST_ROWS = 1_000_000


def text_fingerprint(text: str, shingle: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in range(0, n, 255 * 256):  # sums of 255 bits fit a byte
        own = hashes[part:part + 255 * 256]
        bits = np.zeros((-(-len(own) // 255) * 255, 64), np.uint8)
        bits[:len(own)] = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(whole_text(text))


def _linked(prints: np.ndarray, tiles: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one that it reaches among those of its own tile pair; ``tiles`` is sorted."""
    first = np.arange(len(prints))
    for shift in range(1, len(prints)):
        same = tiles[shift:] == tiles[:-shift]
        if not same.any():
            break
        near = np.flatnonzero(same & (np.bitwise_count((prints[shift:] ^ prints[:-shift]).view(np.uint64)) <= radius))
        a, b = first[near], first[near + shift]
        while len(a) and (a != b).any():
            np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
            while (first != first[first]).any():
                first = first[first]
            a, b = first[a], first[b]
    return first


def _compared(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of whole tile pairs; the last one of a batch waits for the next batch."""
    def links(tiles: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = _linked(prints, tiles, radius)
        own = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(prints[own]), pa.array(prints[first[own]])], ["node", "near"])

    tiles, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        tiles = np.r_[tiles, batch.column("tiles").to_numpy()]
        prints = np.r_[prints, batch.column("print").to_numpy()]
        whole = np.searchsorted(tiles, tiles[-1]) if len(tiles) else 0
        yield links(tiles[:whole], prints[:whole])
        tiles, prints = tiles[whole:], prints[whole:]
    yield links(tiles, prints)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``node, near``: links that connect all distinct fingerprints ``print`` within ``radius`` bits of each other."""
    width = 64 // (radius + 1)
    cuts = [(i * width, (64 if i == radius else (i + 1) * width) - i * width) for i in range(radius + 1)]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << n) - 1)).alias("value"))
                      for i, (start, n) in enumerate(cuts)])
    banded = prints.select("print", F.bit_count("print").alias("ones"), F.inline(bands))
    shared = banded.groupBy("band", "value", "ones").agg(F.count("*").alias("n")) \
        .groupBy("band", "value").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("ones", F.ceil(F.col("n") / TILE)))).alias("tiles")) \
        .where("total > 1")
    own = F.struct(F.col("ones").alias("ones"), F.pmod(F.xxhash64("print"), F.try_element_at("tiles", "ones")).alias("part"))
    others = F.flatten(F.transform(
        F.sequence(F.col("ones") - radius, F.col("ones") + radius),
        lambda ones: F.transform(
            F.sequence(F.lit(1).cast("long"), F.coalesce(F.try_element_at("tiles", ones), F.lit(0))),
            lambda part: F.struct(ones.alias("ones"), (part - 1).alias("part")))))
    others = F.filter(others, lambda t: F.map_contains_key("tiles", t["ones"]))
    pairs = F.when(F.col("total") <= TILE, F.array(F.xxhash64("band", "value"))).otherwise(
        F.transform(others, lambda t: F.xxhash64("band", "value", F.least(own, t), F.greatest(own, t))))
    met = banded.join(shared, ["band", "value"]).select("print", F.explode(pairs).alias("tiles"))
    return met.repartition("tiles").sortWithinPartitions("tiles") \
        .mapInArrow(lambda batches: _compared(batches, radius), "node bigint, near bigint")


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``id, text_hash, print, component`` of every document; ``component`` is the smallest id it is linked to."""
    ship_package(docs.sparkSession)
    rows = materialize(docs.select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"), fingerprint(F.col(text), shingle).alias("print")))
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("smallest")))
    roots = components(near_links(prints.select("print"), radius))
    rooted = materialize(prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
                         .select("print", "smallest", F.coalesce("root", "print").alias("root")))
    named = materialize(rooted.groupBy("root").agg(F.min("smallest").alias("component")))
    return rows.join(materialize(rooted.join(named, "root").select("print", "root", "component")), "print")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest id, and all documents without near copies.

    Documents come with all their columns. Only those that have near copies are shuffled.
    """
    groups = materialize(near_groups(docs, key, text, shingle, radius))
    large = groups.groupBy("root").count().where("count > 1").select("root")
    grouped = materialize(groups.join(large, "root").select("id", "text_hash", "root").distinct())
    if grouped.count() <= MOST_BROADCAST_ROWS:
        grouped = F.broadcast(grouped)
    rows = packed(docs, F.col(key).alias("own_id"), F.xxhash64(F.col(text)).alias("own_hash"))
    found = rows.join(grouped, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    order = F.struct(F.col("own_id").isNull(), F.col("own_id"), F.col("own_hash"))
    firsts = found.where("root is not null").groupBy("root").agg(F.min_by("row", order).alias("row")).select("row")
    return unpacked(found.where("root is null").select("row").unionByName(firsts), docs.columns)
