"""Exact deduplication with two passes over a Bloom filter.

The first pass turns every text's hash into three bits of one 64-bit filter word
and keeps only bits that were set by at least two rows. The second pass tests
each row against that small filter: a row whose bits were not all set twice has
no equal, so it passes straight through. Only the possible repeats are shuffled
and grouped by SHA-256. False positives cost a little shuffling and change nothing.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space. A null text equals an empty one. Of equal texts the row
with the smallest id stays (rows without an id come last); of rows that share
that id as well, exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import WHITE_SPACE, packed, unpacked, whole_text
from promptframe.session import materialize

# Filter bits per row, and the most words a filter may have. The filter is broadcast; a word
# costs about 50 bytes there, so the bound is about 200 MB. Beyond it more rows are shuffled.
BITS_PER_ROW = 16
MAX_FILTER_WORDS = 1 << 22


def text_sha256(text: Column) -> Column:
    return F.sha2(F.regexp_replace(whole_text(text), WHITE_SPACE, " "), 256)


def _filter_words(n_rows: int) -> int:
    return min(MAX_FILTER_WORDS, 1 << max(4, (n_rows * BITS_PER_ROW // 64).bit_length()))


def _word(sha: Column, n_words: int) -> Column:
    return F.xxhash64(sha).bitwiseAND(F.lit(n_words - 1))


def _bits(sha: Column) -> Column:
    h = F.xxhash64(sha)
    return F.array_distinct(F.array(*[F.shiftrightunsigned(h, s).bitwiseAND(F.lit(63)).cast("int") for s in (40, 47, 54)]))


def repeat_filter(shas: DataFrame, n_words: int) -> DataFrame:
    """First pass: ``(word, mask)`` with the filter bits that at least two rows of ``sha`` set."""
    return (
        shas.select(_word(F.col("sha"), n_words).alias("word"), F.explode(_bits(F.col("sha"))).alias("bit"))
        .groupBy("word", "bit").count().where("count > 1")
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    )


def with_suspicion(rows: DataFrame, repeats: DataFrame, n_words: int) -> DataFrame:
    """Second pass: ``suspect`` is true where all filter bits of the row's ``sha`` were set twice."""
    own = F.aggregate(_bits(F.col("sha")), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)))
    return (
        rows.withColumn("word", _word(F.col("sha"), n_words))
        .join(F.broadcast(repeats), "word", "left")
        .withColumn("suspect", F.coalesce(F.col("mask").bitwiseAND(own) == own, F.lit(False)))
        .drop("word", "mask")
    )


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size and whether it stays.

    Returns ``key, keep_id, group_size, kept, text_sha256``. An empty table gives an empty result.
    """
    rows = materialize(docs.select(
        F.col(key).alias("id"), text_sha256(F.col(text)).alias("sha"), F.monotonically_increasing_id().alias("position"),
    ))
    n_words = _filter_words(rows.count())
    tested = with_suspicion(rows, materialize(repeat_filter(rows, n_words)), n_words)
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "position")
    suspects = tested.where("suspect").drop("suspect")
    # Written out first, so that the join below is dealt on its own and Spark can split a large group.
    groups = materialize(suspects.groupBy("sha").agg(F.min(order).alias("first"), F.count("*").alias("group_size")))
    repeated = suspects.join(groups, "sha").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("position") == F.col("first.position")).alias("kept"), "sha")
    single = tested.where("not suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    return single.unionByName(repeated).withColumnsRenamed({"id": key, "sha": "text_sha256"})


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; texts without an equal are not shuffled."""
    n_words = _filter_words(docs.count())
    repeats = materialize(repeat_filter(docs.select(text_sha256(F.col(text)).alias("sha")), n_words))
    rows = packed(docs, text_sha256(F.col(text)).alias("sha"), F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("tie"))
    tested = with_suspicion(rows, repeats, n_words)
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("tie"))
    firsts = tested.where("suspect").groupBy("sha").agg(F.min_by("row", order).alias("row")).select("row")
    return unpacked(tested.where("not suspect").select("row").unionByName(firsts), docs.columns)
