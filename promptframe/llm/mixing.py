"""Mixing sources to target weights by systematic sampling.

Every source gets a target size by weight, never above ``cap`` times its own
size; what a capped source cannot take is shared again by weight among the rest.
A document of a source is then expected ``target / source size`` times. The
expected copies are summed along the source's documents, one random offset per
source is added, and a document is taken once for every integer its stretch of
the sum crosses. Documents follow each other by size, so that the words taken
stay close to the target.

The running sum has two levels: documents are counted per small cell of a source
(size class and hash block), cells are summed within their source, and only rows
of one cell are numbered together. A source with most of the rows is spread
over thousands of cells.

A null or blank text has size 0 and can be taken, but adds nothing. Documents
without a source form a source of their own, which comes last. The offset is a
hash of the source and the seed, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.common import packed, unpacked, whole_text
from promptframe.session import materialize

CELL = ["source", "no_source", "size_class", "block"]
BLOCKS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source, no_source, source_size``).

    Weights repeat along the sources in code point order. Together the targets
    are ``share`` times all sizes. The level of a unit of weight is the highest
    one reached while sources are capped in the order in which they fill up.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy("no_source", "source")
    filled = Window.orderBy("fills_at", "no_source", "source").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("n", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(filled), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "no_source", "source_size", "target")
    )


def with_copies(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", tie: Column | None = None,
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: float = 2.0, seed: int = 42) -> DataFrame:
    """``row`` (the whole document), ``size``, ``source_size``, ``target`` and ``copies`` of every document."""
    rows = packed(
        docs,
        F.coalesce(F.col(source), F.lit("")).alias("source"), F.col(source).isNull().alias("no_source"),
        size.alias("size"), F.col(key).alias("id"), (F.lit(0) if tie is None else tie).alias("tie"),
    ).withColumns({
        "size_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
        "block": F.pmod(F.xxhash64("id", "tie"), F.lit(BLOCKS)).cast("int"),
    })
    cells = materialize(rows.groupBy(*CELL).agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    targets = source_targets(
        cells.groupBy("source", "no_source").agg(F.sum("words").alias("source_size")), weights, share, cap)
    before = Window.partitionBy("source", "no_source").orderBy("size_class", "block").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).select(*CELL, "before") \
        .join(targets, ["source", "no_source"])
    number = F.col("before") + F.row_number().over(Window.partitionBy(*CELL).orderBy("size", "id", "tie"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(float(share)))
    offset = F.pmod(F.xxhash64("source", "no_source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(F.col("number") * F.col("expected") + F.col("offset")) \
        - F.floor((F.col("number") - 1) * F.col("expected") + F.col("offset"))
    return (
        rows.join(placed, CELL)
        .withColumns({"number": number, "expected": expected, "offset": offset})
        .select("row", "size", "source_size", "target", F.least(crossed, F.ceil("expected")).alias("copies"))
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **shares) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with its own columns."""
    taken = with_copies(docs, word_count(F.col(text)), source, key, F.xxhash64(F.col(text)), **shares)
    return unpacked(taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))), docs.columns)
