"""Positional access and carried values over large tables without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nth_row(df: DataFrame, key: str, i: int, buckets: int = 1024) -> DataFrame:
    """The row at position ``i`` (from 0) of ``key`` order; empty when out of range.

    Keys are cut into ``buckets`` equal-width ranges between the minimum and the
    maximum (a monotone bucket function), rows are counted per bucket (a small
    aggregate), and only the bucket that holds position ``i`` is sorted, with the
    offset inside it. No task holds more than one bucket's rows.
    """
    if i < 0:
        return df.limit(0)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return df.limit(0)
    width = (float(hi) - float(lo)) / buckets or 1.0
    b = F.least(F.floor((F.col(key).cast("double") - F.lit(float(lo))) / F.lit(width)), F.lit(buckets - 1))
    tagged = df.withColumn("_b", b.cast("int"))
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_b").count().collect())
    seen = 0
    for bucket, n in counts:
        if i < seen + n:
            inside = tagged.filter(F.col("_b") == bucket).drop("_b")
            return inside.orderBy(key).offset(i - seen).limit(1)
        seen += n
    return df.limit(0)


def carry_forward(df: DataFrame, key: str, order: str, column: str, output: str, block: int = 256) -> DataFrame:
    """Adds ``output``: the nearest earlier non-null ``column`` of the same ``key``, by the integer ``order``.

    Rows are ordered only within blocks of ``order``. What a block starts with comes from
    a much smaller table with one row per block, so that a key with very many rows is
    shared by many tasks. ``df`` is read twice.
    """
    rows = df.withColumn("_block", F.floor(F.col(order) / block))
    ends = rows.groupBy(key, "_block").agg(F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(key, "_block", F.last("_last", ignorenulls=True).over(before).alias("_start"))
    inside = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, [key, "_block"]).withColumn(output, F.coalesce(F.last(column, ignorenulls=True).over(inside), "_start")) \
        .select(*df.columns, output)
