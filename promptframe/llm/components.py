"""Connected components of a large graph by alternating star operations.

Every round first links each node's larger neighbours to its smallest neighbour
and then its smaller ones. Components shrink to stars around their smallest node
within a few rounds. Only links are shuffled; none are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``node, near``) but the roots, the smallest of their component."""
    links = materialize(links.where("node != near").select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        outer = materialize(both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        least = outer.groupBy("node").agg(F.min("near").alias("least"))
        inner = outer.join(least, "node").where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        links = materialize(inner.unionByName(least.withColumnRenamed("least", "near")).distinct())
        before, now = now, _state(links)
    return links.withColumnRenamed("near", "root")
