"""Keys are packed into tasks by their number of rows."""

import random

from pyspark.sql import functions as F

from promptframe.operators.folds import balanced, pack_keys


def test_no_task_has_much_more_than_its_share_or_one_key(spark):
    r = random.Random(2)
    lengths = [3000, 900, 900, *(r.randint(1, 40) for _ in range(600))]
    rows = [(k, i) for k, n in enumerate(lengths) for i in range(n)]
    df = spark.createDataFrame(rows, "conv_id int, turn int").repartition(3)
    found = balanced(df, "conv_id", 8).withColumn("task", F.spark_partition_id())
    assert found.drop("task").columns == df.columns
    assert found.groupBy("conv_id").agg(F.count_distinct("task").alias("n")).filter("n > 1").count() == 0
    held = sorted((x[0] for x in found.groupBy("task").count().select("count").collect()), reverse=True)
    assert sum(held) == len(rows) and len(held) == 8
    assert held[0] == 3000  # the longest key has a task of its own
    assert held[1] < 1.25 * (len(rows) - 3000) / 7
    assert balanced(df.limit(0), "conv_id", 8).count() == 0


def test_longest_keys_are_placed_first():
    placed, slots = pack_keys([(1, 50), (2, 30), (3, 30), (4, 10)], 240, 3)
    assert placed == {1: 0, 3: 1, 2: 2, 4: 1} or placed == {1: 0, 3: 1, 2: 2, 4: 2}
    share = [slots.count(t) for t in range(3)]
    assert len(slots) == 96 and share[0] < share[1] or share[0] < share[2]
    assert pack_keys([], 0, 2) == ({}, [0] * 32 + [1] * 32)
