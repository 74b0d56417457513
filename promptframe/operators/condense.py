"""Condensing any number of texts into one by a tree of size-bounded requests.

Each level packs the texts of a group, in order, into requests of bounded size. The
replies are the texts of the next level, until a group has one reply. A group of any
size is cut into blocks that are packed by different tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.functions.templates import Template
from promptframe.operators.folds import fold_by_key
from promptframe.operators.inference import generate
from promptframe.session import materialize

# Full requests per block of a large group.
BLOCK_REQUESTS = 64


class Packing:
    """Texts of one block on their way into requests, which hold texts of one topic."""

    def __init__(self, most: int):
        self.most, self.texts, self.size, self.first = most, [], 0, {}

    def take(self, row: dict) -> list[dict]:
        other = self.texts and row["topic"] != self.first["topic"]
        full = self.finish() if other or self.size + len(row["text"]) > self.most else []
        if not self.texts:
            self.first = row
        self.texts.append(row["text"])
        self.size += len(row["text"])
        return full

    def finish(self) -> list[dict]:
        if not self.texts:
            return []
        row = {c: self.first[c] for c in ("topic", "place", "part")} | {"texts": "\n\n".join(self.texts), "held": len(self.texts), "size": self.size}
        self.texts, self.size = [], 0
        return [row]


def pack_requests(texts: DataFrame, most: int) -> DataFrame:
    """``topic, place, part, texts, held, size``: the texts of each topic in requests of ``most`` code points together.

    ``texts`` has ``topic, place, part, text``; ``place`` and ``part`` give the order, and a
    request has those of its first text. ``held`` and ``size`` are its texts and their code points.
    """
    blocks = texts.groupBy("topic").agg(F.ceil(F.sum(F.length("text")) / (BLOCK_REQUESTS * most)).cast("int").alias("blocks"))
    rows = texts.join(blocks, "topic").withColumn("block", F.xxhash64("topic", F.pmod(F.xxhash64("place", "part"), F.greatest("blocks", F.lit(1)))))
    columns = ["block", "topic", "place", "part", "text"]
    schema = T.StructType([*(texts.schema[c] for c in ("topic", "place", "part")), T.StructField("texts", T.StringType()),
                           T.StructField("held", T.IntegerType()), T.StructField("size", T.IntegerType())])
    # Topics come first in the order, so that two whose blocks have the same hash stay apart.
    return fold_by_key(rows, "block", ["topic", "place", "part"], columns, lambda _: Packing(most), Packing.take, Packing.finish, schema)


def condense(texts: DataFrame, chat, first: Template, further: Template, *, most: int = 3000, max_tokens: int = 128, temperature: float | None = 0.1) -> DataFrame:
    """``topic, result, error``: one text per topic, condensed from all of its texts.

    ``first`` and ``further`` are the prompts of the first and of later levels, with the
    slots ``topic`` and ``texts``. If a call fails for good, its topic has the error and no
    result. Replies longer than half a request are cut there, so that every level at least
    halves the number of texts.
    """
    done, prompt, level = [], first, texts.select("topic", F.col("place").cast("bigint").alias("place"), F.col("part").cast("bigint").alias("part"), "text")
    while True:
        requests = pack_requests(level, most).withColumn("prompt", prompt.render(topic="topic", texts="texts"))
        replies = materialize(generate(requests, "prompt", "reply", chat, max_tokens=max_tokens, temperature=temperature)
                              .select("topic", "place", "part", "reply", "error"))
        topics = materialize(replies.groupBy("topic").agg(F.count("*").alias("requests"), F.min("error").alias("error"), F.min("reply").alias("reply")))
        over = (F.col("requests") == 1) | F.col("error").isNotNull()
        done.append(topics.filter(over).select("topic", F.when(F.col("error").isNull(), F.col("reply")).alias("result"), "error"))
        open_topics = topics.filter(~over).select("topic")
        if open_topics.isEmpty():
            return reduce(DataFrame.unionByName, done)
        level = replies.join(open_topics, "topic").select("topic", "place", "part", F.substring("reply", 1, most // 2).alias("text"))
        prompt = further
