"""Finding which of many names a text contains.

Names and texts are cut into blocks of bounded size. Where a block of names meets a
block of texts, an Aho-Corasick automaton of the names reads every text once,
however many names there are, and keeps the longest one it finds.
"""

from __future__ import annotations

import math

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.operators.inference import call_tasks
from promptframe.session import ship_package

NAMES_PER_BLOCK, TEXTS_PER_BLOCK = 200_000, 20_000


def longest_in(texts: list[str], names: list[str]) -> list[str | None]:
    """For each text the longest name that occurs in it; of equally long ones the first in code point order."""
    automaton = ahocorasick.Automaton()
    for name in names:
        automaton.add_word(name, name)
    if not len(automaton):
        return [None] * len(texts)
    automaton.make_automaton()
    return [min((name for _, name in automaton.iter(text)), key=lambda n: (-len(n), n), default=None) for text in texts]


def longest_names(texts: DataFrame, names: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """``key, name`` for every row of ``texts`` whose text contains a name, compared exactly.

    ``key`` tells the texts apart. Null and empty texts and names match nothing.
    """
    ship_package(texts.sparkSession)
    names = names.select(F.col(name).alias("name")).filter("name != ''").distinct()
    texts = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text != ''")
    name_blocks = max(1, math.ceil(names.count() / NAMES_PER_BLOCK))
    text_blocks = max(call_tasks(texts.sparkSession), math.ceil(texts.count() / TEXTS_PER_BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    names = names.select("name", own("name", name_blocks).alias("names"), each(text_blocks).alias("texts"))
    texts = texts.select("key", "text", each(name_blocks).alias("names"), own("key", text_blocks).alias("texts"))

    def match(known: pd.DataFrame, read: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"key": read["key"], "name": longest_in(read["text"].tolist(), known["name"].tolist())}, dtype=object)
        return found[found["name"].notna()]

    key_type = texts.schema["key"].dataType.simpleString()
    found = names.groupBy("names", "texts").cogroup(texts.groupBy("names", "texts")).applyInPandas(match, f"key {key_type}, name string")
    best = F.min(F.struct((-F.length("name")).alias("shorter"), "name")).alias("best")
    return found.groupBy("key").agg(best).select(F.col("key").alias(key), F.col("best.name").alias(name))
