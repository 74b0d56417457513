"""Common themes of any number of phrases, named and assigned by a model.

Themes are named in levels: requests of bounded size hold all phrases, their replies are
the phrases of the next level, and the last level has one request. Then every phrase is
filed under one of the themes, many phrases to a request.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.replies import list_items
from promptframe.functions.templates import template
from promptframe.operators.inference import call_tasks, generate
from promptframe.session import materialize, ship_package

NAME_PROMPT = template("Name at most {number} common themes of these phrases, one per line:\n\n{phrases}")
FILE_PROMPT = template("Choose the theme that fits each phrase best. Reply with one line per phrase: "
                       "its number, a colon and the number of the theme.\n\nThemes:\n{themes}\n\nPhrases:\n{phrases}")

# The theme of phrases that the model placed under none.
OTHER = "other"
# Themes that a request names before the last level, and the part of a request that they may fill
# together. With less than half, every level has fewer requests than the one before.
THEMES_A_REQUEST, FILLED = 20, 0.4
# Full requests that one task puts together, unless there are too few tasks.
TASK_REQUESTS = 64


def in_requests(phrases: DataFrame, most: int) -> DataFrame:
    """``phrases array<string>``: every ``phrase`` in one row, and at most ``most`` code points in each.

    A longer phrase has a row to itself.
    """
    ship_package()
    size = phrases.agg(F.sum(F.length("phrase"))).first()[0] or 0
    tasks = min(call_tasks(phrases.sparkSession), math.ceil(size / (TASK_REQUESTS * most))) or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for phrase in batch["phrase"]:
                if held and size + len(phrase) > most:
                    yield pd.DataFrame({"phrases": [held]})
                    held, size = [], 0
                held.append(phrase)
                size += len(phrase)
        if held:
            yield pd.DataFrame({"phrases": [held]})

    return phrases.select("phrase").repartition(tasks, "phrase").sortWithinPartitions("phrase").mapInPandas(pack, "phrases array<string>")


def _shown(most: int) -> Column:
    return F.transform("phrases", lambda p: F.substring(p, 1, most))


def common_themes(phrases: DataFrame, chat, number: int = 50, most: int = 3000) -> list[str]:
    """At most ``number`` themes, ``OTHER`` not counted, that rest on all of ``phrase``.

    A request that fails for good names no themes; the others still count.
    """
    while True:
        requests = materialize(in_requests(phrases, most))
        last = requests.count() <= 1
        wanted = number if last else min(number, THEMES_A_REQUEST)
        prompt = NAME_PROMPT.bind(number=str(wanted)).render(phrases=F.array_join(_shown(most), "\n"))
        replies = generate(requests.withColumn("prompt", prompt), "prompt", "reply", chat, temperature=0.1)
        name = F.substring("name", 1, int(FILLED * most / THEMES_A_REQUEST))
        phrases = materialize(replies.select(F.explode(F.slice(list_items(F.col("reply")), 1, wanted)).alias("name"))
                              .select(name.alias("phrase")).filter(F.col("phrase") != OTHER).distinct())
        if last:
            return sorted(row.phrase for row in phrases.collect())


def file_under(phrases: DataFrame, themes: list[str], chat, most: int = 3000) -> DataFrame:
    """``phrase, theme``: one theme for each ``phrase``; ``OTHER`` where the reply has none for it."""
    if not themes:
        return phrases.select("phrase", F.lit(OTHER).alias("theme"))
    numbered = F.array_join(F.transform(_shown(most), lambda p, i: F.concat((i + 1).cast("string"), F.lit(". "), p)), "\n")
    prompt = FILE_PROMPT.bind(themes="\n".join(f"{n}. {t}" for n, t in enumerate(themes, 1))).render(phrases=numbered)
    replies = generate(in_requests(phrases, most).withColumn("prompt", prompt), "prompt", "reply", chat, temperature=0.1)
    line = r"(?m)^\s*(\d+)\s*[:.)]\s*(\d+)"
    part = lambda group: F.regexp_extract_all("reply", F.lit(line), F.lit(group))
    choices = replies.withColumn("choices", F.arrays_zip(part(1).alias("phrase"), part(2).alias("theme")))
    single = choices.select("choices", F.posexplode("phrases").alias("place", "phrase"))
    own = F.get(F.filter("choices", lambda c: c["phrase"] == (F.col("place") + 1).cast("string")), F.lit(0))["theme"]
    theme = F.get(F.array(*[F.lit(t) for t in themes]), own.try_cast("int") - 1)
    return single.select("phrase", F.coalesce(theme, F.lit(OTHER)).alias("theme"))
