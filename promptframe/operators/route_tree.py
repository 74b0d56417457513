"""Routing with a catalogue too long for one prompt: a tree of short lists.

Routes are put in order of their names. Each list shows up to ``WIDTH`` of them, each
list above shows up to ``WIDTH`` of those lists by their first and last name, and so on
up to a single one. The model descends with one choice per level. All rows take the
same step together, so a level is one join and one call per row, however many routes
there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.replies import trim_ascii, with_route
from promptframe.functions.templates import Template
from promptframe.operators.inference import generate
from promptframe.operators.routing import small_side
from promptframe.session import materialize

WIDTH = 50


def in_order(names: DataFrame, name: str) -> DataFrame:
    """``name, place``: distinct names numbered from 0 in code point order, without sorting them in one task."""
    distinct = names.select(name).distinct()
    row = F.monotonically_increasing_id()
    ranged = materialize(distinct.repartitionByRange(name).sortWithinPartitions(name).select(
        name, F.shiftright(row, 33).alias("part"), row.bitwiseAND(F.lit((1 << 33) - 1)).alias("row")))
    held = sorted(tuple(r) for r in ranged.groupBy("part").count().collect())  # one row per partition
    before = [(part, sum(n for _, n in held[:i])) for i, (part, _) in enumerate(held)]
    starts = names.sparkSession.createDataFrame(before, "part bigint, start bigint")
    return ranged.join(F.broadcast(starts), "part").select(name, (F.col("start") + F.col("row")).alias("place"))


def route_lists(names: DataFrame, name: str, width: int = WIDTH) -> list[DataFrame]:
    """The lists of each level from the top down: ``node, entries, catalogue``.

    ``entries`` holds the names to choose from. The one at position i leads to node
    ``node * width + i`` of the next level, or is the route itself on the last one.
    """
    level = in_order(names, name).select("place", F.col(name).alias("first"), F.col(name).alias("last"), F.col(name).alias("shown"),
                                         F.lit("questions about this one").alias("about"))
    found = []
    while True:
        entry = F.struct("place", "shown", "about", "first", "last")
        grouped = level.groupBy(F.floor(F.col("place") / width).alias("node")).agg(F.array_sort(F.collect_list(entry)).alias("e"))
        lists = materialize(grouped.select(
            "node", F.col("e.shown").alias("entries"), F.array_join(F.transform("e", lambda x: F.concat(x["shown"], F.lit(": "), x["about"])), "\n").alias("catalogue"),
            F.col("e")[0]["first"].alias("first"), F.element_at("e", -1)["last"].alias("last")))
        found.insert(0, lists.select("node", "entries", "catalogue"))
        if lists.count() <= 1:
            return found
        level = lists.select(F.col("node").alias("place"), "first", "last", F.concat("first", F.lit(" ... "), "last").alias("shown"),
                             F.lit("those from the first to the second name").alias("about"))


def descend(rows: DataFrame, lists: list[DataFrame], prompt: Template, chat, key: str, query: str, width: int = WIDTH) -> DataFrame:
    """``key, route, route_status, calls`` for every row with a query, by one choice per level.

    ``prompt`` has the slots ``destinations`` and ``input``. The first reply that matches no
    entry ends the search with its status: ``default``, ``unknown`` or ``unparsed``.
    """
    at = rows.filter(F.col(query).isNotNull()).select(F.col(key).alias("key"), F.col(query).alias("input"), F.lit(0).cast("bigint").alias("node"))
    ended = []
    for calls, level in enumerate(lists, 1):
        asked = at.join(small_side(level), "node").withColumn("prompt", prompt.render(destinations="catalogue", input="input"))
        replied = with_route(generate(asked, "prompt", "reply", chat, temperature=0.0), "reply")
        choice = trim_ascii(F.col("_destination"))
        picked = F.coalesce(F.array_position("entries", choice), F.lit(0))
        status = F.when(~F.col("_parsed"), "unparsed").when(picked > 0, "matched").when(choice == "DEFAULT", "default").otherwise("unknown")
        step = materialize(replied.select("key", "input", (F.col("node") * width + picked - 1).alias("node"), choice.alias("route"), status.alias("route_status")))
        over = step if calls == len(lists) else step.filter("route_status != 'matched'")
        ended.append(over.select(F.col("key").alias(key), F.when(F.col("route_status") == "matched", F.col("route")).alias("route"), "route_status", F.lit(calls).alias("calls")))
        at = step.filter("route_status = 'matched'").select("key", "input", "node")
    return reduce(DataFrame.unionByName, ended)
