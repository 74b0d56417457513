"""Routing: a catalogue of destination prompts, router decisions and dispatch.

Routes are a small table (``position, name, description, prompt_template``).
Each route template has ``{input}`` slots and doubled braces for literal braces;
it is compiled once into its literal pieces, so dispatch is a join on the route
name followed by a concatenation, with no per-row template parsing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.functions.replies import trim_ascii, with_route
from promptframe.functions.templates import Template, TemplateError
from promptframe.session import ship_package

# Route tables above this many rows are joined without a broadcast hint.
BROADCAST_ROUTES_MAX = 10000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROUTES_MAX) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``; otherwise a plain join side."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def catalogue(routes: DataFrame) -> DataFrame:
    """One row: ``catalogue`` (``name: description`` lines in position order) and ``route_count``."""
    lines = F.array_sort(F.collect_list(F.struct("position", F.concat("name", F.lit(": "), "description").alias("l"))))
    return routes.agg(F.array_join(F.transform(lines, lambda x: x["l"]), "\n").alias("catalogue"),
                      F.count(F.lit(1)).alias("route_count"))


def template_pieces(text: str) -> list[str]:
    """Literal pieces between the ``{input}`` slots of a route template."""
    t = Template.parse(text)
    if any(v != "input" for v in t.variables):
        raise TemplateError(f"route template may only use {{input}}, got {t.variables}")
    pieces = [""]
    for p in t.parts:
        if isinstance(p, str):
            pieces[-1] += p
        else:
            pieces.append("")
    return pieces


@F.pandas_udf(T.ArrayType(T.StringType()))
def _pieces(templates: pd.Series) -> pd.Series:
    return templates.map(template_pieces)


def compiled_routes(routes: DataFrame) -> DataFrame:
    """``name, pieces`` with each template cut at its slots; broadcast when the table is small."""
    ship_package()
    out = routes.select(F.col("name").alias("route_name"), _pieces(F.col("prompt_template")).alias("pieces"))
    return small_side(out)


def fill_pieces(pieces: Column, value: Column) -> Column:
    """Joins the pieces with ``value`` in each slot; null ``value`` gives null."""
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.aggregate(rest, pieces[0], lambda acc, p: F.concat(acc, value, p))


def decide(decisions: DataFrame, routes: DataFrame, reply: str = "reply", query: str = "query") -> DataFrame:
    """Adds ``destination`` (a route name or null), ``route_status`` and ``next_input``.

    Status is ``matched`` for an exact route name after trimming ASCII white
    space, ``default`` for ``DEFAULT``, ``unknown`` for anything else and
    ``unparsed`` when the reply is not a JSON object with a string destination.
    A missing or unparsed ``next_inputs`` falls back to the original query.
    """
    names = small_side(routes.select(F.col("name").alias("_route")).distinct())
    x = with_route(decisions, reply).withColumn("_dest", trim_ascii(F.col("_destination")))
    x = x.join(names, x["_dest"] == names["_route"], "left")
    status = (F.when(~F.col("_parsed"), F.lit("unparsed"))
               .when(F.col("_route").isNotNull(), F.lit("matched"))
               .when(F.col("_dest") == "DEFAULT", F.lit("default"))
               .otherwise(F.lit("unknown")))
    nxt = F.when(F.col("_parsed") & F.col("_next_inputs").isNotNull(), F.col("_next_inputs")).otherwise(F.col(query))
    return (x.withColumn("route_status", status)
             .withColumn("destination", F.when(F.col("route_status") == "matched", F.col("_route")))
             .withColumn("next_input", nxt)
             .drop("_parsed", "_destination", "_next_inputs", "_dest", "_route"))


def dispatch(decided: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds ``route_name`` and ``prompt``: the chosen route's template around ``next_input``, or the input itself."""
    comp = compiled_routes(routes)
    x = decided.join(comp, decided["destination"] == comp["route_name"], "left")
    prompt = F.when(F.col("route_status") == "matched", fill_pieces(F.col("pieces"), F.col("next_input"))) \
              .otherwise(F.col("next_input"))
    return x.withColumn("prompt", prompt).drop("pieces")
