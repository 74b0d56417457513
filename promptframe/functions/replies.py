"""Parsing model replies into typed columns, with an error code per row.

The body of a reply is the content of its first code fence (three backticks, an
optional tag up to the line end, text up to the next three backticks), or the
whole reply when it has no fence. The body must be exactly one strict JSON
object: Python literals, single quotes, truncated text and anything behind the
object are rejected. Fields are read from the parsed ``VARIANT`` with their
JSON types checked, so ``"3"`` can be accepted while ``2.7`` or ``"soon"`` is not.
Everything is a column expression: no Python runs per row.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE_PATTERN = r"(?s)```[^\n`]*\n(.*?)```"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def reply_body(reply: Column) -> Column:
    """First fenced block's content, else the whole reply."""
    return F.when(reply.rlike(FENCE_PATTERN), F.regexp_extract(reply, FENCE_PATTERN, 1)).otherwise(reply)


def field(v: Column, name: str) -> Column:
    """The field as VARIANT; SQL null when the key is absent (a JSON null stays a variant null)."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return F.try_variant_get(v, f"$.{name}", "variant")
    # Paths cannot hold every name, such as one with both kinds of quotes.
    return F.try_element_at(F.try_variant_get(v, "$", "map<string,variant>"), F.lit(name))


def vtype(x: Column) -> Column:
    return F.schema_of_variant(x)


_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def as_bool(x: Column) -> Column:
    """A boolean for JSON true/false or the strings true/false in any case, else null."""
    s = F.lower(F.try_variant_get(x, "$", "string"))
    return (F.when(vtype(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
             .when((vtype(x) == "STRING") & s.isin("true", "false"), s == "true"))


def as_int(x: Column) -> Column:
    """An int for a JSON integer or a string of optional sign and digits, else null."""
    s = F.try_variant_get(x, "$", "string")
    from_string = F.when((vtype(x) == "STRING") & s.rlike(r"^[+-]?[0-9]+\z"),
                         F.regexp_replace(s, r"^\+", "").try_cast("bigint"))
    val = F.coalesce(F.when(vtype(x).isin(*_INT_TYPES), F.try_variant_get(x, "$", "bigint")), from_string)
    return F.when(val.between(INT_MIN, INT_MAX), val.cast("int"))


def as_number(x: Column) -> Column:
    """A double for any JSON number or a string that holds one, else null."""
    numeric = vtype(x).startswith("DECIMAL") | vtype(x).isin(*_INT_TYPES, "DOUBLE", "FLOAT")
    s = F.try_variant_get(x, "$", "string")
    return F.when(numeric | (vtype(x) == "STRING") & s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), s.try_cast("double"))


def as_string(x: Column) -> Column:
    """A JSON string as it is, else null."""
    return F.when(vtype(x) == "STRING", F.try_variant_get(x, "$", "string"))


def as_string_array(x: Column) -> Column:
    """An array of strings, a lone string made a one-element array, else null."""
    arr = F.try_variant_get(x, "$", "array<string>")
    is_arr = vtype(x).isin("ARRAY<STRING>", "ARRAY<VOID>")
    ok_arr = F.when(is_arr & F.forall(arr, lambda e: e.isNotNull()), arr)
    return F.when(vtype(x) == "STRING", F.array(F.try_variant_get(x, "$", "string"))).otherwise(ok_arr)


def trim_ascii(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$", "")


def _staged_object(df, reply: str, prefix: str):
    """Adds ``<prefix>v``: the strict JSON object of a reply, in separate projections.

    The parser stops after the first value, so a body with anything behind its
    object would pass. Such a body cannot be parsed as an array's only element or
    as a field's value, which is how it is found out. Each stage references the
    previous one's column, so that the optimizer keeps the parse as a single evaluation.
    """
    b, raw, v = f"{prefix}body", f"{prefix}raw", f"{prefix}v"
    d = df.withColumn(b, reply_body(F.col(reply)))
    d = d.withColumn(raw, F.try_parse_json(F.concat(F.lit('{"v":'), F.col(b), F.lit("}"))))
    alone = F.try_parse_json(F.concat(F.lit("["), F.col(b), F.lit("]"))).isNotNull()
    whole = F.try_variant_get(F.col(raw), "$.v", "variant")
    d = d.withColumn(v, F.when(alone & F.schema_of_variant(whole).startswith("OBJECT"), whole))
    return d.drop(b, raw)


def list_items(reply) -> Column:
    """The different items of a reply that lists one per line, without bullets and numbers; "none" is no item."""
    lines = F.transform(F.split(reply, "\n"), lambda line: trim_ascii(F.regexp_replace(line, r"^\s*([-*\u2022]|\d+[.)])\s+", "")))
    return F.array_distinct(F.filter(lines, lambda item: (item != "") & ~F.lower(item).isin("none", "none.")))


# Readers of the declared kinds: each gives the typed value, or null where the JSON value is of another type.
READERS = {"boolean": as_bool, "integer": as_int, "int": as_int, "number": as_number, "string": as_string,
           "array of strings": as_string_array, "array<string>": as_string_array}

REVIEW_FACTS = (("gift", "boolean"), ("delivery_days", "integer"), ("price_value", "array of strings"))


def with_extraction(df, reply: str = "reply", fields=REVIEW_FACTS):
    """Adds a typed column for each declared field, and ``parse_error``, parsed from the ``reply`` column.

    ``fields`` holds ``(name, kind, ...)`` with a kind of ``READERS``. Codes, checked in
    order: ``invalid_json``, ``missing_key``, ``bad_type``. Typed columns are null
    whenever a code is set.
    """
    p = "__x_"
    d = _staged_object(df, reply, p)
    v = F.col(f"{p}v")
    d = d.withColumns({f"{p}f{i}": field(v, name) for i, (name, *_) in enumerate(fields)})
    d = d.withColumns({f"{p}t{i}": READERS[kind](F.col(f"{p}f{i}")) for i, (_, kind, *_) in enumerate(fields)})
    any_null = lambda stage: reduce(or_, [F.col(f"{p}{stage}{i}").isNull() for i in range(len(fields))])
    d = d.withColumn("parse_error", F.when(v.isNull(), F.lit("invalid_json")).when(any_null("f"), F.lit("missing_key"))
                     .when(any_null("t"), F.lit("bad_type")))
    d = d.withColumns({name: F.when(F.col("parse_error").isNull(), F.col(f"{p}t{i}")) for i, (name, *_) in enumerate(fields)})
    return d.drop(*[c for c in d.columns if c.startswith(p)])


def with_route(df, reply: str = "reply"):
    """Adds ``_destination``, ``_next_inputs`` and ``_parsed`` read from a router reply column."""
    p = "__r_"
    d = _staged_object(df, reply, p)
    v = F.col(f"{p}v")
    d = d.withColumn(f"{p}d", field(v, "destination")).withColumn(f"{p}n", field(v, "next_inputs"))
    dd, n = F.col(f"{p}d"), F.col(f"{p}n")
    d = d.withColumn("_parsed", F.coalesce(v.isNotNull() & dd.isNotNull() & (vtype(dd) == "STRING"), F.lit(False)))
    d = d.withColumn("_destination", F.when(F.col("_parsed"), F.try_variant_get(dd, "$", "string")))
    d = d.withColumn("_next_inputs", F.when(F.col("_parsed") & n.isNotNull() & (vtype(n) == "STRING"),
                                            F.try_variant_get(n, "$", "string")))
    return d.drop(*[c for c in d.columns if c.startswith(p)])
