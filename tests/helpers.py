"""Comparison helpers for tests: DuckDB views over a table folder and multiset equality."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

from promptframe.sources.tables import SCHEMAS

TABLES = ["reviews", "review_vectors", "questions", "question_vectors", "chat_messages", "saved_exchanges",
          "model_replies", "rewrite_requests", "routes"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(repr(norm(tuple(r))) for r in rows)


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    rows = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    if cols != df.columns:
        return False, f"columns {df.columns} vs {cols}"
    a, b = bag(rows), bag(res.fetchall())
    if a != b:
        return False, f"spark-only {list((a - b).items())[:2]} sql-only {list((b - a).items())[:2]}"
    return True, ""


def save_tables(spark, folder: str, **tables) -> str:
    """Writes rows given as tuples to input tables of their declared schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
