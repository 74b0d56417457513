"""Runnable jobs: each takes ``(spark, base)``, where ``base`` is the folder of the
input tables, and returns a DataFrame. Jobs with steps that write tables keep
them under the session's shared checkpoint folder.

Constants ending in ``_SQL`` are reference SQL (DuckDB dialect, one view per
input table) stating what a job returns; tests compare each job with its SQL.
"""
