"""Predefined queries that run the library's operators and jobs with defaults on a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also take an
`out_dir`, and resume if it contains an incomplete run. A module's companion `*_sql.py` reimplements
its deterministic queries in DuckDB SQL, as an independent check.
"""
