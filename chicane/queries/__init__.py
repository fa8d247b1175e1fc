"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job runs it against a scratch store and returns its output. The ``.sql`` files
are independent DuckDB reference implementations of the same queries, used by the tests.
"""
