"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job or stream runs it in a fresh scratch workspace and returns its stored
output. Each ``*_sql`` module defines equivalent DuckDB SQL, which the tests use as a reference.
"""
