"""Predefined jobs over a directory of Parquet tables with the standard names and schemas.

Each job takes a Spark session and the directory, and returns a DataFrame. Jobs that write tables do so in a new
schema under `spark.checkpoint.dir`. The modules ending in `_sql` contain equivalent DuckDB SQL queries, which the
tests use as reference implementations.
"""
