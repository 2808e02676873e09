"""Predefined queries and jobs over a directory of Parquet tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Where an equivalent DuckDB query
exists, it follows the plan as the constant ``<PLAN>_SQL``, and the tests compare their results.
"""
