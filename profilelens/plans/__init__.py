"""Predefined queries. Each takes a SparkSession and the tables directory and returns a DataFrame.

Queries that can be expressed in plain SQL have a DuckDB equivalent defined alongside them as a
constant ending in ``_SQL``; the tests compare the two results.
"""
