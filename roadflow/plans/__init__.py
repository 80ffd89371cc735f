"""Predefined queries: functions that take a SparkSession and a directory of input tables.

A query that writes to a store works on a copy in a new workspace under the shared directory and
returns the data read back from it. The input directory is never modified.

Queries that can be expressed in SQL have a DuckDB reference statement named ``<QUERY>_SQL`` in the
same module. It favours readability over performance, and the tests compare the two results.
"""
