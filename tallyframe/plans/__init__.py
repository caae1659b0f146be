"""The queries as DataFrame-to-DataFrame functions.

Each module also holds, as top-level ``*_SQL`` constants, DuckDB statements that state
what a query returns over the raw tables registered as views under their own names; the
tests compare the Spark plans with them.
"""
