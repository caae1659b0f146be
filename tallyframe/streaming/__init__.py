"""Structured Streaming versions of the running queries, and incremental batch jobs.

Streams are file-source streams (``spark.readStream``) over a landing folder.  Running totals
are streaming aggregations: Spark's state store holds them and its checkpoint remembers what
was read, so a restart counts nothing twice.  Each run returns the result so far.
"""
