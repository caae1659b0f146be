"""tallyframe: Spark batch and streaming jobs over text, weather and movie-rating data.

The package is organised by role:

* ``sources``   – readers for the raw tables and for text, delimited and fixed-width files
* ``sinks``     – writers for tab-separated text, headed delimited text, Avro, shards and buckets
* ``functions`` – column expressions (tokenisers, fixed-width fields, star parsing, genre pieces)
* ``operators`` – reusable DataFrame operators (ties at the top, mergeable summaries,
                  heavy hitters, keyed tables, connected components, similarity)
* ``plans``     – the queries as DataFrame-to-DataFrame functions
* ``streaming`` – Structured Streaming versions of the running queries
* ``jobs``      – end-to-end jobs ``(spark, data_dir) -> DataFrame`` that read, compute and write
"""

__all__ = ["session"]
