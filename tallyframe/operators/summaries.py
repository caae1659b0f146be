"""Mergeable (total, count) summaries.

A summary holds, per key, the sum of a value and the number of rows.  Summaries of
disjoint batches merge by adding both fields, and the mean is taken only at the end, so
the result does not depend on how the input was split, on partitioning or on the order
of merges.  Integer totals keep the merge exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarise(df: DataFrame, keys: list[str], value: str, batch: list[str] | None = None) -> DataFrame:
    """(``batch`` ..., ``keys`` ..., total, n) over the non-null values of ``value``."""
    return df.groupBy(*(batch or []), *keys).agg(
        F.sum(F.col(value).cast("long")).alias("total"), F.count(value).alias("n")).where("n > 0")


def merge(summaries: list[DataFrame] | DataFrame, keys: list[str]) -> DataFrame:
    """Merge summaries (one DataFrame or several) by adding totals and counts per key."""
    if isinstance(summaries, DataFrame):
        union = summaries
    else:
        union = reduce(lambda a, b: a.unionByName(b), summaries)
    return union.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def finish_mean(summary: DataFrame, keys: list[str], scale: float = 1.0, name: str = "mean") -> DataFrame:
    """``total / (scale * n)`` per key, as DOUBLE."""
    return summary.select(*keys, (F.col("total").cast("double") / (F.col("n") * scale).cast("double")).alias(name))
