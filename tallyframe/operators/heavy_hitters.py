"""Frequent items in bounded memory, counted by Spark's mergeable frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, column: str, k: int, counters: int = 2000) -> DataFrame:
    """Up to ``k`` items with the largest estimated counts: (item, n_estimate).

    Each estimate lies in ``[true, true + T / (counters + 1)]`` for ``T`` items, nulls left
    out; every item whose true count beats the k-th largest by more than that is returned.
    A sketch that tracks m items errs by at most 3.5 * 0.75 * T / m, hence three per counter.
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(3 * (counters + 1)))
    return items.where(F.col(column).isNotNull()).agg(top.alias("top")).select(F.inline("top")).toDF(column, "n_estimate")
