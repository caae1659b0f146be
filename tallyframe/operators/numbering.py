"""Running totals and gapless numbers over whole tables without a single-task window.

A window over all rows (or over a few large groups) runs in one task per group.  Here each
group is cut into hash buckets: a small table of bucket totals gives every bucket its
starting value, and the window runs inside buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], by: str, value: Column | None = None, name: str = "number",
                  buckets: int = 64) -> DataFrame:
    """``df`` plus ``name``: the total of ``value`` over the rows before this one in its group.

    ``by`` is a column unique in the table; it fixes an arbitrary but repeatable order.
    Without ``value`` rows count as one each, which numbers them from 0 without gaps.
    ``keys`` should have few distinct values (times ``buckets`` gives the rows of totals)."""
    step = F.lit(1) if value is None else value
    rows = df.withColumn("_step", step.cast("long")).withColumn("_bucket", F.pmod(F.xxhash64(F.col(by)), F.lit(buckets)))
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum("_step").alias("_total"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    heads = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_head"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(heads, [*keys, "_bucket"]).withColumn(
        name, F.col("_head") + F.coalesce(F.sum("_step").over(inside), F.lit(0))).drop("_step", "_bucket", "_head")
