"""Top (or bottom) value per group together with every row that reaches it.

``rank() == 1`` keeps ties, unlike ``row_number`` or ``max_by``.  Because the filter sits
directly on the window, Spark plans a partial ``WindowGroupLimit`` before the shuffle:
each map task forwards only its own rows at the group's extreme, so a hot group (one year
holding a large share of readings) never moves more than its tied rows.  Tied rows are
counted per member before their names are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_extreme(df: DataFrame, group: list[str], value: str, highest: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the extreme of their group."""
    order = F.col(value).desc() if highest else F.col(value).asc()
    w = Window.partitionBy(*group).orderBy(order)
    return df.where(F.col(value).isNotNull()).withColumn("_rank", F.rank().over(w)) \
        .where(F.col("_rank") == 1).drop("_rank")


def members_at_extreme(df: DataFrame, group: list[str], value: str, member: str, highest: bool = True,
                       rows: Column | None = None) -> DataFrame:
    """(``group``, ``value``, ``member``, rows): how many rows of each member reach the extreme.

    Results for parts of the data can be united and given again, with ``rows`` as the number
    of rows that each stands for."""
    top = rows_at_extreme(df, group, value, highest)
    return top.groupBy(*group, value, member).agg(F.sum(F.lit(1) if rows is None else rows).alias("rows"))


def extreme_with_members(df: DataFrame, group: list[str], value: str, member: str, highest: bool = True,
                         sep: str = ", ", rows: Column | None = None) -> DataFrame:
    """Per group: the extreme ``value``, the members reaching it (one entry per row, sorted,
    joined with ``sep``) and how many rows reached it."""
    counted = members_at_extreme(df, group, value, member, highest, rows)
    entries = F.sort_array(F.collect_list(F.struct(F.col(member).alias("name"), F.col("rows").alias("times"))))
    found = counted.groupBy(*group, value).agg(entries.alias("members"), F.sum("rows").alias("rows"))
    repeated = F.transform("members", lambda m: F.array_repeat(m["name"], m["times"].cast("int")))
    return found.withColumn("members", F.array_join(F.flatten(repeated), sep))
