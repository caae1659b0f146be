"""Skipping rows that a join would drop or leave alone, before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of a filter (2 MB).  Beyond some ten million keys it lets most rows pass,
#: which costs time but never a row.
FILTER_WORDS = 1 << 18


def _places(key: Column) -> list[tuple[Column, Column]]:
    """The two (word, bit) places of a key in a filter."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 40), F.lit(64)).cast("int"))
    return [(F.pmod(h, F.lit(FILTER_WORDS)).cast("int"), bit(h)) for h in (F.xxhash64(key, F.lit(1)), F.xxhash64(key, F.lit(2)))]


def likely(keys: DataFrame, name: str) -> Callable[[Column], Column]:
    """A test whether a value may be in column ``name`` of ``keys``; false is certain.

    A Bloom filter of fixed size, combined by Spark and held as one array."""
    places = F.array(*[F.struct(w.alias("word"), b.alias("bit")) for w, b in _places(F.col(name))])
    bits = keys.select(F.explode(places).alias("p")).groupBy(F.col("p.word").alias("word")).agg(F.bit_or("p.bit").alias("bits"))
    dense = keys.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word")).join(bits, "word", "left") \
        .select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    table = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"])).scalar()

    def test(key: Column) -> Column:
        (w1, b1), (w2, b2) = _places(key)
        return F.coalesce((F.get(table, w1).bitwiseAND(b1) != 0) & (F.get(table, w2).bitwiseAND(b2) != 0), F.lit(False))

    return test
