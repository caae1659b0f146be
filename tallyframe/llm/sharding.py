"""Dealing documents into shards of equal row counts that keep equal texts together.

Balanced label propagation, with shards as labels and links between equal texts.  Copies start
in runs: texts follow each other through the shards, each shard taking its share, so few texts
are cut to begin with.  Then copies move towards the shard where most of their neighbours are,
round by round, as far as that shard has room.  Every move puts more links inside shards than
it cuts, and the rounds end when none is left.  Documents without copies have no links: they
fill the room that is left and make the counts exact.  A text with more copies than a shard
holds fills several shards.

The state is one row per text and shard, however many copies that stands for, so a text that
makes up a third of the table costs no more than a pair.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.numbering import running_total
from tallyframe.session import durable

SHARDS = 24
#: Rows that one task numbers at most, about.
BUCKET_ROWS = 1_000_000


def _at(numbers: list[int], place: Column) -> Column:
    """``numbers[place]``; the list has one number per shard."""
    return F.get(F.array(*[F.lit(n).cast("long") for n in numbers]), place)


def _shard_at(position: Column, ends: list[int]) -> Column:
    """The shard that holds a position, from the positions where shards end."""
    return F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= position))


def propagate(blocks: DataFrame, capacity: list[int]) -> DataFrame:
    """``blocks`` (text_key, shard, n copies) after copies moved towards their neighbours.

    No shard gets more than its ``capacity``.  In a round each text names the shard with most
    of its copies among those with room, and its smaller blocks ask to move there; requests
    are met in a repeatable order until the room is used up, the last one in part."""
    blocks, before = durable(blocks), -1
    while True:
        held = {r.shard: r for r in blocks.groupBy("shard").agg(
            F.sum("n").alias("n"), F.sum(F.col("n").cast("decimal(38,0)") * F.col("n")).alias("inside")).collect()}
        inside = sum(int(r.inside) for r in held.values())
        if inside <= before:
            return blocks
        before = inside
        room = [most - (held[i].n if i in held else 0) for i, most in enumerate(capacity)]
        target = blocks.where(_at(room, F.col("shard")) > 0).groupBy("text_key").agg(F.max(F.struct("n", "shard")).alias("to"))
        asked = blocks.join(target, "text_key").where("shard <> to.shard AND n <= to.n").select(
            "text_key", "shard", "n", F.col("to.shard").alias("target"), F.xxhash64("text_key", "shard").alias("request"))
        served = running_total(asked, ["target"], "request", F.col("n"), "ahead") \
            .withColumn("n", F.least("n", _at(room, F.col("target")) - F.col("ahead"))).where("n > 0")
        changes = served.select("text_key", F.explode(F.array(
            F.struct("shard", (-F.col("n")).alias("n")), F.struct(F.col("target").alias("shard"), "n"))).alias("c")).select("text_key", "c.*")
        blocks = durable(blocks.unionByName(changes).groupBy("text_key", "shard").agg(F.sum("n").alias("n")).where("n > 0"))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot), one row per row of ``docs`` (doc_id, text).

    Shards hold equally many rows, one more or less at most; ``slot`` numbers a shard's rows
    from 0 without gaps.  ``size`` is the UTF-8 length plus 8.  A null text counts as no
    bytes and has no copies; repeated rows are separate rows with equal texts."""
    rows = durable(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text", F.length("text"))).alias("text_key")))
    total = rows.count()
    buckets = max(64, total // BUCKET_ROWS)
    copied = rows.where("text_key IS NOT NULL").groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    texts = durable(running_total(copied, [], "text_key", F.col("n"), "start", buckets))
    copies = texts.agg(F.sum("n")).first()[0] or 0

    ends = [total * (i + 1) // shards for i in range(shards)]
    shares = [end * copies // max(total, 1) for end in ends]  # where shards end in the run of copies
    texts = texts.withColumn("shard", _shard_at(F.col("start"), shares)).withColumn("last", _shard_at(F.col("start") + F.col("n") - 1, shares))
    whole = texts.where("shard = last").select("text_key", "shard", "n")
    cut = texts.where("shard < last").select("text_key", "start", (F.col("start") + F.col("n")).alias("stop"), F.explode(F.sequence("shard", "last")).alias("shard")) \
        .select("text_key", "shard", (F.least("stop", _at(shares, F.col("shard"))) - F.greatest("start", _at([0, *shares], F.col("shard")))).alias("n")).where("n > 0")
    settled = {r.shard: r.n for r in whole.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [end - start - settled.get(i, 0) for i, (start, end) in enumerate(zip([0, *ends], ends))]
    moved = propagate(cut, room)
    used = {r.shard: r.n for r in moved.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    left = list(accumulate(free - used.get(i, 0) for i, free in enumerate(room)))

    # At most one text is cut where a shard ends, so there are fewer of these than shards.
    upto = F.sum("n").over(Window.partitionBy("text_key").orderBy("shard"))
    parts = F.broadcast(moved.withColumn("upto", upto).groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("parts")))
    spread = running_total(rows.join(parts, "text_key"), ["text_key"], "doc_id", buckets=buckets) \
        .withColumn("shard", F.filter("parts", lambda p: p["upto"] > F.col("number"))[0]["shard"]).drop("parts", "number")
    alone = running_total(rows.join(copied, "text_key", "left_anti"), [], "doc_id", buckets=buckets) \
        .withColumn("shard", _shard_at(F.col("number"), left)).drop("number")
    placed = rows.join(whole.select("text_key", "shard"), "text_key").unionByName(spread).unionByName(alone)
    return running_total(placed, ["shard"], "doc_id", name="slot", buckets=buckets).select("doc_id", "size", "text_crc32", "shard", "slot")
