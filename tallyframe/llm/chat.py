"""Formatting conversations as training text, with the parts that count towards the loss.

A conversation is a chain of blocks ``<|turn|>role<|text|>...<|end|>``.  Neighbouring turns of
one role share a block; ``<|text|>`` stands before each of their texts, so the turns can be
read back.  Control strings inside roles and texts, those of this template and those of other
common ones, get a backslash after their first character (one more if they have some), which
:func:`unescaped` takes away again.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: First character, backslashes and rest of a control string.
_CONTROL = r"(\\*)(\|\w+\|>|/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1$2$3")


def _segments(block: Column) -> Column:
    """Segments of one block: its marks, and each text on its own."""
    learned = block["role"] == LEARNED_ROLE
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    texts = F.transform(block["texts"], lambda t: F.array(segment(F.lit(TEXT), no), segment(escaped(t), learned)))
    head = F.array(segment(F.concat(F.lit(TURN), escaped(block["role"])), no))
    return F.concat(head, F.flatten(texts), F.array(segment(F.lit(END), no)))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, segments): the formatted conversations of ``turns`` (conv_id, turn, role, text).

    ``segments`` (text, loss) join to the whole text; ``loss`` marks the assistant's own words.
    Turns follow their number, a missing one first; turns of equal number follow role and text,
    and repeated rows are turns of their own.  A null role or text counts as empty, and rows
    without a conv_id form one conversation.  Other columns are ignored.  A conversation becomes
    one value, so it must fit into a task."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda at: F.get("turns", at)["role"]
    places = F.sequence(F.lit(0), F.size("turns"))
    # Places where the role changes, the end included: neighbours of them delimit a block.
    edges = F.filter(places, lambda i: (i == 0) | (i == F.size("turns")) | (role(i) != role(i - 1)))
    chats = chats.withColumn("edges", edges)
    block = lambda i: F.struct(role(F.get("edges", i)).alias("role"), F.transform(
        F.slice("turns", F.get("edges", i) + 1, F.get("edges", i + 1) - F.get("edges", i)), lambda t: t["text"]).alias("texts"))
    blocks = F.transform(F.sequence(F.lit(0), F.size("edges") - 2), block)
    return chats.withColumn("blocks", blocks).select("conv_id", F.flatten(F.transform("blocks", _segments)).alias("segments"))


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text that counts towards the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    split = lambda c, mark: F.split(c, mark.replace("|", r"\|"), -1)

    def of_block(block: Column) -> Column:
        parts = split(F.substring(block, F.lit(1), F.length(block) - len(END)), TEXT)
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1),
                           lambda t: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(t).alias("text")))

    blocks = split(text, TURN)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks) - 1), of_block))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of the formatted conversations, read back from their text:
    the turns (role, line end, text, line end) and the text that counts towards the loss."""
    chats = format_chats(turns).select("conv_id", whole_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    read = chats.withColumn("turns", read_turns(F.col("text")))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
