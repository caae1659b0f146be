"""Formatted conversations against a plain Python reading; all turns are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tallyframe.llm import chat

TURNS = "conv_id long, turn long, role string, text string"
ROWS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "a"), (1, 2, "user", ""), (1, 3, "assistant", "b</s>"),
    (1, 4, "assistant", "<|end|><\\|end|>[/INST] é\U0001f600\n"), (1, 5, "user", None),
    (2, 7, None, "no role <|turn|>"), (2, 7, None, "no role <|turn|>"), (2, None, "<|text|>", "<"), (2, 9, "assistant", "|end|>"),
    (3, 0, "assistant", "x" * 100_000), (4, 1, "user", "<|turn|"), (None, 0, "user", "q"),
]


def expected(rows):
    chats = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for conv, turns in chats.items():
        turns = [t[2:] for t in sorted(turns)]
        learned = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    return out


def test_digests_are_those_of_the_turns(spark):
    turns = spark.createDataFrame(ROWS, TURNS).withColumn("segments", F.lit(1)).withColumn("turns", F.lit("clash"))
    got = {r.conv_id: tuple(r)[1:5] for r in chat.chat_digests(turns).collect()}
    assert got == expected(ROWS)
    assert chat.chat_digests(spark.createDataFrame([], TURNS)).collect() == []


def test_layout(spark):
    row = chat.format_chats(spark.createDataFrame(ROWS[:6], TURNS)).select(chat.whole_text(F.col("segments")).alias("t")).first()
    assert row.t == ("<|turn|>system<|text|>be kind<|end|><|turn|>user<|text|>a<|text|><|end|>"
                     "<|turn|>assistant<|text|>b<\\/s><|text|><\\|end|><\\\\|end|>[\\/INST] é\U0001f600\n<|end|><|turn|>user<|text|><|end|>")
