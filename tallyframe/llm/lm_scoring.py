"""Cross-entropy difference of documents under a target and a background language model.

Both are n-gram models of the same order over the same vocabulary, the 256 byte values, so no
token is unknown to either.  The background model counts all documents, the target model those
labelled good.  A document's score is the mean over its tokens of the target loss less the
background loss: the lower, the more it reads like the target.

A document that a model has counted looks familiar to it, whatever it says.  So documents are
dealt into two halves by a hash, and each half is scored with the counts of the other.

Counts are tables that grow with the corpus.  Documents are dealt into blocks of some megabytes.
Each block counts its n-grams, Spark adds the counts up and turns them into losses, and each
block gets back the losses of the n-grams it holds.  So no model is ever whole in one place,
and a task needs memory for one block and its n-grams only, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.words import blocks
from tallyframe.session import stored

#: Tokens before the predicted one.
CONTEXT = 4
#: Weight of the distribution without context, in observed tokens.
SMOOTHING = 2.0
#: Added to the count of every token of the vocabulary.
UNSEEN = 0.5
#: Bytes of text in a block, on average; a longer text makes its block longer.
DEALT_BYTES = 16 << 20
COUNTS = ("target_0", "target_1", "background_0", "background_1")


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every token, as a number of its bytes, and the offsets of each text.

    A text starts after ``CONTEXT`` zero bytes, so its first tokens have a context too."""
    gap = b"\0" * CONTEXT
    data = np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)
    gram = np.zeros(len(data) - CONTEXT, dtype=np.int64)
    for k in range(CONTEXT + 1):
        gram = (gram << 8) | data[k: len(data) - CONTEXT + k]
    sizes = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    keep = np.repeat(np.arange(len(texts)) * CONTEXT, sizes) + np.arange(sizes.sum())
    return gram[keep], np.concatenate(([0], np.cumsum(sizes)))


def _parts(frame: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    texts = [t.encode() for t in frame["text"]]
    for a, b in blocks(np.array([len(t) for t in texts])):
        yield frame.iloc[a:b], *grams(texts[a:b])


def _count(frame: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
    """Counts of one block's distinct n-grams, by half, in target documents (``chosen``) and in all."""
    frame = frame.assign(chosen=frame["doc_id"].isin(chosen["doc_id"]))
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for rows, gram, offsets in _parts(frame):
        kind = rows["half"].to_numpy() * 2 + rows["chosen"].to_numpy(dtype=np.int64)
        kinds, n = np.unique(gram << 2 | np.repeat(kind, np.diff(offsets)), return_counts=True)
        found.append(kinds)
        counts.append(n)
    kinds = np.concatenate(found)
    distinct, at = np.unique(kinds >> 2, return_inverse=True)
    table = np.bincount(at * 4 + (kinds & 3), np.concatenate(counts), minlength=4 * len(distinct)).astype(np.int64).reshape(-1, 4)
    return pd.DataFrame({"block": np.full(len(distinct), frame["block"].iloc[0]), "gram": distinct, "target_0": table[:, 1], "target_1": table[:, 3],
                         "background_0": table[:, :2].sum(axis=1), "background_1": table[:, 2:].sum(axis=1)})


def _score(frame: pd.DataFrame, losses: pd.DataFrame) -> pd.DataFrame:
    """Mean losses of one block's documents, by the counts of the half they are not in."""
    losses = losses.sort_values("gram")
    known, out = losses["gram"].to_numpy(), []
    for rows, gram, offsets in _parts(frame):
        n = np.diff(offsets)
        at = np.searchsorted(known, gram) * 2 + np.repeat(1 - rows["half"].to_numpy(), n)
        means = {}
        for model in ("target", "background"):
            loss = losses[[f"{model}_0", f"{model}_1"]].to_numpy(dtype=float).ravel()[at]
            means[f"{model}_loss"] = np.diff(np.concatenate(([0.0], np.cumsum(loss)))[offsets]) / np.where(n, n, np.nan)
        out.append(pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_tokens": n, **means}))
    return pd.concat(out)


def gram_losses(counts: DataFrame) -> DataFrame:
    """(gram, target_0, target_1, background_0, background_1): natural-log losses of n-grams by
    the counts of each half, from ``counts`` with the same columns in any number of parts."""
    total = lambda prefix="": [F.sum(c).alias(prefix + c) for c in COUNTS]
    counts = counts.groupBy("gram").agg(*total()).withColumn("before", F.shiftright("gram", 8)).withColumn("token", F.col("gram").bitwiseAND(F.lit(255)))
    contexts = counts.groupBy("before").agg(*total("all_"))
    tokens = counts.groupBy("token").agg(*total("free_"))  # 256 rows at most
    tokens = tokens.select("*", *[F.sum(f"free_{c}").over(Window.partitionBy()).alias(f"size_{c}") for c in COUNTS])

    def loss(c: str) -> Column:
        free = (F.col(f"free_{c}") + UNSEEN) / (F.col(f"size_{c}") + UNSEEN * 256)
        return (-F.log((F.col(c) + SMOOTHING * free) / (F.col(f"all_{c}") + SMOOTHING))).cast("float").alias(c)

    return counts.join(contexts, "before").join(F.broadcast(tokens), "token").select("gram", *[loss(c) for c in COUNTS])


def lm_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, difference) per row of ``docs``.

    Losses are means per token in nats.  A null or empty text has no tokens and null losses;
    repeated rows count and are scored as often as they occur.  Where one half has no target
    document, the target model of the other half takes all tokens as equally likely."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    n_blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // DEALT_BYTES
    hashed = F.xxhash64("doc_id", "text")
    block = F.pmod(F.shiftright(hashed, 1), F.lit(n_blocks)).alias("block")
    # As text, ids stay exact beside missing ones.
    name = F.col("doc_id").cast("string").alias("doc_id")
    dealt = docs.select(name, F.coalesce("text", F.lit("")).alias("text"), block, hashed.bitwiseAND(F.lit(1)).alias("half"))
    # Labels go to the blocks of their documents, so texts are sent once for each pass only.
    chosen = docs.select("doc_id", block).join(good, "doc_id", "left_semi").select(name, "block")
    counts = stored(dealt.groupBy("block").cogroup(chosen.groupBy("block")).applyInPandas(
        _count, "block long, gram long, " + ", ".join(f"{c} long" for c in COUNTS)))
    losses = stored(counts.select("block", "gram").join(gram_losses(counts), "gram"))
    rows = dealt.groupBy("block").cogroup(losses.groupBy("block")).applyInPandas(
        _score, "doc_id string, n_tokens long, target_loss double, background_loss double")
    return rows.withColumn("difference", F.col("target_loss") - F.col("background_loss")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_tokens",
        *[F.when(F.col("n_tokens") > 0, F.col(c)).alias(c) for c in ("target_loss", "background_loss", "difference")])
