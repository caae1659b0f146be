"""A learned quality score by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is encoded from
how its characters and words behave; gated attention (a tanh branch times a sigmoid branch)
learns which passages decide, and the document is scored from the weighted sum of their
encodings.  The network is small, fitted by gradient descent on a bounded sample, and scores
all passages of every text where the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import labelled
from tallyframe.llm.words import Words, blocks

SAMPLE_DOCS = 8_000
PASSAGE_WORDS = 100
HIDDEN, GATE = 24, 12
EPOCHS, BATCH, RATE = 30, 64, 0.01

#: Character classes: other, blank, newline, lower case, upper case, digit, sentence marks,
#: exclamation, bar, other symbols, bytes of non-ASCII letters.
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _chars in enumerate((b" \t\r\v\f", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                             b".,;:?'\"()-", b"!", b"|", b"#*$%&<>@~^=+_/\\[]{}"), start=1):
    _CLASS[list(_chars)] = _i
_CLASS[128:] = 10
_CLASSES = 11
FEATURES = _CLASSES * _CLASSES + 4


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Raw features of all passages of ``texts`` and the offsets of each text's passages.

    A passage is a run of up to ``PASSAGE_WORDS`` words; a text without words has one empty
    passage.  Features: shares of neighbouring character classes, distinct words and distinct
    word pairs per word, length, and length of the whole text."""
    w = Words(texts)
    counts = np.diff(w.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    offsets = np.concatenate(([0], np.cumsum(passages)))
    total = int(offsets[-1])
    x = np.zeros((total, FEATURES))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(w.hashes)) - w.first[:-1][owner]
    passage = offsets[:-1][owner] + place // PASSAGE_WORDS
    n = np.bincount(passage, minlength=total)
    if len(w.hashes):
        data = _CLASS[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
        pairs = data[:-1] * _CLASSES + data[1:]
        at = np.repeat(passage, np.diff(np.append(w.starts, len(data))))[: len(pairs) - w.starts[0]]
        cells = np.bincount(at * _CLASSES ** 2 + pairs[w.starts[0]:], minlength=total * _CLASSES ** 2)
        cells = cells.reshape(total, -1)
        x[:, :-4] = np.sqrt(cells / np.maximum(1, cells.sum(axis=1, keepdims=True)))
        follows = np.append(w.hashes[1:], np.uint64(0)) * np.uint64(31) + w.hashes
        for col, values in ((-4, w.hashes), (-3, follows)):
            order = np.lexsort((values, passage))
            new = np.ones(len(values), dtype=bool)
            new[1:] = (values[order][1:] != values[order][:-1]) | (passage[order][1:] != passage[order][:-1])
            x[:, col] = np.bincount(passage[order][new], minlength=total) / np.maximum(1, n)
    x[:, -2] = np.log1p(n) / 5
    x[:, -1] = np.repeat(np.log1p(counts), passages) / 10
    return x, offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and classifier."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        self.p = {"E": r.normal(0, FEATURES ** -0.5, (FEATURES, HIDDEN)), "e": np.zeros(HIDDEN),
                  "V": r.normal(0, HIDDEN ** -0.5, (HIDDEN, GATE)), "U": r.normal(0, HIDDEN ** -0.5, (HIDDEN, GATE)),
                  "w": r.normal(0, GATE ** -0.5, GATE), "c": np.zeros(HIDDEN), "b": np.zeros(1)}

    def forward(self, x: np.ndarray, offsets: np.ndarray) -> tuple:
        """Scores of the bags, and what the gradient needs."""
        p, starts, sizes = self.p, offsets[:-1], np.diff(offsets)
        h = np.tanh(x @ p["E"] + p["e"])
        t, s = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        a = (t * s) @ p["w"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return _sigmoid(z @ p["c"] + p["b"]), h, t, s, a, z

    def gradient(self, x: np.ndarray, offsets: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.diff(offsets)
        score, h, t, s, a, z = self.forward(x, offsets)
        d = (score - y) / len(y)
        dz = np.repeat(d[:, None] * p["c"], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        da = a * (da - np.repeat(np.add.reduceat(a * da, offsets[:-1]), sizes))
        dt, ds = da[:, None] * p["w"] * s * (1 - t * t), da[:, None] * p["w"] * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ p["V"].T + ds @ p["U"].T) * (1 - h * h)
        return {"E": x.T @ dh, "e": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ ds, "w": (t * s).T @ da,
                "c": z.T @ d, "b": np.array([d.sum()])}

    def fit(self, x: np.ndarray, offsets: np.ndarray, y: np.ndarray, seed: int = 5) -> "AttentionModel":
        """Adam over shuffled batches of bags."""
        r, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(q) for k, q in self.p.items()} for _ in range(2))
        for _ in range(EPOCHS):
            order = r.permutation(len(y))
            for i in range(0, len(order), BATCH):
                bags = order[i: i + BATCH]
                sizes = offsets[bags + 1] - offsets[bags]
                own = np.concatenate(([0], np.cumsum(sizes)))
                rows = np.repeat(offsets[bags] - own[:-1], sizes) + np.arange(own[-1])
                step += 1
                for k, g in self.gradient(x[rows], own, y[bags]).items():
                    g = g + 1e-4 * self.p[k]
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                    self.p[k] -= RATE * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _blocks_of(f: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    texts = [(t or "").encode() for t in f["text"]]
    for a, b in blocks(np.array([len(t) for t in texts])):
        yield a, b, *encode(texts[a:b])


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): probability that each document of ``docs`` is of good quality.

    Learns from at most ``SAMPLE_DOCS`` labelled documents outside the held-out fifth.  A
    null, empty or blank text is a bag of one empty passage and scored like any other;
    repeated rows are scored alike.  Without labels every score is 0.5."""
    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for a, b, x, offsets in _blocks_of(f):
                yield pd.DataFrame({"x": [x[i:j].astype("<f4").tobytes() for i, j in zip(offsets, offsets[1:])],
                                    "label": f["label"].iloc[a:b].to_numpy()})

    seen = labelled(docs, labels, "quality", SAMPLE_DOCS).select("text", "label") \
        .mapInPandas(features, "x binary, label int").toPandas()
    model = AttentionModel()
    if len(seen):
        bags = [np.frombuffer(b, dtype="<f4").reshape(-1, FEATURES) for b in seen["x"]]
        offsets = np.concatenate(([0], np.cumsum([len(b) for b in bags])))
        model.fit(np.concatenate(bags), offsets, seen["label"].to_numpy(dtype=float))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for a, b, x, offsets in _blocks_of(f):
                yield pd.DataFrame({"doc_id": f["doc_id"].iloc[a:b].to_numpy(), "score": model.forward(x, offsets)[0]})

    # As text, ids stay exact beside missing ones.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(score, "doc_id string, score double") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))
