"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are words far more frequent in documents labelled toxic.  They form a trie, and a
Levenshtein automaton runs over it: its states are sets of (trie node, edits so far), so one
pass over a word finds the term it is or nearly is.  Each hit is weighed by its context: a
term between quotation marks or after a reporting verb is quoted rather than meant.  A
logistic model turns a document's weighed hits into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.tables import free_name, labelled

#: Labelled documents learned from: two thirds give the lexicon, one third the weights.
SAMPLE_DOCS = 24_000
MAX_TERMS = 5_000
MIN_TOXIC_DOCS = 4
#: Least certain log-odds of a term (estimate less one and a half standard errors).
MIN_STRENGTH = 2.0
#: Shorter terms must match exactly.
MIN_FUZZY_LENGTH = 5
#: Words before and after a hit that decide whether it is quoted.
WINDOW = 6
#: Texts of a batch that are Python strings at the same time.
SLICE = 256
REPORTING = frozenset("said says wrote writes called quoted quote word dit disait écrit sagte schrieb dijo escribió".split())
QUOTES = "\"“”„«»‘’"
EDGES = QUOTES + ".,;:!?()[]{}<>#*$%&|'-_…"

#: Words split for counting: white space and every mark a word can be wrapped in.
_CUT = r"[\s\"“”„«»‘’.,;:!?()\[\]{}<>#*$%&|'_…-]+"


class FuzzyLexicon:
    """Terms and their strengths, matched exactly or within one edit."""

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.terms, self.ordinary = terms, ordinary
        for term in terms:
            node = 0
            for ch in term:
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][ch]
            self.term[node] = term
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """Number of a state, closed under skipping one character of a term."""
        pairs = pairs | {(c, 1) for n, e in pairs if e == 0 for c in self.children[n].values()}
        pairs = frozenset((n, e) for n, e in pairs if e == 0 or (n, 0) not in pairs)
        if pairs not in self.states:
            self.states[pairs] = len(self.sets)
            self.sets.append(pairs)
            self.moves.append({})
        return self.states[pairs]

    def _move(self, state: int, ch: str) -> int:
        after = set()
        for n, e in self.sets[state]:
            if ch in self.children[n]:
                after.add((self.children[n][ch], e))
            if e == 0:
                after.add((n, 1))
                after.update((c, 1) for c in self.children[n].values())
        return self._state(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The strongest term within one edit and the number of edits, exact ones first."""
        if word in self.terms:
            return word, 0
        if len(word) < MIN_FUZZY_LENGTH - 1 or word in self.ordinary:
            return None
        state = self.start
        for ch in word:
            after = self.moves[state].get(ch)
            if after is None:
                after = self.moves[state][ch] = self._move(state, ch)
            state = after
            if not self.sets[state]:
                return None
        near = [self.term[n] for n, _ in self.sets[state] if self.term[n] and len(self.term[n]) >= MIN_FUZZY_LENGTH]
        return (max(near, key=lambda t: (self.terms[t], t)), 1) if near else None


def _quoted(words: list[str], at: int) -> bool:
    before = words[max(0, at - WINDOW): at + 1]
    after = words[at: at + WINDOW + 1]
    opened = any(w[:1] in QUOTES for w in before if w) and any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in after if w.rstrip(".,;:!?"))
    return opened or any(w.strip(EDGES) in REPORTING for w in before[:-1])


class Hits:
    """Finds lexicon hits in texts; remembers what each distinct word is."""

    def __init__(self, lexicon: FuzzyLexicon, remembered: int = 500_000):
        self.lexicon, self.remembered = lexicon, remembered
        self.known: dict[str, tuple[str, int] | None] = {}

    def features(self, text: str | None) -> list[float]:
        """Meant, misspelled and quoted strength, distinct terms, strongest term, hits per word."""
        words = (text or "").lower().split()
        distinct = set(words)
        if len(self.known) > self.remembered:
            self.known.clear()
        for w in distinct:
            if w not in self.known:
                self.known[w] = self.lexicon.match(w.strip(EDGES))
        found = {w: hit for w in distinct if (hit := self.known[w])}
        if not found:
            return [0.0] * 6
        sums, terms, hits = [0.0, 0.0, 0.0], {}, 0
        for i, w in enumerate(words):
            if w in found:
                term, edits = found[w]
                kind = 2 if _quoted(words, i) else edits
                sums[kind] += self.lexicon.terms[term]
                if kind < 2:
                    hits += 1
                    terms[term] = max(terms.get(term, 0.0), self.lexicon.terms[term] / (1 + edits))
        return [*(np.log1p(x) for x in sums), float(np.log1p(len(terms))), max(terms.values(), default=0.0),
                100.0 * hits / len(words)]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Newton's method on the ridge-penalised log-likelihood; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def learn_lexicon(train: DataFrame) -> FuzzyLexicon:
    """Terms of the toxic documents of ``train`` (doc_id, text, label), with counts over all."""
    words = train.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), _CUT))).alias("word"))
    counts = words.where("word <> ''").groupBy("word").agg(
        F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).cache()
    toxic, clean = train.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    strength = F.log(t / (toxic + 1)) - F.log(c / (clean + 1)) - 1.5 * F.sqrt(1 / t + 1 / c)
    terms = {r.word: r.strength for r in
             counts.where(F.col("t") >= MIN_TOXIC_DOCS).withColumn("strength", strength)
             .where(F.col("strength") >= MIN_STRENGTH).orderBy(F.desc("strength"), "word").limit(MAX_TERMS).collect()}
    bare = FuzzyLexicon(terms)

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f[[bare.match(w) is not None for w in f["word"]]]

    # Words of clean documents that only look like a term; their number is bounded by the sample.
    ordinary = counts.where("c > 0").select("word").mapInPandas(near, "word string")
    lexicon = FuzzyLexicon(terms, frozenset(r.word for r in ordinary.collect()) - terms.keys())
    counts.unpersist()
    return lexicon


def toxicity(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """The named columns of ``docs`` and ``name``, the probability that a document is toxic.

    Learns from at most ``SAMPLE_DOCS`` labelled documents outside the held-out fifth.  Null,
    empty and blank texts have no hits and get the score of such documents; repeated rows
    are scored alike.  Without labels every score is 0."""
    # The sample (bounded) is read by the lexicon, its size and the weights.
    sample = labelled(docs, labels, "toxic", SAMPLE_DOCS).cache()
    third = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0
    lexicon = learn_lexicon(sample.where(~third))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = Hits(lexicon)
        for f in frames:
            yield pd.DataFrame({"x": [hits.features(t) for t in f["text"]], "label": f["label"]})

    seen = sample.where(third).select("text", "label").mapInPandas(measure, "x array<double>, label int").toPandas()
    sample.unpersist()
    if seen["label"].nunique() < 2:
        weights = np.array([0.0] * 6 + [-30.0 if not seen["label"].any() else 0.0])
    else:
        weights = _logistic(np.array(seen["x"].tolist()), seen["label"].to_numpy(dtype=float))

    columns = list(columns)
    # Texts that are returned anyway are sent to the tasks once.
    extra = [] if "text" in columns else [F.col("text").alias(free_name(docs, "_text"))]
    added, at = len(extra), 0 if extra else columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(lexicon)
        for batch in batches:
            texts = batch.column(at)
            x = np.array([hits.features(t) for a in range(0, len(texts), SLICE) for t in texts.slice(a, SLICE).to_pylist()]).reshape(-1, 6)
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[added:], pa.array(p)], names=[*columns, name])

    schema = T.StructType([docs.schema[c] for c in columns]).add(name, "double")
    return docs.select(*extra, *columns).mapInArrow(score, schema)
