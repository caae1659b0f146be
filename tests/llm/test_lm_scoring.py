"""Language-model scores against a direct computation; all texts are made up for the test."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import lm_scoring
from tests.llm.test_operators import frame, prose


def direct(texts: dict[int, str], halves: dict[int, int], good: set[int]) -> dict[int, tuple[int, float, float]]:
    """(tokens, target loss, background loss) of every text with tokens, by dictionaries of counts."""
    def pairs(text: str) -> list[tuple[bytes, int]]:
        data = bytes(4) + text.encode()
        return [(data[i - 4: i], data[i]) for i in range(4, len(data))]

    def losses(scored: int, counted: list[int]) -> float:
        seen = Counter(p for d in counted for p in pairs(texts[d]))
        free, before = Counter(), Counter()
        for (context, token), n in seen.items():
            free[token] += n
            before[context] += n
        share = lambda token: (free[token] + 0.5) / (free.total() + 128)
        each = [-math.log((seen[c, t] + 2 * share(t)) / (before[c] + 2)) for c, t in pairs(texts[scored])]
        return sum(each) / len(each)

    out = {}
    for d in texts:
        if texts[d]:
            others = [o for o in texts if halves[o] != halves[d]]
            out[d] = len(texts[d].encode()), losses(d, [o for o in others if o in good]), losses(d, others)
    return out


@pytest.mark.parametrize("dealt_bytes", [500, 16 << 20])
def test_scores_equal_a_direct_computation(spark, monkeypatch, dealt_bytes):
    monkeypatch.setattr(lm_scoring, "DEALT_BYTES", dealt_bytes)
    texts = [*(" ".join(prose(i % 7, 5 + 9 * i)) for i in range(12)), "The the THE cat", "one", "", None, " \n\t\0", "größer 短い行"]
    docs, good = frame(spark, texts), {0, 1, 2, 3, 4, 12}
    labels = spark.createDataFrame([(d, 1) for d in good] + [(0, 1), (5, 0), (None, 1)], "doc_id long, quality int")
    halves = {r.doc_id: r.half for r in docs.select("doc_id", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(1)).alias("half")).collect()}
    expected = direct({i: t or "" for i, t in enumerate(texts)}, halves, good)
    got = {r.doc_id: r for r in lm_scoring.lm_scores(docs, labels).collect()}
    assert len(got) == len(texts) and {d for d in got if got[d].n_tokens} == set(expected)
    for d, (n, target, background) in expected.items():
        assert got[d].n_tokens == n
        assert (got[d].target_loss, got[d].background_loss) == pytest.approx((target, background), rel=1e-5)
        assert got[d].difference == pytest.approx(target - background, abs=1e-4)
    assert all(got[d].difference is None for d in got if d not in expected)


def test_repeated_rows_and_empty_tables(spark):
    docs = frame(spark, ["a b a b", "c d", "a c"])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    got = sorted((r.doc_id, r.n_tokens) for r in lm_scoring.lm_scores(docs.union(docs), labels).collect())
    assert got == [(0, 7), (0, 7), (1, 3), (1, 3), (2, 3), (2, 3)]
    assert lm_scoring.lm_scores(docs.limit(0), labels).collect() == []
    assert len(lm_scoring.lm_scores(docs, labels.limit(0)).collect()) == 3
