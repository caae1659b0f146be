"""Collocations against a brute-force count; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import collocations as C

DOCS = "doc_id long, text string, lang string, word string"


def brute(rows, least, most_words, covered, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            w = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(w)
            for n in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(w[i: i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i: i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= covered * f[p[i: i + n]]}
        found = []
        for p, a in frequent.items():
            if p not in gone:
                s, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


def corpus(seed: int) -> list[tuple]:
    r = random.Random(seed)
    vocabulary = ["new", "York", "city", "of", "the", "É", "x\x00y", "wörd", " ", "END"]
    texts = [" ".join(r.choice(["new york city", "of the", r.choice(vocabulary), r.choice(vocabulary) + r.choice([".", ",", "\n", "\t", ""])])
                      for _ in range(r.randint(0, 60))) for _ in range(60)]
    rows = [(i, t, r.choice(["en", "fr", None]), None) for i, t in enumerate(texts)]
    return [*rows, *rows[:7], (None, None, None, None), (1, "", "en", None), (2, "a " * 5000, "de", None), (3, " .. ! ", "", None), (4, "one", "it", None)]


@pytest.mark.parametrize("covered, most", [(100, 2000), (60, 9)])
def test_equals_brute_force(spark, covered, most):
    rows = corpus(covered)
    got = C.collocations(spark.createDataFrame(rows, DOCS).repartition(5), 6, 5, covered, most)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 6, 5, covered, most)


def test_tasks_pass_counts_on_when_many(spark, monkeypatch):
    monkeypatch.setattr(C, "HELD", 5)
    rows = corpus(3)
    got = C.collocations(spark.createDataFrame(rows, DOCS).repartition(3), 6)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 6, 5, 100, 2000)


def test_no_text(spark):
    assert C.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert C.collocations(spark.createDataFrame([(1, None, None, None)], DOCS)).collect() == []


def test_scores_beyond_64_bits(spark):
    assert spark.sql("SELECT (1000BD * cast(4000000000000 AS decimal(16,0)) * cast(9000000000000001 AS decimal(16,0)))"
                     " div (cast(4000000000001 AS decimal(16,0)) * cast(4000000000000 AS decimal(16,0))) AS s").first().s \
        == 1000 * 4000000000000 * 9000000000000001 // (4000000000001 * 4000000000000)


def test_a_task_sends_few_rows_however_many_phrases():
    texts = [" ".join(f"w{i % 83} v{i % 97}" for i in range(5000)), "new york"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([t.encode() for t in texts])], names=["lang", "text"])
    every = SimpleNamespace(value=np.full(C.FILTER_WORDS, ~np.uint64(0)))
    found = list(C._extensions(1, every, 8)(iter([batch])))
    pairs = [p for t in texts for p in zip(t.split(), t.split()[1:])]
    assert sum(b.num_rows for b in found) <= 8
    assert sum(len(b.column("counts").flatten()) for b in found) == len(set(pairs))
    assert sum(sum(b.column("counts").flatten().to_pylist()) for b in found) == len(pairs)
