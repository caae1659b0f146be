"""Token alignment against whole-text encoding in plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.llm import alignment as A
from tallyframe.llm.queries import tokenizer_model, tokenizer_path
from tallyframe.llm.tokens import byte_of_character
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, pairs string, block int"
ODD = [None, "", " ", "\n", "a", " a", "a ", "a  b\n\nc \n d\te\r\nf", "\n\nx", "<|endoftext|></s><s>[INST]<0x0A>", "▁x", "x\0y \0", "\0",
       " nbsp x  y", "ﬁne café café", "\U0001f600 \U0001f468‍\U0001f469", "word " * 300, "ab" * 20_000, "don't it's\n'll"]


@pytest.fixture(scope="module")
def models():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        return tokenizer_model("byte_bpe_50k.json"), f.read()


def brute(rows, models):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, byte = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1]), byte_of_character()
    a.encode_special_tokens = True
    docs, holders = [], Counter()
    for doc, text, *_ in rows:
        x, y = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        xs = [bytes(byte[c] for c in a.id_to_token(i)) for i in x]
        ys = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in y)]
        if not text or not b"".join(xs) == b"".join(ys) == (" " + text).encode():
            x, y, xs, ys = [], [], [], []
        ends_x, ends_y = np.cumsum([0, *map(len, xs)]).tolist(), np.cumsum([0, *map(len, ys)]).tolist()
        links, j = Counter(), 0
        for i in range(len(x)):
            while ends_y[j + 1] <= ends_x[i]:
                j += 1
            k = j
            while k < len(y) and ends_y[k] < ends_x[i + 1]:
                links[x[i], y[k]] += 1
                k += 1
        both = sorted(set(ends_x[1:]) & set(ends_y[1:]))
        of = lambda ids, ends, lo, hi: ",".join(str(t) for t, e in zip(ids[ends.index(lo):], ends[ends.index(lo) + 1:]) if e <= hi)
        groups = ";".join(of(x, ends_x, lo, hi) + "|" + of(y, ends_y, lo, hi) for lo, hi in zip([0, *both], both)) if len(x) < 5000 else None
        docs.append((doc, len(x), len(y), len(both), links, groups))
        holders.update(links.keys())
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    return [(doc, nx, ny, ng, sum(links.values()), sum(n for p, n in links.items() if holders[p] == most[p[0]]),
             sum(n * holders[p] for p, n in links.items()), None if groups is None else groups and hashlib.sha256(groups.encode()).hexdigest())
            for doc, nx, ny, ng, links, groups in docs]


def check(spark, rows, models):
    got = sorted((tuple(r) for r in A.align(spark.createDataFrame(rows, DOCS).repartition(3), *models).collect()), key=repr)
    expected = sorted(brute(rows, models), key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:7] == e[:7] and e[7] in (None, g[7])


def test_odd_texts(spark, models):
    r = random.Random(5)
    mixed = ["".join(r.choice(["the ", "Theorem", " ", "\n", "qüx ", "1234", ".", "'s ", "\t"]) for _ in range(r.randint(1, 80))) for _ in range(150)]
    check(spark, [(i, t, "clash", 0) for i, t in enumerate([*ODD, *mixed])] + [(None, "no id", None, None), (4, "a", None, None)], models)
    assert A.align(spark.createDataFrame([], DOCS), *models).collect() == []
    check(spark, [(1, None, None, None)], models)


def test_documents_in_small_blocks(spark, models, monkeypatch):
    monkeypatch.setattr(A, "BLOCK_BYTES", 50_000)
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    check(spark, [(r.doc_id, r.text, None, None) for r in docs], models)


def test_bitmaps_spread_what_was_indexed():
    r = np.random.default_rng(1)
    held = {(int(p), int(d)): int(n) for p, d, n in zip(r.integers(0, 9, 400), r.integers(0, 70, 400), r.choice([1, 2, 3, 9, 1025], 400))}
    postings = np.array([(p, d, n) for (p, d), n in sorted(held.items())])
    pairs, documents, planes = A.bitmaps(*postings.T)
    assert documents.tolist() == [sum(q == p for q, _ in held) for p in pairs]
    value = r.integers(1, 1 << 50, len(pairs))
    assert A.spread([value], planes, 70)[0].tolist() == [sum(int(value[p]) * n for (p, e), n in held.items() if e == d) for d in range(70)]
