"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts and vectors here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import embedding_dedup, line_dedup, lm_scoring, ngram_join, packing, quality_model, quality_rules
from tallyframe.llm import sentencepiece, sharding, toxicity
from tallyframe.llm.queries import tokenizer_model, tokenizer_path
from tests.conftest import sf_dir

DOCS = "doc_id long, text string"
ODD = [None, "", " \t\n", "one two", "a  b\n c d ▁x \U0001f600", "x" * 5000, "\n".join(["same line of words here"] * 40)]


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(words)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def repeated_words(text: str | None) -> int:
    w = (text or "").split()
    seen = Counter(zip(w, w[1:], w[2:]))
    return len({j for i, g in enumerate(zip(w, w[1:], w[2:])) if seen[g] > 1 for j in (i, i + 1, i + 2)})


def test_quality_rules(spark):
    clean = " ".join(prose(1, 80)) + "."
    menu = "\n".join(" | ".join(prose(i, 12)) for i in range(8))
    texts = [*(t for t in ODD if t is None or " " not in t), clean, menu, clean + "\nAll rights reserved.", clean.upper()]
    got = {r.doc_id: r for r in quality_rules.quality_rules(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        assert (got[i].n_words, got[i].n_repeat_words) == (len((t or "").split()), repeated_words(t))
    assert [got[len(texts) - 4 + i].kept for i in range(4)] == [True, False, True, False]
    kept = quality_rules.clean(frame(spark, texts).withColumn("row", F.lit(1))).collect()
    assert [(r.text, r.row) for r in sorted(kept)] == [(clean, 1), (clean, 1)]
    assert quality_rules.quality_rules(frame(spark, [])).collect() == []


def test_packing_restores_every_document(spark):
    from tokenizers import Tokenizer

    model = tokenizer_model("byte_bpe_50k.json")
    texts = [*ODD, "special <|endoftext|> text", *(" ".join(prose(i, 900 * (i % 3) + 5)) for i in range(12))]
    rows = packing.pack(packing.token_pieces(frame(spark, texts), model, with_ids=True)).collect()
    whole, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and r.length == len(r.ids) <= 1024
        whole[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_str(model)
    for i, t in enumerate(texts):
        assert whole[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID]
    for place in places.values():
        assert [o for o, _ in sorted(place)] == [sum(n for _, n in sorted(place)[:i]) for i in range(len(place))]


def test_sharding(spark):
    texts = [None, None, "", *["hot"] * 50, *[f"pair {i // 2}" for i in range(60)], *[f"single {i}" for i in range(41)]]
    rows = sharding.shard(frame(spark, texts), shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id]].add(r.shard)
    assert sum(len(where[f"pair {i}"]) == 1 for i in range(30)) >= 27 and len(where["hot"]) <= 3


@pytest.mark.parametrize("hot, pairs, singles, most", [(80, 0, 160, 8), (35, 20, 165, 4), (0, 120, 0, 1)])
def test_copies_fill_as_few_shards_as_hold_them(spark, hot, pairs, singles, most):
    texts = [f"single {i}" for i in range(singles)] + ["hot"] * hot + [f"pair {i % pairs}" for i in range(2 * pairs)]
    random.Random(4).shuffle(texts)
    where = defaultdict(set)
    rows = sharding.shard(frame(spark, texts), shards=24).collect()
    for r in rows:
        where[texts[r.doc_id]].add(r.shard)
    assert set(Counter(r.shard for r in rows).values()) == {10}
    assert max(map(len, where.values())) == most and sum(len(s) > 1 for s in where.values()) == (hot > 0)


@pytest.mark.parametrize("shard_sets", [2048, 3])
def test_ngram_join(spark, monkeypatch, shard_sets):
    monkeypatch.setattr(ngram_join, "SHARD_SETS", shard_sets)
    r, texts = random.Random(3), list(ODD)
    for seed in range(6):
        base = prose(seed, 120)
        for _ in range(8):
            copy = list(base)
            for _ in range(r.randint(0, 5)):
                copy[r.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy).title())
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = ngram_join.ngram_join(frame(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_line_dedup(spark):
    lines = [" ".join(prose(i, 25)) for i in range(6)]
    near = lines[1].rsplit(" ", 1)[0] + " changed"
    texts = ["\n".join(lines[:2]), near + "\n" + lines[2], lines[0], "short\n" + lines[3], "short", *ODD]
    docs = frame(spark, texts).withColumn("key", F.lit("kept"))
    found = {r.doc_id: (r.removed_lines, r.kept_in) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {1: ([0], [0]), 2: ([0], [0]), 4: ([0], [3]), 11: (list(range(1, 40)), [11])}
    left = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert left == {i: t for i, t in enumerate(texts) if i not in (2, 4)} | {1: lines[2], 11: "same line of words here"}


def test_lines_of_marks_are_compared_too(spark):
    r = random.Random(3)
    rule = " ".join("".join(r.choice("-=*~+/") for _ in range(3)) for _ in range(40))
    texts = [f"first text\n{rule}\n\n \t", f"second one\n{rule}\n\n \t", f"{rule} -=-\n***", "***\nlast words"]
    got = {r.doc_id: (r.removed_lines, r.kept_in) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert got == {1: ([1], [0]), 2: ([0], [0]), 3: ([0], [2])}


def test_lines_without_blanks_are_compared_whole(spark):
    r = random.Random(6)
    tails = ["".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(150)) for _ in range(2)]
    texts = ["同じ書き出しの一行です。" + tails[0], "同じ書き出しの一行です。" + tails[1], "同じ書き出しの一行です。" + tails[0] + "。", "x\t" * 6 + "\t".join(prose(1, 30)),
             "x\t" * 6 + "\t".join(prose(2, 30))]
    assert [tuple(r) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()] == [(2, [0], [0])]


def test_near_lines_of_any_length(spark):
    r = random.Random(8)
    lines = [" ".join(prose(i, 1 + i % 14)) for i in range(250)]
    texts = lines + [line[:at] + r.choice(["", "z", " zz "]) + line[at + r.randint(0, 1):] for line in lines for at in [r.randrange(len(line))]]
    pieces = lambda t: {t[i: i + 12] for i in range(len(t)) if t[i] != " " and (i == 0 or t[i - 1] == " " or " " not in t[max(0, i - 12): i] and i >= 12)}
    sets = [pieces(t) for t in texts]
    label = list(range(len(texts)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert any(label[i] != i and len(texts[i]) < 80 for i in range(len(texts)))
    got = {r.doc_id: r.kept_in for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert got == {i: [first] for i, first in enumerate(label) if i != first}


def test_near_copies_among_lines_of_one_pattern(spark):
    lines = [" ".join([*prose(0, 16), *prose(i + 1, 12)]) for i in range(150)]
    texts = [*lines, *("again " + line for line in lines)]
    got = {r.doc_id: r.kept_in for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert got == {i + 150: [i] for i in range(150)}


def test_pieces_decode_to_the_text():
    codec = sentencepiece.PieceCodec(sentencepiece.vocabulary(tokenizer_path("piece_bpe_32k.model")))
    for text in [*(t or "" for t in ODD), " lead and trail ", "héllo wörld\r\n\r\n  日本"]:
        assert codec.decode(codec.encode(text)) == text


def test_best_segmentation():
    pieces = [("<unk>", 0.0, 2), *((f"<0x{b:02X}>", 0.0, 1) for b in range(256)),
              *((p, s, 0) for p, s in [("▁", -3.0), ("a", -4.0), ("b", -4.0), ("ab", -5.0), ("▁a", -4.5), ("ba", -4.2), ("bab", -9.0)])]
    score = {p: s for p, s, k in pieces if k == 0}

    def best(rest: str) -> float:
        return max((score[rest[:k]] + best(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in score), default=0.0 if not rest else -1e9)

    codec = sentencepiece.PieceCodec(pieces)
    for word in ("a", "ab", "abab", "babab", "bbaab"):
        assert sum(pieces[i][1] for i in codec.encode(word)) == pytest.approx(best("▁" + word))


def test_near_vectors(spark):
    r = np.random.default_rng(2)
    rows = []
    for family in range(30):
        base = r.normal(size=16)
        rows += [(base + r.normal(size=16) * 0.04 * (i % 4), family % 2) for i in range(10)]
    data = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    data += [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [None] * 16, 0), (904, data[0][1], None), (905, [float("nan")] * 16, 1)]
    got = {x.vec_id: x for x in embedding_dedup.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([np.float32(v) for v, _ in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = (x @ x.T >= 0.98) & np.equal.outer([l for _, l in rows], [l for _, l in rows])
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.9 * (same.sum() - len(rows)) <= found <= same.sum() - len(rows)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 906))


@pytest.mark.parametrize("block", [8192, 500])
def test_large_family_of_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "SHARD_VECTORS", 150)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block, raising=False)
    r = np.random.default_rng(5)
    x = np.float32(r.normal(size=64) + r.normal(size=(3000, 64)) * 0.12)
    data = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    x = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    got = {v.vec_id: v for v in embedding_dedup.near_vectors(data).collect()}
    assert [got[i].n_links for i in range(len(x))] == ((x @ x.T >= 0.98).sum(axis=1) - 1).tolist()
    assert {v.component_id for v in got.values()} == {0}


def test_misspelled_and_quoted_terms():
    hits = toxicity.Hits(toxicity.FuzzyLexicon({"horrid": 3.0, "vile": 2.0}, frozenset({"florid"})))
    assert [hits.lexicon.match(w) for w in ("horrid", "horid", "h0rrid", "horridd", "florid", "vila", "happy")] == \
        [("horrid", 0), ("horrid", 1), ("horrid", 1), ("horrid", 1), None, None, None]
    meant, quoted = hits.features("what a horrid day"), hits.features('she said "horrid" once')
    assert meant[0] > 0 == meant[2] and quoted[0] == 0 < quoted[2] and hits.features(None) == [0.0] * 6


@pytest.mark.parametrize("score, label, least", [(toxicity.toxicity, "toxic", 0.5), (quality_model.quality, "quality", 0.3)])
def test_held_out_accuracy(spark, score, label, least):
    docs, labels = (spark.read.parquet(os.path.join(sf_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    out = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    rows = score(docs, labels).join(out, "doc_id").select("score", label).collect()
    assert sum((r.score >= least) == bool(r[label]) for r in rows) >= 0.97 * len(rows) > 0


def test_language_model_prefers_its_target(spark):
    texts = [*(" ".join(prose(i, 60)) for i in range(30)), *("zyx wvu " * 30 for _ in range(30)), None, ""]
    labels = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int")
    got = {r.doc_id: r for r in lm_scoring.lm_scores(frame(spark, texts), labels).collect()}
    assert max(got[i].difference for i in range(30)) < min(got[i].difference for i in range(30, 60))
    assert got[60].difference is None and got[61].n_tokens == 0
