"""Missing ids, repeated rows, clashing columns and empty tables; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from tallyframe.llm import embedding_dedup, line_dedup, lm_scoring, ngram_join, quality_model, sentencepiece, toxicity
from tallyframe.llm.queries import tokenizer_path
from tests.llm.test_operators import frame, prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LARGE = 2 ** 53 + 1
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(20)], LABELS)


def test_ids_stay_exact_beside_missing_ones(spark, labels):
    docs = spark.createDataFrame([(LARGE, "one two"), (None, "three"), (3, None)], "doc_id long, text string").coalesce(1)
    pieces = sentencepiece.vocabulary(tokenizer_path("piece_bpe_32k.model"))
    for rows in (quality_model.quality(docs, labels), lm_scoring.lm_scores(docs, labels), toxicity.toxicity(docs, labels),
                 sentencepiece.encode_documents(docs, pieces)):
        assert {r.doc_id for r in rows.collect()} == {LARGE, None, 3}


def test_repeated_and_nameless_vectors(spark):
    rows = [(LARGE, [1.0, 0.0], 1), (LARGE, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted((str(r.vec_id), r.n_links, r.component_id) for r in embedding_dedup.near_vectors(vectors).collect())
    assert got == [("5", 1, 5), (str(LARGE), 1, 5), (str(LARGE), 1, 5), ("None", 0, None)]
    assert embedding_dedup.near_vectors(vectors.limit(0)).collect() == []


def test_scored_texts_are_sent_once(spark, labels):
    docs = spark.createDataFrame([(i, f"made up text {i}" if i % 3 else None) for i in range(600)], "doc_id long, text string")
    whole = toxicity.toxicity(docs, labels, docs.columns)
    assert "_text" not in whole._jdf.queryExecution().analyzed().toString()
    got, plain = whole.collect(), {r.doc_id: r.score for r in toxicity.toxicity(docs, labels).collect()}
    assert {r.doc_id: (r.text, r.score) for r in got} == {r.doc_id: (r.text, plain[r.doc_id]) for r in docs.collect()}


def test_short_texts_join(spark):
    for texts in (["other text"], ["one"], ["a b c", ""], ["a b", None, "A  B"]):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_join(frame(spark, texts)).collect()}
        assert got == {i: (int(bool(t)), 0 if t == "A  B" else i) for i, t in enumerate(texts)}
    assert ngram_join.ngram_join(frame(spark, ["a"]).limit(0)).collect() == []


def test_repeated_rows_keep_their_lines(spark):
    line = " ".join(prose(1, 20))
    docs = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.dedup_lines(docs).collect()] == [1, 1]
    assert line_dedup.dedup_lines(docs.limit(0)).collect() == []
