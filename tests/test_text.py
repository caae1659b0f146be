"""Tokenising and word counts on small invented lines."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyframe.functions.tokens import whitespace_tokens
from tallyframe.plans import text as P
from tests.conftest import assert_same_rows

# Invented lines: mixed case, an empty line, leading/trailing white space with a tab, a blank line.
LINES = ["Red fox red", "", "  fox,\tRed ", " "]


def lines_df(spark, values, doc="d1"):
    rows = [(i + 1, doc, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, doc_name string, line_no int, value string")


def java_split(line: str) -> list[str]:
    """Brute-force statement of the whitespace rule."""
    ws = " \t\n\x0b\f\r"
    stripped = line.rstrip(ws)
    if line and not stripped:
        return []
    out, cur = [], ""
    i = 0
    while i < len(stripped):
        if stripped[i] in ws:
            out.append(cur)
            cur = ""
            while i < len(stripped) and stripped[i] in ws:
                i += 1
            continue
        cur += stripped[i]
        i += 1
    out.append(cur)
    return out


@pytest.mark.parametrize("line,expected", [
    ("", [""]), (" ", []), ("  a b", ["", "a", "b"]), ("a b  ", ["a", "b"]),
    ("a b\x0bc\r", ["a b", "c"]), ("\tx", ["", "x"]),
])
def test_whitespace_rule(spark, line, expected):
    got = spark.createDataFrame([(line,)], "value string").select(whitespace_tokens("value").alias("t")).first()["t"]
    assert got == expected == java_split(line)


def test_three_word_counts(spark):
    df = lines_df(spark, LINES)
    assert_same_rows(P.word_count_folded(df), [("", 2), ("fox", 1), ("fox,", 1), ("red", 3)])
    assert_same_rows(P.word_count_cased(df), [("", 2), ("Red", 2), ("fox", 1), ("fox,", 1), ("red", 1)])
    assert_same_rows(P.word_count_delimited(df), [("Red", 2), ("fox", 1), ("fox,", 1), ("red", 1)])


def test_counts_sum_to_token_count(spark):
    values = ["a  b", "A B c", "", "\t", "x y z x"] * 3
    df = lines_df(spark, values)
    total = sum(len(java_split(v)) for v in values)
    assert P.word_count_folded(df).agg({"n": "sum"}).first()[0] == total
    expected = Counter(t.lower() for v in values for t in java_split(v))
    assert_same_rows(P.word_count_folded(df), list(expected.items()))


def test_line_tokens_and_bigrams(spark):
    df = lines_df(spark, ["A b a b", " x"])
    assert_same_rows(P.line_tokens(df), [(1, 1, "A"), (1, 2, "b"), (1, 3, "a"), (1, 4, "b"), (2, 1, ""), (2, 2, "x")])
    assert_same_rows(P.bigram_counts(df), [("a", "b", 2), ("b", "a", 1)])


def test_document_stats_and_repeats(spark):
    a = [(1, "a", 1, "Hello world"), (2, "a", 2, "  "), (3, "a", 3, "boiler plate")]
    b = [(4, "b", 1, "boiler plate"), (5, "b", 2, "")]
    df = spark.createDataFrame(a + b, "line_id long, doc_name string, line_no int, value string")
    assert_same_rows(P.document_stats(df), [("a", 3, 1, 4, 4, 3), ("b", 2, 1, 2, 2, 2)])
    assert_same_rows(P.repeated_lines(df), [("boiler plate", 2, 2)])


def test_top_words_ties_by_code_point(spark):
    df = lines_df(spark, ["b a B A c", "é e"])
    assert [tuple(r) for r in P.top_words(df, k=3).orderBy("rank").collect()] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_tfidf_ranks_rare_terms_first(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, "common rare rare"), (2, "b", 1, "common other")],
        "line_id long, doc_name string, line_no int, value string")
    rows = {(r["doc_name"], r["rank"]): r for r in P.tfidf_top_terms(df).collect()}
    assert rows[("a", 1)]["term"] == "rare"
    assert rows[("a", 2)]["weight"] == 0.0
