"""Property tests: tokenising against a plain statement of the rule, order-free merges."""

from __future__ import annotations

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.functions.tokens import delimiter_tokens, whitespace_tokens
from tallyframe.plans import weather as W
from tests.test_text import java_split
from tests.test_weather import lines_df, record

CHARS = st.sampled_from(list("aB é,\t\n\x0b\f\r �-"))
LINES = st.lists(st.text(CHARS, max_size=12), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_tokenisers_match_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = df.select(whitespace_tokens("value").alias("w"), delimiter_tokens("value").alias("d")).collect()
    for v, row in zip(values, got):
        assert row.w == java_split(v)
        assert row.d == [t for t in v.replace("\t", " ").split(" ") if t]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1901, 1905), st.integers(-300, 400), st.sampled_from("0125")),
                min_size=1, max_size=30),
       st.integers(1, 4))
def test_merged_summaries_equal_direct_mean_for_any_split(spark, readings, parts):
    lines = [record("000001-00000", y, f"{t:+05d}", q) for y, t, q in readings]
    df = lines_df(spark, lines).repartition(parts)
    direct = {r.year: r.mean_temperature for r in W.yearly_mean(df).collect()}
    pieces = [W.batch_summaries(piece) for piece in df.randomSplit([1.0] * parts, seed=3)]
    merged = W.merged_yearly_mean(reduce(lambda a, b: a.unionByName(b), pieces))
    assert {r.year: r.mean_temperature for r in merged.collect()} == direct
