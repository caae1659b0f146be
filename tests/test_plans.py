"""Physical plans: built-in expressions only, pruned scans, bounded top-k, partial window limits."""

from __future__ import annotations

import pytest

from tallyframe.plans import catalogue as C
from tallyframe.plans import ratings as R
from tallyframe.plans import text as T
from tallyframe.plans import weather as W
from tallyframe.sources import tables
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def frames(spark):
    d = sf_dir("sf0.01")
    t, w = tables.text_lines(spark, d), tables.weather_lines(spark, d)
    u, m, r = tables.users(spark, d), tables.movies(spark, d), tables.ratings(spark, d)
    return {
        "word_count_folded": T.word_count_folded(t), "bigram_counts": T.bigram_counts(t),
        "tfidf_top_terms": T.tfidf_top_terms(t), "yearly_mean": W.yearly_mean(w),
        "yearly_max_stations": W.yearly_max_stations(w), "reading_anomalies": W.reading_anomalies(w),
        "station_extremes": W.station_extremes(w), "genre_cooccurrence": C.genre_cooccurrence(m),
        "clean_ratings": R.clean_ratings(r, u, m), "user_activity_stats": R.user_activity_stats(r),
        "occupation_genre_preferences": R.occupation_genre_preferences(r, u, m),
    }


def test_sql_only_queries_stay_in_the_jvm(spark):
    for name, df in frames(spark).items():
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_yearly_max_limits_ties_before_the_shuffle(spark):
    text = plan_text(W.yearly_max_stations(tables.weather_lines(spark, sf_dir("sf0.01"))))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("make", [
    lambda s, d: C.oldest_in_segment(tables.users(s, d)),
    lambda s, d: R.rated_titles_in_genre(tables.movies(s, d), tables.ratings(s, d)),
    lambda s, d: T.top_words(tables.text_lines(s, d)),
])
def test_top_k_is_bounded(spark, make):
    assert "TakeOrderedAndProject" in plan_text(make(spark, sf_dir("sf0.01")))


def test_scans_read_only_needed_columns(spark):
    d = sf_dir("sf0.01")
    text = plan_text(C.segment_count(tables.users(spark, d)))
    assert "ReadSchema: struct<user_id:bigint,gender:string,occupation:string>" in text
    assert "PushedFilters: [IsNotNull(occupation), IsNotNull(gender), EqualTo(occupation,lawyer), EqualTo(gender,M)]" in text
    text = plan_text(W.yearly_mean(tables.weather_lines(spark, d)))
    assert "ReadSchema: struct<line:string>" in text


def test_per_document_top_terms_limit_before_shuffle(spark):
    text = plan_text(T.tfidf_top_terms(tables.text_lines(spark, sf_dir("sf0.01"))))
    assert "WindowGroupLimit" in text


def test_current_ratings_are_not_sorted(spark):
    text = plan_text(R.latest_rating_per_pair(tables.ratings(spark, sf_dir("sf0.01"))))
    assert "HashAggregate" in text and "Sort" not in text


def test_weather_lines_are_tested_once_before_parsing(spark):
    lines = tables.weather_lines(spark, sf_dir("sf0.01"))
    for df in (W.valid_readings(lines), W.yearly_mean(lines)):
        filters = [x for x in plan_text(df).split("\n") if "- Filter" in x]
        assert sum(x.count("RLIKE") for x in filters) == 1
