"""Every query with a DuckDB statement of its result, over the shipped tables and the odd copy."""

from __future__ import annotations

import pytest

from tallyframe.plans import catalogue as C
from tallyframe.plans import ratings as R
from tallyframe.plans import text as T
from tallyframe.plans import weather as W
from tallyframe.sources import tables
from tests.conftest import assert_matches_sql, sf_dir


def _t(fn):
    return lambda s, d: fn(tables.text_lines(s, d))


def _w(fn):
    return lambda s, d: fn(tables.weather_lines(s, d))


CASES = {
    "word_count_folded": (_t(T.word_count_folded), T.WORD_COUNTS_FOLDED_SQL),
    "word_count_cased": (_t(T.word_count_cased), T.WORD_COUNTS_CASED_SQL),
    "word_count_delimited": (_t(T.word_count_delimited), T.WORD_COUNTS_DELIMITED_SQL),
    "top_words": (_t(T.top_words), T.TOP_WORDS_SQL),
    "line_tokens": (_t(T.line_tokens), T.LINE_TOKENS_SQL),
    "word_count_per_document": (_t(T.word_count_per_document), T.WORD_COUNTS_PER_DOCUMENT_SQL),
    "document_stats": (_t(T.document_stats), T.DOCUMENT_STATS_SQL),
    "bigram_counts": (_t(T.bigram_counts), T.BIGRAM_COUNTS_SQL),
    "tfidf_top_terms": (_t(T.tfidf_top_terms), T.TFIDF_TOP_TERMS_SQL),
    "word_index": (_t(T.word_index), T.WORD_INDEX_SQL),
    "repeated_lines": (_t(T.repeated_lines), T.REPEATED_LINES_SQL),
    "readings": (_w(W.readings), W.PARSED_READINGS_SQL),
    "malformed_lines": (_w(W.malformed_lines), W.MALFORMED_LINES_SQL),
    "valid_readings": (_w(W.valid_readings), W.VALID_READINGS_SQL),
    "dedup_lines": (_w(W.dedup_lines), W.DEDUP_LINES_SQL),
    "yearly_mean": (_w(W.yearly_mean), W.YEARLY_MEAN_SQL),
    "merged_yearly_mean": (_w(lambda l: W.merged_yearly_mean(W.batch_summaries(l))), W.YEARLY_MEAN_SQL),
    "yearly_mean_by_era": (_w(W.yearly_mean_by_era), W.YEARLY_MEAN_BY_ERA_SQL),
    "distinct_readings": (_w(W.distinct_readings), W.DISTINCT_READINGS_SQL),
    "yearly_max_stations": (_w(W.yearly_max_stations), W.YEARLY_MAX_STATIONS_SQL),
    "yearly_max_keep_missing": (_w(lambda l: W.yearly_max_stations(l, keep_missing=True)),
                                W.YEARLY_MAX_STATIONS_KEEP_MISSING_SQL),
    "yearly_min_stations": (_w(W.yearly_min_stations), W.YEARLY_MIN_STATIONS_SQL),
    "yearly_mean_valid": (_w(W.yearly_mean_valid), W.YEARLY_MEAN_VALID_SQL),
    "monthly_mean_temperature": (_w(W.monthly_mean_temperature), W.MONTHLY_MEAN_TEMPERATURE_SQL),
    "station_year_stats": (_w(W.station_year_stats), W.STATION_YEAR_STATS_SQL),
    "station_extremes": (_w(W.station_extremes), W.STATION_EXTREMES_SQL),
    "quality_code_counts": (_w(W.quality_code_counts), W.QUALITY_CODE_COUNTS_SQL),
    "station_monthly_normals": (_w(W.station_monthly_normals), W.STATION_MONTHLY_NORMALS_SQL),
    "reading_anomalies": (_w(W.reading_anomalies), W.READING_ANOMALIES_SQL),
    "station_year_gaps": (_w(W.station_year_gaps), W.STATION_YEAR_GAPS_SQL),
    "segment_count": (lambda s, d: C.segment_count(tables.users(s, d)), C.SEGMENT_COUNT_SQL),
    "oldest_in_segment": (lambda s, d: C.oldest_in_segment(tables.users(s, d)), C.OLDEST_IN_SEGMENT_SQL),
    "segment_counts": (lambda s, d: C.segment_counts(tables.users(s, d)), C.SEGMENT_COUNTS_SQL),
    "oldest_per_segment": (lambda s, d: C.oldest_per_segment(tables.users(s, d)), C.OLDEST_PER_SEGMENT_SQL),
    "genre_counts": (lambda s, d: C.genre_counts(tables.movies(s, d)), C.GENRE_COUNTS_SQL),
    "movie_genre_preview": (lambda s, d: C.movie_genre_preview(tables.movies(s, d)), C.MOVIE_GENRE_PREVIEW_SQL),
    "genre_counts_all": (lambda s, d: C.genre_counts_all(tables.movies(s, d)), C.GENRE_COUNTS_ALL_SQL),
    "genre_cooccurrence": (lambda s, d: C.genre_cooccurrence(tables.movies(s, d)), C.GENRE_COOCCURRENCE_SQL),
    "title_year_counts": (lambda s, d: C.title_year_counts(tables.movies(s, d)), C.TITLE_YEAR_COUNTS_SQL),
    "clean_ratings": (lambda s, d: R.clean_ratings(tables.ratings(s, d), tables.users(s, d), tables.movies(s, d)),
                      R.CLEAN_RATINGS_SQL),
    "latest_rating_per_pair": (lambda s, d: R.latest_rating_per_pair(tables.ratings(s, d)),
                               R.LATEST_RATING_PER_PAIR_SQL),
    "rating_history": (lambda s, d: R.rating_history(tables.ratings(s, d)), R.RATING_HISTORY_SQL),
    "rater_retention": (lambda s, d: R.rater_retention(tables.ratings(s, d)), R.RATER_RETENTION_SQL),
    "segment_favourites": (lambda s, d: R.segment_favourites(tables.users(s, d), tables.movies(s, d), tables.ratings(s, d)),
                           R.SEGMENT_FAVOURITES_SQL),
    "orphan_ratings": (lambda s, d: R.orphan_ratings(tables.ratings(s, d), tables.users(s, d), tables.movies(s, d)),
                       R.ORPHAN_RATINGS_SQL),
    "ratings_enriched": (lambda s, d: R.ratings_enriched(tables.ratings(s, d), tables.users(s, d),
                                                         tables.movies(s, d)), R.RATINGS_ENRICHED_SQL),
    "movie_rating_stats": (lambda s, d: R.movie_rating_stats(tables.ratings(s, d), tables.movies(s, d)),
                           R.MOVIE_RATING_STATS_SQL),
    "genre_rating_stats": (lambda s, d: R.genre_rating_stats(tables.ratings(s, d), tables.movies(s, d)),
                           R.GENRE_RATING_STATS_SQL),
    "genre_rating_trends": (lambda s, d: R.genre_rating_trends(tables.ratings(s, d), tables.movies(s, d)),
                            R.GENRE_RATING_TRENDS_SQL),
    "top_rated_movies": (lambda s, d: R.top_rated_movies(tables.ratings(s, d), tables.movies(s, d)),
                         R.TOP_RATED_MOVIES_SQL),
    "occupation_genre_preferences": (lambda s, d: R.occupation_genre_preferences(
        tables.ratings(s, d), tables.users(s, d), tables.movies(s, d)), R.OCCUPATION_GENRE_PREFERENCES_SQL),
    "user_activity_stats": (lambda s, d: R.user_activity_stats(tables.ratings(s, d)), R.USER_ACTIVITY_STATS_SQL),
    "rating_histogram": (lambda s, d: R.rating_histogram(tables.ratings(s, d)), R.RATING_HISTOGRAM_SQL),
    "five_star_movies": (lambda s, d: R.five_star_movies(tables.ratings(s, d)), R.FIVE_STAR_MOVIES_SQL),
    "rated_titles_in_genre": (lambda s, d: R.rated_titles_in_genre(tables.movies(s, d), tables.ratings(s, d)),
                              R.RATED_TITLES_IN_GENRE_SQL),
    "daily_ratings": (lambda s, d: R.daily_ratings(tables.ratings(s, d)), R.DAILY_RATINGS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, name, scale):
    fn, sql = CASES[name]
    data = sf_dir(scale)
    assert_matches_sql(fn(spark, data), data, sql)
