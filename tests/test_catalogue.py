"""User, movie and rating queries on small invented rows."""

from __future__ import annotations

from tallyframe.plans import catalogue as C
from tallyframe.plans import ratings as R
from tests.conftest import assert_same_rows

USERS = [(1, 40, "M", "lawyer", "00501"), (2, 61, "F", "lawyer", "00502"), (3, 61, "F", "lawyer", "00503"),
         (4, None, "F", "lawyer", "00504"), (5, 70, "M", "Lawyer", "00505"), (6, 33, "M", "lawyer ", "00506"),
         (7, 50, "m", "lawyer", None)]
MOVIES = [(1, 'Attic "Map", The', "Adventure|Comedy"), (2, "a quiet pier", "Drama||Comedy"),
          (3, "Salt Road (1999)", "Adventures"), (4, "Amber Hill (2001) ", "Adventure"), (5, " an island", None),
          (6, "Another", "Comedy|Comedy|")]
RATINGS = [(1, 1, "5", 100), (2, 1, "5", 100), (1, 2, "5", 100), (1, 3, "5.0", 100), (1, 4, "4.5", 100),
           (1, 99, "5", 100), (2, 2, " 4 ", 50), (2, 2, "3", 60), (2, 2, "3", 60), (3, 1, "five", 10),
           (3, 1, "0", 10), (9, 6, "", 5)]


def users(spark):
    return spark.createDataFrame(USERS, "user_id long, age int, gender string, occupation string, zip_code string")


def movies(spark):
    return spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")


def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating string, rated_at long")


def test_segments(spark):
    assert C.segment_count(users(spark)).first()["n"] == 1
    assert C.segment_count(users(spark), "pilot", "M").first()["n"] == 0
    assert C.oldest_in_segment(users(spark)).first()["user_id"] == 2
    assert C.oldest_in_segment(users(spark), "pilot", "F").count() == 0
    assert_same_rows(C.oldest_per_segment(users(spark)), [
        ("lawyer", "M", 1, 40), ("lawyer", "F", 2, 61), ("Lawyer", "M", 5, 70),
        ("lawyer ", "M", 6, 33), ("lawyer", "m", 7, 50)])


def test_genre_queries(spark):
    assert_same_rows(C.genre_counts(movies(spark)), [("Adventure", 2), ("Comedy", 4), ("Drama", 1)])
    assert_same_rows(C.genre_counts_all(movies(spark)), [
        ("Adventure", 2, 2), ("Comedy", 4, 3), ("Drama", 1, 1), ("Adventures", 1, 1)])
    assert_same_rows(C.genre_cooccurrence(movies(spark)), [("Adventure", "Comedy", 1), ("Comedy", "Drama", 1)])
    assert_same_rows(C.title_year_counts(movies(spark)), [(1999, 1), (2001, 1)])
    prev = {r.movie_id: r for r in C.movie_genre_preview(movies(spark)).collect()}
    assert prev[2].genres == ["Drama", "Comedy"] and prev[2].starts_lower_a and not prev[2].starts_upper_a
    assert prev[5].genres is None and not prev[5].starts_lower_a


def test_rated_titles(spark):
    rows = R.rated_titles_in_genre(movies(spark), ratings(spark)).collect()
    assert [(r.MovieId, r.Genre, r.Rating, r.Title) for r in rows] == [
        (1, "Adventure", 5, 'Attic "Map", The'), (3, "Adventure", 5, "Salt Road (1999)")]


def test_clean_and_current(spark):
    clean = R.clean_ratings(ratings(spark), users(spark), movies(spark))
    assert clean.count() == 7
    latest = {(r.user_id, r.movie_id): r for r in R.latest_rating_per_pair(ratings(spark)).collect()}
    assert latest[(2, 2)].stars == 3.0 and latest[(2, 2)].ratings_seen == 3
    assert (3, 1) not in latest and (9, 6) not in latest and (1, 99) in latest
    rejected = {(r.user_id, r.movie_id): r.reason for r in R.rejected_ratings(ratings(spark), users(spark), movies(spark)).collect()}
    assert rejected == {(1, 99): "unknown movie", (3, 1): "bad rating", (9, 6): "bad rating"}
    orphans = R.orphan_ratings(ratings(spark), users(spark), movies(spark))
    assert_same_rows(orphans, [(1, 99, "5", 100, False, True), (9, 6, "", 5, True, False)])


def test_movie_stats(spark):
    stats = {r.movie_id: r for r in R.movie_rating_stats(ratings(spark), movies(spark)).collect()}
    assert stats[1].raters == 2 and stats[1].mean_stars == 5.0 and stats[1].five_star == 2
    assert stats[5].raters == 0 and stats[5].mean_stars is None and stats[5].five_star == 0
    assert_same_rows(R.rating_histogram(ratings(spark)).where("movie_id = 2"), [(2, 5.0, 1), (2, 3.0, 1)])


def test_later_log_updates_current_ratings(spark, scratch):
    # Invented logs: the second one, of one newer rating, is delivered twice.
    from tallyframe.jobs.ratings import latest_rating_per_pair

    schema = "user_id long, movie_id long, rating string, rated_at long"
    for name, rows in (("a", [(1, 1, "3", 100), (2, 1, "4", 100)]), ("b", [(1, 1, "5", 200)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/ratings.parquet")
    for name in ("a", "b", "b"):
        got = latest_rating_per_pair(spark, f"{scratch}/{name}", f"{scratch}/out", batch=name)
    assert sorted((r.user_id, r.stars, r.ratings_seen) for r in got.collect()) == [(1, 5.0, 2), (2, 4.0, 1)]
