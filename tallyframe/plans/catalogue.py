"""Queries over the user profiles and the movie catalogue.

Users: (user_id, age, gender, occupation, zip_code).  Movies: (movie_id, title, genres),
``genres`` being a pipe-separated list.  Values are compared exactly as stored: case and
spaces matter and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.ratings import genre_pieces, starts_with_char, title_year


def segment_count(users: DataFrame, occupation: str = "lawyer", gender: str = "M") -> DataFrame:
    """(n): users of one exact (occupation, gender) segment with a non-null id; 0 when none."""
    seg = users.where((F.col("occupation") == occupation) & (F.col("gender") == gender))
    return seg.agg(F.count("user_id").alias("n"))


def oldest_in_segment(users: DataFrame, occupation: str = "lawyer", gender: str = "F") -> DataFrame:
    """(user_id) of the oldest user of the segment; null ages last, ties to the lowest id."""
    seg = users.where((F.col("occupation") == occupation) & (F.col("gender") == gender))
    return seg.orderBy(F.col("age").desc_nulls_last(), F.col("user_id").asc_nulls_last()) \
        .limit(1).select("user_id")


def segment_counts(users: DataFrame) -> DataFrame:
    """(occupation, gender, n) for every segment as stored, null being a value of its own."""
    return users.groupBy("occupation", "gender").agg(F.count(F.lit(1)).alias("n"))


def oldest_per_segment(users: DataFrame) -> DataFrame:
    """(occupation, gender, user_id, age): the oldest user of every segment with both fields.

    One aggregation: the minimum of (age is null, -age, user_id) is the oldest user, null
    ages last and ties to the lowest id; it combines map-side like any minimum.
    """
    seg = users.where(F.col("occupation").isNotNull() & F.col("gender").isNotNull())
    pick = F.min(F.struct(F.col("age").isNull().alias("no_age"), (-F.col("age")).alias("neg_age"),
                          F.col("user_id").alias("user_id"), F.col("age").alias("age"))).alias("p")
    g = seg.groupBy("occupation", "gender").agg(pick)
    return g.select("occupation", "gender", F.col("p.user_id").alias("user_id"), F.col("p.age").alias("age"))


def genre_counts(movies: DataFrame, initials: tuple[str, ...] = ("a", "A")) -> DataFrame:
    """(genre, n): genre entries of movies whose title starts with one of ``initials``."""
    cond = F.lit(False)
    for ch in initials:
        cond = cond | starts_with_char("title", ch)
    pieces = movies.where(cond).select(F.explode(genre_pieces("genres")).alias("genre"))
    return pieces.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def movie_genre_preview(movies: DataFrame) -> DataFrame:
    """(movie_id, genres ARRAY, starts_lower_a, starts_upper_a): the catalogue preview."""
    return movies.select("movie_id", genre_pieces("genres").alias("genres"),
                         starts_with_char("title", "a").alias("starts_lower_a"),
                         starts_with_char("title", "A").alias("starts_upper_a"))


def genre_counts_all(movies: DataFrame) -> DataFrame:
    """(genre, n, movies): entries over the whole catalogue and distinct movies listing each."""
    pieces = movies.select("movie_id", F.explode(genre_pieces("genres")).alias("genre"))
    return pieces.groupBy("genre").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_distinct("movie_id").alias("movies"))


def distinct_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): each distinct genre entry of a movie once."""
    return movies.select("movie_id", F.explode(F.array_distinct(genre_pieces("genres"))).alias("genre"))


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """(first, second, movies): unordered pairs of different entries listed by the same movie.

    Pairs come from each movie's own short, de-duplicated genre list (sorted, so
    first < second), never from a join.
    """
    g = F.array_sort(F.array_distinct(genre_pieces("genres")))
    n = F.size(g)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.sequence(i + 1, F.greatest(n, i + 1)),
                              lambda j: F.struct(F.element_at(g, i).alias("first"), F.element_at(g, j).alias("second")))))
    exploded = movies.where(F.size(g) >= 2).select(F.explode(pairs).alias("p")) \
        .where(F.col("p.first") < F.col("p.second"))
    return exploded.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")) \
        .agg(F.count(F.lit(1)).alias("movies"))


def title_year_counts(movies: DataFrame) -> DataFrame:
    """(year, movies): catalogue movies per release year read from a trailing '(YYYY)'."""
    y = movies.select(title_year("title").alias("year")).where(F.col("year").isNotNull())
    return y.groupBy("year").agg(F.count(F.lit(1)).alias("movies"))


# ---------------------------------------------------------------------------------------
# DuckDB statements over the raw ``users`` and ``movies`` views.
# ---------------------------------------------------------------------------------------

_PIECES = "list_filter(string_split(genres, '|'), lambda g: g <> '')"

SEGMENT_COUNT_SQL = """
SELECT count(user_id)::BIGINT AS n FROM users WHERE occupation = 'lawyer' AND gender = 'M'"""

OLDEST_IN_SEGMENT_SQL = """
SELECT user_id FROM users WHERE occupation = 'lawyer' AND gender = 'F'
ORDER BY age DESC NULLS LAST, user_id LIMIT 1"""

SEGMENT_COUNTS_SQL = """
SELECT occupation, gender, count(*)::BIGINT AS n FROM users GROUP BY 1, 2"""

OLDEST_PER_SEGMENT_SQL = """
SELECT occupation, gender, user_id, age FROM (
  SELECT *, row_number() OVER (PARTITION BY occupation, gender ORDER BY age DESC NULLS LAST, user_id) AS r
  FROM users WHERE occupation IS NOT NULL AND gender IS NOT NULL)
WHERE r = 1"""

GENRE_COUNTS_SQL = f"""
SELECT genre, count(*)::BIGINT AS n
FROM (SELECT unnest({_PIECES}) AS genre FROM movies WHERE substr(title, 1, 1) IN ('a', 'A'))
GROUP BY 1"""

MOVIE_GENRE_PREVIEW_SQL = f"""
SELECT movie_id, {_PIECES} AS genres,
       coalesce(substr(title, 1, 1) = 'a', false) AS starts_lower_a,
       coalesce(substr(title, 1, 1) = 'A', false) AS starts_upper_a
FROM movies"""

GENRE_COUNTS_ALL_SQL = f"""
SELECT genre, count(*)::BIGINT AS n, count(DISTINCT movie_id)::BIGINT AS movies
FROM (SELECT movie_id, unnest({_PIECES}) AS genre FROM movies)
GROUP BY 1"""

GENRE_COOCCURRENCE_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest({_PIECES}) AS genre FROM movies)
SELECT a.genre AS first, b.genre AS second, count(*)::BIGINT AS movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2"""

TITLE_YEAR_COUNTS_SQL = r"""
SELECT CAST(regexp_extract(regexp_replace(title, '[ \t\n\x0B\f\r]+$', ''), '\(([0-9]{4})\)$', 1) AS INTEGER) AS year,
       count(*)::BIGINT AS movies
FROM movies
WHERE regexp_matches(regexp_replace(title, '[ \t\n\x0B\f\r]+$', ''), '\([0-9]{4}\)$')
GROUP BY 1"""
