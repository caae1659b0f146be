"""Queries over the rating log (user_id, movie_id, rating text, rated_at seconds).

Ratings are validated with column expressions: ``stars`` is the trimmed text read as a
decimal and kept only when it is one of 0.5, 1.0, ..., 5.0.  The *current* rating of a
(user, movie) pair is its latest valid row, ties going to the higher stars.

Joins with the user and movie tables are written as plain equi-joins and semi/anti
joins; adaptive execution broadcasts a side whose measured size is small and otherwise
keeps a shuffle join, splitting the partitions of a hot movie or user.  Aggregations that
only need per-movie figures are pre-aggregated before joining, so a movie drawing a large
share of the log reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.ratings import (
    epoch_seconds_to_ts, genre_pieces, is_five_star, ranked_stars, ranked_time, rating_rank, stars)


def with_stars(ratings: DataFrame) -> DataFrame:
    """The raw rows plus ``stars`` (null when invalid)."""
    return ratings.withColumn("stars", stars("rating"))


def valid_rows(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, stars, rated_at seconds) for rows with valid stars; repeats kept."""
    return with_stars(ratings).where(F.col("stars").isNotNull()).select("user_id", "movie_id", "stars", "rated_at")


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def clean_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, movie_id, stars, rated_at TIMESTAMP): distinct raw rows with valid stars
    naming a known user and a known movie."""
    rows = ratings.distinct()
    ok = with_stars(rows).where(F.col("stars").isNotNull())
    ok = ok.join(_keys(users, "user_id"), "user_id", "left_semi").join(_keys(movies, "movie_id"), "movie_id", "left_semi")
    return ok.select("user_id", "movie_id", "stars", epoch_seconds_to_ts("rated_at").alias("rated_at"))


def rejected_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Raw rows (repeats collapsed) that are not clean, with ``reason``: the first of
    'bad rating', 'unknown user', 'unknown movie'."""
    rows = with_stars(ratings.distinct())
    ku = _keys(users, "user_id").withColumn("_ku", F.lit(True))
    km = _keys(movies, "movie_id").withColumn("_km", F.lit(True))
    j = rows.join(ku, "user_id", "left").join(km, "movie_id", "left")
    reason = (F.when(F.col("stars").isNull(), F.lit("bad rating"))
              .when(F.col("_ku").isNull(), F.lit("unknown user"))
              .when(F.col("_km").isNull(), F.lit("unknown movie")))
    return j.select("user_id", "movie_id", "rating", "rated_at", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def latest_ranks(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, last, ratings_seen): the latest valid row of every pair as one number
    (:func:`tallyframe.functions.ratings.rating_rank`), and how many valid rows it has."""
    return valid_rows(ratings).groupBy("user_id", "movie_id").agg(
        F.max(rating_rank()).alias("last"), F.count(F.lit(1)).alias("ratings_seen"))


def from_latest_ranks(ranks: DataFrame) -> DataFrame:
    """The current ratings that :func:`latest_ranks` stands for."""
    return ranks.select("user_id", "movie_id", ranked_stars("last").alias("stars"),
                    epoch_seconds_to_ts(ranked_time("last")).alias("rated_at"), "ratings_seen")


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, stars, rated_at, ratings_seen): the current rating of every pair
    with a valid row (unknown ids kept).  One aggregation on the pair: the maximum of
    (rated_at, stars) is the latest row, ties to the higher stars."""
    return from_latest_ranks(latest_ranks(ratings))


def rating_history(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, stars, valid_from, valid_to): every rating with the period in which
    it was current; the current ones have no end.  Of several rows of a pair at one time the
    highest stars count."""
    rows = valid_rows(ratings).groupBy("user_id", "movie_id", "rated_at").agg(F.max("stars").alias("stars"))
    later = F.lead("rated_at").over(Window.partitionBy("user_id", "movie_id").orderBy("rated_at"))
    return rows.select("user_id", "movie_id", "stars", epoch_seconds_to_ts("rated_at").alias("valid_from"),
                       epoch_seconds_to_ts(later).alias("valid_to"))


def ratings_as_of(history: DataFrame, moment) -> DataFrame:
    """(user_id, movie_id, stars) as they were at ``moment`` (a datetime or a timestamp column)."""
    moment = F.lit(moment)
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))) \
        .select("user_id", "movie_id", "stars")


def rater_retention(ratings: DataFrame) -> DataFrame:
    """(cohort, month, users, cohort_users, share): how many of the users whose first valid
    rating fell in month ``cohort`` rated in ``month``.  Months are their first days, in UTC."""
    month = F.trunc(epoch_seconds_to_ts("rated_at"), "month")
    active = valid_rows(ratings).where("user_id IS NOT NULL").select("user_id", month.alias("month")).distinct()
    began = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    counts = began.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("users"))
    # Every user of a cohort is active in its first month.
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort", "month", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("share"))


def segment_favourites(users: DataFrame, movies: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """(occupation, gender, rank, movie_id, title, fans): the ``k`` movies that most users of a
    segment currently rate five stars; ties by lowest movie_id.

    Fans are counted per segment and movie before titles join, and each task passes on only
    its own best ``k`` of a segment."""
    fans = current_ratings(ratings).where("stars = 5.0").select("user_id", "movie_id")
    segments = users.where("occupation IS NOT NULL AND gender IS NOT NULL").select("user_id", "occupation", "gender")
    known = fans.join(segments, "user_id").join(_keys(movies, "movie_id"), "movie_id", "left_semi")
    counts = known.groupBy("occupation", "gender", "movie_id").agg(F.count(F.lit(1)).alias("fans"))
    best = Window.partitionBy("occupation", "gender").orderBy(F.desc("fans"), "movie_id")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(movies.select("movie_id", "title"), "movie_id") \
        .select("occupation", "gender", "rank", "movie_id", "title", "fans")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, stars, rated_at) of every pair's current rating."""
    return latest_rating_per_pair(ratings).drop("ratings_seen")


def orphan_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Raw rows (repeats kept) naming a user or a movie missing from the user or movie table."""
    ku = _keys(users, "user_id").withColumn("_ku", F.lit(True))
    km = _keys(movies, "movie_id").withColumn("_km", F.lit(True))
    j = ratings.join(ku, "user_id", "left").join(km, "movie_id", "left")
    return j.select("user_id", "movie_id", "rating", "rated_at",
                    F.col("_ku").isNull().alias("unknown_user"), F.col("_km").isNull().alias("unknown_movie")) \
        .where(F.col("unknown_user") | F.col("unknown_movie"))


def ratings_enriched(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every valid row of a known user and movie with the movie's title and genres and the
    user's age, gender and occupation; repeats and re-ratings each give a row."""
    v = valid_rows(ratings)
    u = users.select("user_id", "age", "gender", "occupation")
    m = movies.select("movie_id", "title", "genres")
    j = v.join(m, "movie_id").join(u, "user_id")
    return j.select("user_id", "movie_id", "stars", epoch_seconds_to_ts("rated_at").alias("rated_at"),
                    "title", "genres", "age", "gender", "occupation")


def _per_movie(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.sum("stars").alias("total"),
        F.sum((F.col("stars") == 5.0).cast("long")).alias("five_star"))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(movie_id, title, raters, mean_stars, five_star) for every catalogue movie."""
    per = _per_movie(current_ratings(ratings))
    j = movies.select("movie_id", "title").join(per, "movie_id", "left")
    return j.select("movie_id", "title", F.coalesce("raters", F.lit(0)).cast("long").alias("raters"),
                    (F.col("total") / F.col("raters")).alias("mean_stars"),
                    F.coalesce("five_star", F.lit(0)).cast("long").alias("five_star"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, ratings, mean_stars) over current ratings; each movie counts once per entry."""
    per = _per_movie(current_ratings(ratings))
    g = movies.select("movie_id", F.explode(F.array_distinct(genre_pieces("genres"))).alias("genre"))
    j = g.join(per, "movie_id")
    a = j.groupBy("genre").agg(F.sum("raters").alias("ratings"), F.sum("total").alias("total"))
    return a.select("genre", "ratings", (F.col("total") / F.col("ratings")).alias("mean_stars"))


def genre_rating_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, year, ratings, mean_stars): how a genre entry was received, by the UTC year of
    the current ratings.  They are summed per movie and year before genres multiply them."""
    per = current_ratings(ratings).groupBy("movie_id", F.year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    g = movies.select("movie_id", F.explode(F.array_distinct(genre_pieces("genres"))).alias("genre"))
    a = g.join(per, "movie_id").groupBy("genre", "year").agg(F.sum("n").alias("ratings"), F.sum("total").alias("total"))
    return a.select("genre", "year", "ratings", (F.col("total") / F.col("ratings")).alias("mean_stars"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_raters: int = 50, k: int = 20) -> DataFrame:
    """(rank, movie_id, title, raters, mean_stars): the best means among movies with at least
    ``min_raters`` raters; ties by more raters, then lower id."""
    stats = movie_rating_stats(ratings, movies).where(F.col("raters") >= min_raters)
    order = [F.col("mean_stars").desc(), F.col("raters").desc(), F.col("movie_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "movie_id", "title", "raters", "mean_stars")


def occupation_genre_preferences(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """(occupation, genre, ratings, mean_stars, users) over current ratings of known users
    with an occupation and known movies."""
    cur = current_ratings(ratings)
    u = users.where(F.col("occupation").isNotNull()).select("user_id", "occupation")
    g = movies.select("movie_id", F.explode(F.array_distinct(genre_pieces("genres"))).alias("genre"))
    j = cur.join(u, "user_id").join(g, "movie_id")
    return j.groupBy("occupation", "genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("stars").alias("mean_stars"),
        F.count_distinct("user_id").alias("users"))


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """(user_id, rows, movies, mean_stars, first_at, last_at) per user with a valid row.

    Two aggregations: per pair (latest rating, row count, first time), then per user.  The
    first shuffles on the pair, spreading a very active user over many tasks.
    """
    v = valid_rows(ratings)
    pairs = v.groupBy("user_id", "movie_id").agg(
        F.max(rating_rank()).alias("last"), F.count(F.lit(1)).alias("n"), F.min("rated_at").alias("first"))
    u = pairs.groupBy("user_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("movies"),
        F.avg(ranked_stars("last")).alias("mean_stars"), F.min("first").alias("first_at"),
        F.max(ranked_time("last")).alias("last_at"))
    return u.select("user_id", "rows", "movies", "mean_stars",
                    epoch_seconds_to_ts("first_at").alias("first_at"), epoch_seconds_to_ts("last_at").alias("last_at"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """(movie_id, stars, n): how many pairs currently hold each star value, per movie."""
    return current_ratings(ratings).groupBy("movie_id", "stars").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(movie_id, raters): HyperLogLog++ estimate of distinct users with a valid row."""
    return valid_rows(ratings).groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("raters"))


def five_star_movies(ratings: DataFrame) -> DataFrame:
    """(movie_id, first_at, rows): movies with a five-star row, when first and how often."""
    f = ratings.where(is_five_star("rating"))
    g = f.groupBy("movie_id").agg(F.min("rated_at").alias("first"), F.count(F.lit(1)).alias("rows"))
    return g.select("movie_id", epoch_seconds_to_ts("first").alias("first_at"), "rows")


def rated_titles_in_genre(movies: DataFrame, ratings: DataFrame, genre: str = "Adventure",
                          k: int = 20) -> DataFrame:
    """(MovieId, Genre, Rating, Title): the ``k`` lowest ids among movies whose genres text
    contains ``genre`` and that have a five-star row.  The rated ids are de-duplicated
    before the semi join; the top ``k`` is a bounded ``TakeOrderedAndProject``."""
    rated = ratings.where(is_five_star("rating")).select("movie_id").distinct()
    m = movies.where(F.col("genres").contains(genre)).join(rated, "movie_id", "left_semi")
    top = m.orderBy("movie_id").limit(k)
    return top.select(F.col("movie_id").alias("MovieId"), F.lit(genre).alias("Genre"),
                      F.lit(5).cast("int").alias("Rating"), F.col("title").alias("Title"))


def daily_ratings(ratings: DataFrame) -> DataFrame:
    """(day, rows, valid, mean_stars) by UTC day of rated_at."""
    r = with_stars(ratings).withColumn("day", F.to_date(epoch_seconds_to_ts("rated_at")))
    g = r.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.count("stars").alias("valid"),
                             F.sum("stars").alias("total"))
    return g.select("day", "rows", "valid", (F.col("total") / F.col("valid")).alias("mean_stars"))


# ---------------------------------------------------------------------------------------
# DuckDB statements over the raw ``ratings``, ``users`` and ``movies`` views.
# ---------------------------------------------------------------------------------------

_STARS_CTE = r"""
WITH r0 AS (SELECT *, regexp_replace(rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM ratings),
r1 AS (SELECT *, CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN t::DOUBLE END AS x FROM r0),
rs AS (SELECT user_id, movie_id, rating, rated_at, x,
              CASE WHEN x * 2 = floor(x * 2) AND x >= 0.5 AND x <= 5.0 THEN x END AS stars FROM r1),
v AS (SELECT user_id, movie_id, stars, rated_at FROM rs WHERE stars IS NOT NULL),
cur AS (SELECT user_id, movie_id, arg_max(stars, (rated_at, stars)) AS stars, max(rated_at) AS rated_at,
               count(*) AS ratings_seen FROM v GROUP BY 1, 2)
"""

_PIECES = "list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> ''))"

CLEAN_RATINGS_SQL = _STARS_CTE + """
SELECT DISTINCT user_id, movie_id, stars, make_timestamp(rated_at * 1000000) AS rated_at,
       rating AS _raw
FROM rs WHERE stars IS NOT NULL AND user_id IN (SELECT user_id FROM users)
  AND movie_id IN (SELECT movie_id FROM movies)"""
CLEAN_RATINGS_SQL = "SELECT user_id, movie_id, stars, rated_at FROM (" + CLEAN_RATINGS_SQL + ")"

RATING_HISTORY_SQL = _STARS_CTE + """
, h AS (SELECT user_id, movie_id, rated_at, max(stars) AS stars FROM v GROUP BY 1, 2, 3)
SELECT user_id, movie_id, stars, make_timestamp(rated_at * 1000000) AS valid_from,
       make_timestamp(lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) * 1000000) AS valid_to
FROM h"""

RATER_RETENTION_SQL = _STARS_CTE + """
, m AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month FROM v),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort, month, count(*)::BIGINT AS users, cohort_users::BIGINT AS cohort_users, count(*) / cohort_users AS share
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_users"""

SEGMENT_FAVOURITES_SQL = _STARS_CTE + """
, f AS (SELECT occupation, gender, movie_id, title, count(*)::BIGINT AS fans
        FROM cur JOIN users USING (user_id) JOIN movies USING (movie_id)
        WHERE stars = 5.0 AND occupation IS NOT NULL AND gender IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT occupation, gender, rank, movie_id, title, fans
FROM (SELECT *, row_number() OVER (PARTITION BY occupation, gender ORDER BY fans DESC, movie_id)::INTEGER AS rank FROM f)
WHERE rank <= 20"""

LATEST_RATING_PER_PAIR_SQL = _STARS_CTE + """
SELECT user_id, movie_id, stars, make_timestamp(rated_at * 1000000) AS rated_at, ratings_seen::BIGINT AS ratings_seen
FROM cur"""

ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS unknown_user,
       movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) AS unknown_movie
FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
   OR movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)"""

RATINGS_ENRICHED_SQL = _STARS_CTE + """
SELECT v.user_id, v.movie_id, v.stars, make_timestamp(v.rated_at * 1000000) AS rated_at,
       m.title, m.genres, u.age, u.gender, u.occupation
FROM v JOIN movies m USING (movie_id) JOIN users u USING (user_id)"""

MOVIE_RATING_STATS_SQL = _STARS_CTE + """
SELECT m.movie_id, m.title, count(c.movie_id)::BIGINT AS raters,
       sum(c.stars) / count(c.movie_id) AS mean_stars,
       coalesce(sum(CASE WHEN c.stars = 5.0 THEN 1 ELSE 0 END), 0)::BIGINT AS five_star
FROM movies m LEFT JOIN cur c USING (movie_id)
GROUP BY m.movie_id, m.title"""

GENRE_RATING_STATS_SQL = _STARS_CTE + f"""
, g AS (SELECT movie_id, unnest({_PIECES}) AS genre FROM movies)
SELECT genre, count(*)::BIGINT AS ratings, sum(stars) / count(*) AS mean_stars
FROM cur JOIN g USING (movie_id) GROUP BY 1"""

GENRE_RATING_TRENDS_SQL = _STARS_CTE + f"""
, g AS (SELECT movie_id, unnest({_PIECES}) AS genre FROM movies)
SELECT genre, year(make_timestamp(rated_at * 1000000))::INTEGER AS year, count(*)::BIGINT AS ratings, sum(stars) / count(*) AS mean_stars
FROM cur JOIN g USING (movie_id) GROUP BY 1, 2"""

TOP_RATED_MOVIES_SQL = _STARS_CTE + """
, s AS (SELECT m.movie_id, m.title, count(*)::BIGINT AS raters, sum(c.stars) / count(*) AS mean_stars
        FROM movies m JOIN cur c USING (movie_id) GROUP BY 1, 2 HAVING count(*) >= 50)
SELECT row_number() OVER (ORDER BY mean_stars DESC, raters DESC, movie_id)::INTEGER AS rank,
       movie_id, title, raters, mean_stars
FROM s ORDER BY mean_stars DESC, raters DESC, movie_id LIMIT 20"""

OCCUPATION_GENRE_PREFERENCES_SQL = _STARS_CTE + f"""
, g AS (SELECT movie_id, unnest({_PIECES}) AS genre FROM movies)
SELECT u.occupation, g.genre, count(*)::BIGINT AS ratings, avg(c.stars) AS mean_stars,
       count(DISTINCT c.user_id)::BIGINT AS users
FROM cur c JOIN users u USING (user_id) JOIN g USING (movie_id)
WHERE u.occupation IS NOT NULL GROUP BY 1, 2"""

USER_ACTIVITY_STATS_SQL = _STARS_CTE + """
, a AS (SELECT user_id, count(*)::BIGINT AS rows, count(DISTINCT movie_id)::BIGINT AS movies,
               min(rated_at) AS f, max(rated_at) AS l FROM v GROUP BY 1),
b AS (SELECT user_id, avg(stars) AS mean_stars FROM cur GROUP BY 1)
SELECT user_id, rows, movies, mean_stars, make_timestamp(f * 1000000) AS first_at,
       make_timestamp(l * 1000000) AS last_at
FROM a JOIN b USING (user_id)"""

RATING_HISTOGRAM_SQL = _STARS_CTE + """
SELECT movie_id, stars, count(*)::BIGINT AS n FROM cur GROUP BY 1, 2"""

FIVE_STAR_MOVIES_SQL = _STARS_CTE + """
SELECT movie_id, make_timestamp(min(rated_at) * 1000000) AS first_at, count(*)::BIGINT AS rows
FROM rs WHERE x >= 5.0 AND x < 6.0 GROUP BY 1"""

RATED_TITLES_IN_GENRE_SQL = _STARS_CTE + """
SELECT movie_id AS "MovieId", 'Adventure' AS "Genre", 5 AS "Rating", title AS "Title"
FROM movies
WHERE contains(genres, 'Adventure') AND movie_id IN (SELECT movie_id FROM rs WHERE x >= 5.0 AND x < 6.0)
ORDER BY movie_id LIMIT 20"""

DAILY_RATINGS_SQL = _STARS_CTE + """
SELECT CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(stars)::BIGINT AS valid, sum(stars) / count(stars) AS mean_stars
FROM rs GROUP BY 1"""
