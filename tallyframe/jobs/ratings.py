"""Jobs over the rating log, the users and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.ratings import epoch_seconds_to_ts, stars
from tallyframe.jobs.common import output_dir, report, single_row_counts
from tallyframe.plans import ratings as R
from tallyframe.sinks import write_headed_tsv
from tallyframe.sources.files import read_delimited, read_headed_tsv, read_quoted_csv
from tallyframe.sources.tables import MOVIES, RATINGS, USERS, movies, ratings, users
from tallyframe.streaming.batches import read_batches, write_batch

def clean_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the log: write the clean table and the rejected rows with their reason, and
    report clean, repeated and rejected counts.

    Distinct raw rows are flagged once and written as one table split by status, so
    ``status=clean`` is the clean table and ``status=rejected`` the quarantine; the counts
    come from that table's narrow columns.
    """
    out = output_dir(spark, "clean_ratings", out_dir)
    raw = ratings(spark, data_dir)
    rows = raw.groupBy("user_id", "movie_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("copies"))
    ku = users(spark, data_dir).select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("_ku", F.lit(True))
    km = movies(spark, data_dir).select("movie_id").where(F.col("movie_id").isNotNull()).distinct() \
        .withColumn("_km", F.lit(True))
    j = rows.withColumn("stars", stars("rating")).join(ku, "user_id", "left").join(km, "movie_id", "left")
    reason = (F.when(F.col("stars").isNull(), F.lit("bad rating"))
              .when(F.col("_ku").isNull(), F.lit("unknown user"))
              .when(F.col("_km").isNull(), F.lit("unknown movie")))
    flagged = j.select("user_id", "movie_id", "rating", "rated_at", "stars", "copies", reason.alias("reason"),
                       F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("rejected")).alias("status"))
    flagged.write.mode("overwrite").partitionBy("status").parquet(f"{out}/rows")
    table = spark.read.parquet(f"{out}/rows")
    counts = single_row_counts(table.agg(
        F.sum(F.when(F.col("status") == "clean", 1).otherwise(0)).alias("clean"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.sum(F.when(F.col("status") == "rejected", 1).otherwise(0)).alias("rejected")))
    report(spark, f"{out}/_counts", "clean_ratings", counts)
    return table.where(F.col("status") == "clean").select(
        "user_id", "movie_id", "stars", epoch_seconds_to_ts("rated_at").alias("rated_at"))


def latest_rating_per_pair(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batch: str = "log") -> DataFrame:
    """Upsert the log into the current-rating table and return it: (user_id, movie_id, stars,
    rated_at, ratings_seen).

    The table holds one part per ``batch``, whose pairs are combined when it is read.  A log that
    has grown is read whole again under the same name and replaces its part, so no row counts
    twice; a log of further ratings takes a name of its own."""
    out = output_dir(spark, "latest_rating_per_pair", out_dir)
    write_batch(R.latest_ranks(ratings(spark, data_dir)), out, batch)
    parts = read_batches(spark, out, "user_id long, movie_id long, last long, ratings_seen long")
    return R.from_latest_ranks(parts.groupBy("user_id", "movie_id").agg(F.max("last").alias("last"), F.sum("ratings_seen").alias("ratings_seen")))


def rating_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every rating with the period in which it was current."""
    out = output_dir(spark, "rating_history", out_dir)
    R.rating_history(ratings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rater_retention(ratings(spark, data_dir))


#: Columns of the exported favourites.
FAVOURITES = T.StructType([
    T.StructField("occupation", T.StringType()), T.StructField("gender", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("fans", T.LongType())])


def segment_favourites(spark: SparkSession, users_path: str, movies_path: str, ratings_path: str,
                       out_dir: str | None = None) -> DataFrame:
    """The favourite movies of every occupation and gender, from the files as they are delivered:
    users as pipe-separated text, movies as quoted CSV with a header, ratings as tab-separated
    text.  Writes the lists as tab-separated text with a header and returns them as written."""
    out = output_dir(spark, "segment_favourites", out_dir)
    found = R.segment_favourites(read_delimited(spark, users_path, USERS, "|"), read_quoted_csv(spark, movies_path, MOVIES),
                                 read_delimited(spark, ratings_path, RATINGS, "\t"))
    write_headed_tsv(found.orderBy("occupation", "gender", "rank"), out, mode="overwrite")
    return read_headed_tsv(spark, out, FAVOURITES)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orphan_ratings(ratings(spark, data_dir), users(spark, data_dir), movies(spark, data_dir))


def ratings_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return valid ratings joined with movie and user attributes."""
    out = output_dir(spark, "ratings_enriched", out_dir)
    R.ratings_enriched(ratings(spark, data_dir), users(spark, data_dir), movies(spark, data_dir)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.movie_rating_stats(ratings(spark, data_dir), movies(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.genre_rating_stats(ratings(spark, data_dir), movies(spark, data_dir))


def genre_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.genre_rating_trends(ratings(spark, data_dir), movies(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_rated_movies(ratings(spark, data_dir), movies(spark, data_dir))


def occupation_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.occupation_genre_preferences(ratings(spark, data_dir), users(spark, data_dir), movies(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_activity_stats(ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_histogram(ratings(spark, data_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_raters_per_movie(ratings(spark, data_dir))

