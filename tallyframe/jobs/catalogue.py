"""Jobs over the user profiles and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.jobs.common import output_dir
from tallyframe.plans import catalogue as C
from tallyframe.sinks import read_tab_text, write_pipe_text, write_quoted_csv, write_tab_text
from tallyframe.sources.files import read_delimited, read_quoted_csv
from tallyframe.sources.tables import MOVIES, USERS, movies, users


class RoundTripError(AssertionError):
    """Rows read back differ from the rows written."""


def _check_same(written: DataFrame, back: DataFrame, what: str) -> None:
    """Fail unless both sides hold the same multiset of rows (nulls compare equal)."""
    extra = back.exceptAll(written).limit(1).count()
    lost = written.exceptAll(back).limit(1).count()
    if extra or lost:
        raise RoundTripError(f"{what}: rows differ after the round trip")


def user_profiles(spark: SparkSession, data_dir: str, users_path: str | None = None) -> DataFrame:
    """The users table, or pipe-separated text files where a path is given."""
    return read_delimited(spark, users_path, USERS, sep="|") if users_path else users(spark, data_dir)


def catalogue(spark: SparkSession, data_dir: str, movies_path: str | None = None) -> DataFrame:
    """The movies table, or quoted CSV files with a header where a path is given."""
    return read_quoted_csv(spark, movies_path, MOVIES) if movies_path else movies(spark, data_dir)


def segment_count(spark: SparkSession, data_dir: str, out_dir: str | None = None, users_path: str | None = None) -> DataFrame:
    """Count of male lawyers, written as one text line."""
    out = output_dir(spark, "segment_count", out_dir)
    write_tab_text(C.segment_count(user_profiles(spark, data_dir, users_path)).coalesce(1), out, mode="overwrite")
    return read_tab_text(spark, out, T.StructType([T.StructField("n", T.LongType())]))


def oldest_in_segment(spark: SparkSession, data_dir: str, out_dir: str | None = None, users_path: str | None = None) -> DataFrame:
    """Id of the oldest female lawyer, written as one text line (no line when nobody matches)."""
    out = output_dir(spark, "oldest_in_segment", out_dir)
    write_tab_text(C.oldest_in_segment(user_profiles(spark, data_dir, users_path)).coalesce(1), out, mode="overwrite")
    return read_tab_text(spark, out, T.StructType([T.StructField("user_id", T.LongType())]))


def genre_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, movies_path: str | None = None) -> DataFrame:
    """Genre entries of titles starting with 'a' or 'A', as ``genre TAB n`` lines by genre."""
    out = output_dir(spark, "genre_counts", out_dir)
    write_tab_text(C.genre_counts(catalogue(spark, data_dir, movies_path)).orderBy("genre"), out, mode="overwrite")
    schema = T.StructType([T.StructField("genre", T.StringType()), T.StructField("n", T.LongType())])
    return read_tab_text(spark, out, schema)


def movie_genre_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.movie_genre_preview(movies(spark, data_dir))


def show_movie_genre_preview(spark: SparkSession, data_dir: str, n: int = 20) -> None:
    """Print the first ``n`` rows of the catalogue preview, untruncated."""
    C.movie_genre_preview(movies(spark, data_dir)).show(n, truncate=False)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.segment_counts(users(spark, data_dir))


def oldest_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.oldest_per_segment(users(spark, data_dir))


def genre_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.genre_counts_all(movies(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.genre_cooccurrence(movies(spark, data_dir))


def title_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.title_year_counts(movies(spark, data_dir))


def movies_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the catalogue as quoted CSV with a header, load it back under the declared
    schema and fail if any row changed."""
    out = output_dir(spark, "movies_csv_roundtrip", out_dir)
    src = movies(spark, data_dir)
    write_quoted_csv(src, out, mode="overwrite")
    back = read_quoted_csv(spark, out, MOVIES, header=True)
    _check_same(src, back, "movies CSV")
    return back


def users_delimited_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export users as pipe-separated text, load it back leniently and fail if any row changed."""
    out = output_dir(spark, "users_delimited_roundtrip", out_dir)
    src = users(spark, data_dir)
    write_pipe_text(src.select(*USERS.fieldNames()), out, mode="overwrite")
    back = read_delimited(spark, out, USERS, sep="|")
    _check_same(src, back, "users pipe text")
    return back


def rated_titles_in_genre(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          ratings_tsv: str | None = None) -> DataFrame:
    """The 20 lowest-id Adventure movies with a five-star rating, written as tab-separated
    text with a header and read back.  ``ratings_tsv`` reads the rating log from
    tab-separated files instead of the Parquet table."""
    from tallyframe.plans.ratings import rated_titles_in_genre as plan
    from tallyframe.sinks import write_headed_tsv
    from tallyframe.sources.tables import RATINGS, ratings

    out = output_dir(spark, "rated_titles_in_genre", out_dir)
    log = read_delimited(spark, ratings_tsv, RATINGS, sep="\t") if ratings_tsv else ratings(spark, data_dir)
    rows = plan(movies(spark, data_dir), log)
    write_headed_tsv(rows.orderBy("MovieId").coalesce(1), out, mode="overwrite")
    schema = T.StructType([T.StructField("MovieId", T.LongType()), T.StructField("Genre", T.StringType()),
                           T.StructField("Rating", T.IntegerType()), T.StructField("Title", T.StringType())])
    back = (spark.read.schema(schema).option("sep", "\t").option("header", "true").option("quote", '"')
            .option("escape", '"').option("lineSep", "\n").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(out))
    return back.select(*[F.col(c) for c in schema.fieldNames()])
