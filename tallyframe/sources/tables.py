"""The five raw inputs, read from Parquet under their declared schemas.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading with an explicit schema
keeps jobs independent of whatever a writer inferred, and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

WEATHER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rated_at", T.LongType()),
])

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "weather_lines": WEATHER_LINES,
    "users": USERS,
    "movies": MOVIES,
    "ratings": RATINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_splits: int | None = None) -> DataFrame:
    """Spread a scan that yields too few input splits over the cluster's cores.

    A large table arrives as many files and row groups and already scans in parallel; a
    single-row-group file scans in one task, which would leave the CPU-heavy parsing and
    tokenising that follows on one core.  Only then are the rows dealt round-robin.
    """
    try:
        want = min_splits or spark_cores(df.sparkSession)
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) scan as planned.
        return df
    return df.repartition(want) if splits * 2 < want else df


def spark_cores(spark: SparkSession) -> int:
    return int(spark.sparkContext.defaultParallelism)


#: The logs, whose rows go through per-row parsing or tokenising; the user and movie
#: tables are dimensions that are joined or aggregated as they are.
LOGS = ("text_lines", "weather_lines", "ratings")


def ensure_utc(spark: SparkSession) -> None:
    """Times are read, bucketed and shown in UTC: day, hour and month boundaries and the
    parsing of observation times depend on the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name under its declared schema (the session is pinned to UTC)."""
    ensure_utc(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in LOGS else df


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")
