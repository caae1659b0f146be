"""The streaming queries.  Each takes a streaming DataFrame of raw rows (any source:
a landing folder, a message bus), runs it into its result table under ``out_dir`` and
returns the result so far.  Rerunning with the same ``out_dir`` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.ratings import epoch_seconds_to_ts, is_five_star
from tallyframe.functions.weather import text_digest
from tallyframe.operators.ties import extreme_with_members, members_at_extreme
from tallyframe.plans import text as PT
from tallyframe.plans import weather as PW
from tallyframe.plans.ratings import with_stars
from tallyframe.sources.weather import parse_measured
from tallyframe.streaming.batches import read_batches, write_batch
from tallyframe.streaming.runner import run_aggregation, run_batches, use_disk_state


def stream_word_count(lines: DataFrame, out_dir: str) -> DataFrame:
    """Running lower-cased word count: (word, n)."""
    return run_aggregation(PT.word_count_folded(lines), ["word"], "word string, n long", out_dir)


def stream_yearly_mean(lines: DataFrame, out_dir: str) -> DataFrame:
    """Running yearly mean over every usable weather line: (year, mean_temperature)."""
    sums = parse_measured(lines, ()).groupBy("year").agg(F.sum(F.col("tenths").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"))
    found = run_aggregation(sums, ["year"], "year int, total long, n long", out_dir)
    return found.select("year", (F.col("total").cast("double") / (F.col("n") * 10.0)).alias("mean_temperature"))


def stream_yearly_max(lines: DataFrame, out_dir: str) -> DataFrame:
    """Each year's highest valid reading and its stations, kept current: (year, temperature
    FLOAT, stationId).  A micro-batch stores how often each station reached its own maximum of
    the year; the highest of these decide."""
    def each(batch: DataFrame, number: int) -> None:
        write_batch(members_at_extreme(PW.valid_readings(batch), ["year"], "tenths", "station_id"), f"{out_dir}/table", number)

    run_batches(lines, out_dir, each)
    tops = read_batches(lines.sparkSession, f"{out_dir}/table", "year int, tenths int, station_id string, rows long")
    top = extreme_with_members(tops, ["year"], "tenths", "station_id", rows=F.col("rows"))
    return top.select("year", (F.col("tenths").cast("double") / 10.0).cast("float").alias("temperature"), F.col("members").alias("stationId"))


def stream_distinct_readings(lines: DataFrame, out_dir: str) -> DataFrame:
    """Append each distinct valid (stationId, temperature, year) once to a Parquet table.

    Streaming de-duplication keeps the keys seen so far in the checkpointed state store, so a
    re-delivered copy is dropped however late it comes; the file sink commits each micro-batch
    once."""
    spark = lines.sparkSession
    use_disk_state(spark)
    v = PW.valid_readings(lines).select(F.col("station_id").alias("stationId"), "tenths", "year") \
        .dropDuplicates(["stationId", "tenths", "year"])
    out = v.select("stationId", (F.col("tenths").cast("double") / 10.0).cast("float").alias("temperature"), "year")
    q = (out.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True)
         .start(f"{out_dir}/table"))
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/table").select("stationId", "temperature", "year")


def stream_five_star_movies(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Movies with a five-star row, when first and how often: (movie_id, first_at, rows)."""
    stars = ratings.where(is_five_star("rating")).groupBy("movie_id").agg(F.min("rated_at").alias("first"), F.count(F.lit(1)).alias("rows"))
    found = run_aggregation(stars, ["movie_id"], "movie_id long, first long, rows long", out_dir)
    return found.select("movie_id", epoch_seconds_to_ts("first").alias("first_at"), "rows")


def stream_ratings_daily(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Daily rating volume and mean valid stars by UTC day of rated_at; late rows update
    their day: (day, rows, valid, mean_stars)."""
    days = with_stars(ratings).groupBy(F.to_date(epoch_seconds_to_ts("rated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("stars").alias("valid"), F.sum("stars").alias("total"))
    found = run_aggregation(days, ["day"], "day date, rows long, valid long, total double", out_dir)
    return found.select("day", "rows", "valid", (F.col("total") / F.col("valid")).alias("mean_stars"))


def weather_arrivals_hourly(lines: DataFrame, out_dir: str) -> DataFrame:
    """(window_start, lines, copies, files): lines, re-delivered copies and distinct files per
    UTC hour of arrival.

    A micro-batch stores its lines per hour and file, and the first arrival of each text, named
    by its SHA-256 digest so that long records stay narrow.  A row is a copy unless it is its
    text's first arrival in time, whichever was read first.  The hourly table is written once
    what has landed is read."""
    hours, firsts = f"{out_dir}/hours", f"{out_dir}/firsts"
    hour = lambda c: F.date_trunc("hour", c).alias("window_start")

    def each(batch: DataFrame, number: int) -> None:
        write_batch(batch.groupBy(hour("received_at"), "source_file").agg(F.count(F.lit(1)).alias("lines")), hours, number)
        write_batch(batch.groupBy(text_digest("line").alias("digest")).agg(F.min("received_at").alias("first")), firsts, number)

    spark = lines.sparkSession
    run_batches(lines, out_dir, each)
    arrived = read_batches(spark, hours, "window_start timestamp, source_file string, lines long").groupBy("window_start").agg(
        F.sum("lines").alias("lines"), F.count_distinct("source_file").alias("files"))
    texts = read_batches(spark, firsts, "digest string, first timestamp").groupBy("digest").agg(F.min("first").alias("first")) \
        .groupBy(hour("first")).agg(F.count(F.lit(1)).alias("firsts"))
    copies = F.col("lines") - F.coalesce("firsts", F.lit(0))
    arrived.join(texts, "window_start", "left").select("window_start", "lines", copies.alias("copies"), "files") \
        .write.mode("overwrite").parquet(f"{out_dir}/result")
    return spark.read.parquet(f"{out_dir}/result")
