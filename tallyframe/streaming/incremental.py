"""Incremental jobs over landed arrival batches.

A landing folder holds one sub-folder per arrival batch, ``<landing>/batch=<id>/``, with
ids that sort in arrival order (an ISO day, a zero-padded sequence number).  A job takes
the batches in order, reads only the batch's own folder and writes the batch's result to a
folder of the same name (see :mod:`tallyframe.streaming.batches`).  A rerun, or a restart
after a stop, skips complete batches and resumes at the first unfinished one.  The result
combines all batches when it is read.

``stop_after`` ends a run after that many newly processed batches, as an operator would
stop a job; the next run picks up from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.ratings import epoch_seconds_to_ts, ranked_stars, ranked_time, rating_rank
from tallyframe.jobs.common import output_dir
from tallyframe.operators.summaries import merge, summarise
from tallyframe.plans import ratings as R
from tallyframe.plans import text as PT
from tallyframe.session import list_names
from tallyframe.sources.tables import RATINGS, TEXT_LINES, WEATHER_LINES
from tallyframe.sources.weather import READING_COLUMNS, parse_measured, parse_readings
from tallyframe.streaming.batches import read_batches, write_batch, written_batches


def landed_batches(spark: SparkSession, landing: str) -> list[str]:
    """Batch ids found in a landing folder, in arrival order."""
    return sorted(n.split("=", 1)[1] for n in list_names(spark, landing) if n.startswith("batch="))


def process_batches(spark: SparkSession, landing: str, schema: T.StructType, table: str,
                    result: Callable[[DataFrame], DataFrame], stop_after: int | None = None) -> None:
    """Write ``result`` of every landed batch that ``table`` lacks."""
    done = set(written_batches(spark, table))
    todo = [b for b in landed_batches(spark, landing) if b not in done]
    for batch in todo[:stop_after]:
        write_batch(result(spark.read.schema(schema).parquet(f"{landing.rstrip('/')}/batch={batch}")), table, batch)


READINGS = ("line_id long, source_file string, station_id string, observed_at timestamp, year int, tenths int, "
            "temperature double, quality string, malformed boolean, missing boolean, reason string, bad_line string")


def weather_ingest_incremental(spark: SparkSession, landing: str, out_dir: str | None = None,
                               stop_after: int | None = None) -> DataFrame:
    """Parse each arrival batch of raw weather lines into the readings table, partitioned by
    batch so that re-running a batch replaces exactly its own rows.  A line_id that landed in
    several batches has the rows of the last one.

    The table carries each line's quarantine ``reason`` and, for bad lines only, the raw
    text; :func:`ingest_quarantine` reads the quarantined lines.
    """
    out = output_dir(spark, "weather_ingest_incremental", out_dir)
    process_batches(spark, landing, WEATHER_LINES, f"{out}/readings", lambda lines: parse_readings(lines, with_reason=True), stop_after)
    table = read_batches(spark, f"{out}/readings", READINGS)
    last = F.max("batch").over(Window.partitionBy("line_id"))
    known = table.where("line_id IS NOT NULL").withColumn("last", last).where("batch = last")
    return known.select(*READING_COLUMNS).union(table.where("line_id IS NULL").select(*READING_COLUMNS))


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """(batch, line_id, source_file, line, reason) of the quarantined lines."""
    return read_batches(spark, f"{out_dir}/readings", READINGS).where(F.col("reason").isNotNull()).select(
        "batch", "line_id", "source_file", F.col("bad_line").alias("line"), "reason")


def yearly_summary_merge(spark: SparkSession, landing: str, out_dir: str | None = None,
                         stop_after: int | None = None) -> DataFrame:
    """(year, total_tenths, n, mean_temperature) from the (total, count) summaries of all batches."""
    out = output_dir(spark, "yearly_summary_merge", out_dir)
    process_batches(spark, landing, WEATHER_LINES, out, lambda lines: summarise(parse_measured(lines, keep=()), ["year"], "tenths"), stop_after)
    years = merge(read_batches(spark, out, "year int, total long, n long"), ["year"])
    return years.select("year", F.col("total").alias("total_tenths"), "n",
                        (F.col("total").cast("double") / (F.col("n") * 10.0)).alias("mean_temperature"))


def word_count_incremental(spark: SparkSession, landing: str, out_dir: str | None = None,
                           stop_after: int | None = None) -> DataFrame:
    """Space/tab-delimited word counts, added up over all batches."""
    out = output_dir(spark, "word_count_incremental", out_dir)
    process_batches(spark, landing, TEXT_LINES, out, PT.word_count_delimited, stop_after)
    return read_batches(spark, out, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def keep_latest(rows: DataFrame) -> DataFrame:
    """Per pair, the row with the greatest (rated_at, stars): order-free and idempotent."""
    g = rows.groupBy("user_id", "movie_id").agg(F.max(rating_rank()).alias("last"))
    return g.select("user_id", "movie_id", ranked_stars("last").alias("stars"), ranked_time("last").alias("rated_at"))


def current_ratings_incremental(spark: SparkSession, landing: str, out_dir: str | None = None,
                                stop_after: int | None = None) -> DataFrame:
    """The current rating of every pair, from the latest valid ones of each log batch."""
    out = output_dir(spark, "current_ratings_incremental", out_dir)
    process_batches(spark, landing, RATINGS, out, lambda log: keep_latest(R.valid_rows(log)), stop_after)
    found = keep_latest(read_batches(spark, out, "user_id long, movie_id long, stars double, rated_at long"))
    return found.select("user_id", "movie_id", "stars", epoch_seconds_to_ts("rated_at").alias("rated_at"))
