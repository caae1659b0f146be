"""Streams and incremental merges: restarts, replays, late rows and re-deliveries."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from tallyframe.jobs.ratings import latest_rating_per_pair
from tallyframe.plans import text as PT
from tallyframe.plans import weather as PW
from tallyframe.sources.tables import RATINGS, TEXT_LINES, WEATHER_LINES
from tallyframe.streaming import incremental as inc
from tallyframe.streaming import queries as sq
from tallyframe.streaming.batches import read_batches, write_batch, written_batches
from tallyframe.streaming.runner import read_stream
from tests.conftest import assert_same_rows, rows_of
from tests.test_weather import record


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def text_rows(start, values):
    return [(start + i, f"doc{(start + i) % 2}", i + 1, v) for i, v in enumerate(values)]


def test_a_repeated_batch_counts_once(spark, scratch):
    table = os.path.join(scratch, "t")
    for batch, rows in (("b1", [("a", 2), ("b", 1)]), ("b2", [("a", 1)]), ("b1", [("a", 3)])):
        write_batch(spark.createDataFrame(rows, "word string, n long"), table, batch)
    os.makedirs(f"{table}/batch=half")  # what a stopped write leaves behind
    assert written_batches(spark, table) == ["b1", "b2"]
    assert_same_rows(read_batches(spark, table, "word string, n long"), [("a", 3, "b1"), ("a", 1, "b2")])
    assert read_batches(spark, f"{table}/none", "n long").collect() == []


def test_a_grown_log_counts_its_ratings_once(spark, scratch):
    rows = [(1, 1, "3", 10), (1, 1, "4", 20), (1, 1, "5", 30)]
    for n in (2, 3):
        spark.createDataFrame(rows[:n], RATINGS).write.mode("overwrite").parquet(f"{scratch}/log{n}/ratings.parquet")
        got = latest_rating_per_pair(spark, f"{scratch}/log{n}", f"{scratch}/current")
        assert [(r.stars, r.ratings_seen) for r in got.collect()] == [(n + 2.0, n)]
    more = latest_rating_per_pair(spark, f"{scratch}/log2", f"{scratch}/current", batch="more")
    assert [(r.stars, r.ratings_seen) for r in more.collect()] == [(5.0, 5)]


def test_stream_word_count_resumes_without_double_counting(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    first = text_rows(1, ["Red fox", "", "red  FOX "])
    second = text_rows(10, ["fox\tred", " "])
    land(spark, landing, first, TEXT_LINES)
    sq.stream_word_count(read_stream(spark, landing, TEXT_LINES, files_per_batch=1), out)
    land(spark, landing, second, TEXT_LINES)
    got = sq.stream_word_count(read_stream(spark, landing, TEXT_LINES, files_per_batch=1), out)
    expected = PT.word_count_folded(spark.createDataFrame(first + second, TEXT_LINES))
    assert_same_rows(got, rows_of(expected))
    again = sq.stream_word_count(read_stream(spark, landing, TEXT_LINES, files_per_batch=1), out)
    assert_same_rows(again, rows_of(expected))


def weather_rows(start, specs):
    out = []
    for i, (station, year, temp, q, arrived) in enumerate(specs):
        out.append((start + i, "f.gz", record(station, year, temp, q), arrived))
    return out


def test_yearly_max_and_distinct_streams_with_late_copies(spark, scratch):
    early = weather_rows(1, [("000001-00000", 1950, "+0100", "1", datetime(2026, 3, 5)),
                             ("000002-00000", 1950, "+0050", "1", datetime(2026, 3, 5))])
    late = weather_rows(5, [("000002-00000", 1950, "+0100", "1", datetime(2026, 3, 1)),
                            ("000001-00000", 1950, "+0100", "1", datetime(2026, 3, 9))])
    landing = os.path.join(scratch, "w")
    land(spark, landing, early, WEATHER_LINES)
    land(spark, landing, late, WEATHER_LINES)
    top = sq.stream_yearly_max(read_stream(spark, landing, WEATHER_LINES, 1), os.path.join(scratch, "max"))
    assert [tuple(r) for r in top.collect()] == [(1950, 10.0, "000001-00000, 000001-00000, 000002-00000")]
    distinct = sq.stream_distinct_readings(read_stream(spark, landing, WEATHER_LINES, 1), os.path.join(scratch, "d"))
    assert_same_rows(distinct, [("000001-00000", 10.0, 1950), ("000002-00000", 5.0, 1950),
                                ("000002-00000", 10.0, 1950)])


def test_arrivals_hourly_corrects_copies_for_late_first_arrival(spark, scratch):
    text = record("000001-00000", 1950, "+0100", "1")
    rows_a = [(1, "a.gz", text, datetime(2026, 3, 1, 10, 5)), (2, "b.gz", "x", datetime(2026, 3, 1, 10, 6))]
    rows_b = [(3, "c.gz", text, datetime(2026, 3, 1, 9, 59))]  # arrives in a later file, earlier in time
    landing = os.path.join(scratch, "h")
    land(spark, landing, rows_a, WEATHER_LINES)
    land(spark, landing, rows_b, WEATHER_LINES)
    got = sq.weather_arrivals_hourly(read_stream(spark, landing, WEATHER_LINES, 1), os.path.join(scratch, "o"))
    assert_same_rows(got, [(datetime(2026, 3, 1, 9), 1, 0, 1), (datetime(2026, 3, 1, 10), 2, 1, 2)])


def test_ratings_streams(spark, scratch):
    a = [(1, 10, "5", 86400 * 3), (2, 10, "4.5", 86400 * 3), (1, 11, " 5.0", 86400 * 2)]
    b = [(3, 10, "5", 86400 * 1), (3, 12, "five", 86400 * 1), (3, 12, "", 86400 * 1)]
    landing = os.path.join(scratch, "r")
    land(spark, landing, a, RATINGS)
    land(spark, landing, b, RATINGS)
    five = sq.stream_five_star_movies(read_stream(spark, landing, RATINGS, 1), os.path.join(scratch, "f"))
    assert_same_rows(five, [(10, datetime(1970, 1, 2), 2), (11, datetime(1970, 1, 3), 1)])
    daily = sq.stream_ratings_daily(read_stream(spark, landing, RATINGS, 1), os.path.join(scratch, "dd"))
    got = {r.day.day: (r.rows, r.valid, r.mean_stars) for r in daily.collect()}
    assert got == {2: (3, 1, 5.0), 3: (1, 1, 5.0), 4: (2, 2, 4.75)}


def test_incremental_jobs_resume_after_a_stop(spark, scratch):
    landing = os.path.join(scratch, "batches")
    rows = text_rows(1, ["a b", "a\tc", "  a", "b b b", "", "c"])
    df = spark.createDataFrame(rows, TEXT_LINES).withColumn("batch", F.lpad((F.col("line_id") / 2).cast("int").cast("string"), 6, "0"))
    df.write.partitionBy("batch").parquet(landing)
    out = os.path.join(scratch, "wc")
    partial = inc.word_count_incremental(spark, landing, out, stop_after=2)
    assert partial.count() > 0
    final = inc.word_count_incremental(spark, landing, out)
    rerun = inc.word_count_incremental(spark, landing, out)
    expected = rows_of(PT.word_count_delimited(spark.createDataFrame(rows, TEXT_LINES)))
    assert_same_rows(final, expected)
    assert_same_rows(rerun, expected)


def test_weather_ingest_and_summary_resume(spark, scratch):
    specs = [("000001-00000", 1950 + i % 3, f"+0{100 + i:03d}", "1", datetime(2026, 3, 1 + i % 4)) for i in range(12)]
    rows = weather_rows(1, specs) + [(99, "bad.gz", "short line", datetime(2026, 3, 2))]
    landing = os.path.join(scratch, "days")
    spark.createDataFrame(rows, WEATHER_LINES).withColumn("batch", F.date_format("received_at", "yyyy-MM-dd")) \
        .write.partitionBy("batch").parquet(landing)
    out = os.path.join(scratch, "ing")
    inc.weather_ingest_incremental(spark, landing, out, stop_after=1)
    got = inc.weather_ingest_incremental(spark, landing, out)
    expected = rows_of(PW.readings(spark.createDataFrame(rows, WEATHER_LINES)))
    assert_same_rows(got, expected)
    assert [r.reason for r in inc.ingest_quarantine(spark, out).collect()] == ["short"]
    s_out = os.path.join(scratch, "sum")
    inc.yearly_summary_merge(spark, landing, s_out, stop_after=2)
    summary = inc.yearly_summary_merge(spark, landing, s_out)
    means = {r.year: r.mean_temperature for r in PW.yearly_mean(spark.createDataFrame(rows, WEATHER_LINES)).collect()}
    assert {r.year: r.mean_temperature for r in summary.collect()} == means
    assert sum(r.n for r in summary.collect()) == 12


def test_overlapping_weather_batches_hold_a_line_once(spark, scratch):
    day = datetime(2026, 3, 1)
    first = weather_rows(1, [("000001-00000", 1950, "+0100", "1", day), ("000001-00000", 1951, "+0110", "1", day)])
    again = weather_rows(2, [("000001-00000", 1952, "+0120", "1", day)])
    landing = os.path.join(scratch, "overlap")
    for batch, rows in (("1", first), ("2", again)):
        spark.createDataFrame(rows, WEATHER_LINES).write.parquet(f"{landing}/batch={batch}")
    got = inc.weather_ingest_incremental(spark, landing, os.path.join(scratch, "once"))
    assert sorted((r.line_id, r.year) for r in got.collect()) == [(1, 1950), (2, 1952)]


def test_current_ratings_batch_order_does_not_matter(spark, scratch):
    rows = [(1, 1, "3", 10, "000002"), (1, 1, "4", 20, "000000"), (1, 1, "5", 20, "000001"),
            (2, 1, "bad", 30, "000001"), (2, 1, "2", 5, "000002")]
    landing = os.path.join(scratch, "cr")
    spark.createDataFrame(rows, "user_id long, movie_id long, rating string, rated_at long, batch string") \
        .write.partitionBy("batch").parquet(landing)
    got = inc.current_ratings_incremental(spark, landing, os.path.join(scratch, "cur"))
    assert_same_rows(got, [(1, 1, 5.0, datetime(1970, 1, 1, 0, 0, 20)), (2, 1, 2.0, datetime(1970, 1, 1, 0, 0, 5))])
