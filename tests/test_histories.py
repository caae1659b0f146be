"""Rating periods, cohorts, favourites from text files and the word index, on made-up rows."""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timezone

from tallyframe.jobs import ratings as J
from tallyframe.jobs import text as JT
from tallyframe.plans import ratings as R
from tallyframe.plans import text as PT
from tallyframe.sources import tables
from tests.conftest import assert_same_rows, sf_dir

LOG = "user_id long, movie_id long, rating string, rated_at long"
DAY = 86_400


def at(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc).replace(tzinfo=None)


def test_periods_follow_each_other(spark):
    log = [(1, 1, "3", 200), (1, 1, "4", 100), (1, 1, "4.5", 100), (1, 1, "x", 150), (1, 1, "3", 300), (1, 1, "3", 300), (2, 1, "5", 0)]
    history = R.rating_history(spark.createDataFrame(log, LOG))
    assert_same_rows(history, [(1, 1, 4.5, at(100), at(200)), (1, 1, 3.0, at(200), at(300)), (1, 1, 3.0, at(300), None), (2, 1, 5.0, at(0), None)])
    assert_same_rows(R.ratings_as_of(history, datetime(1970, 1, 1, 0, 3, 20)), [(1, 1, 3.0), (2, 1, 5.0)])


def test_open_periods_are_the_current_ratings(spark):
    log = tables.ratings(spark, sf_dir("sf0.01"))
    still = R.rating_history(log).where("valid_to IS NULL").select("user_id", "movie_id", "stars", "valid_from")
    assert_same_rows(still, [tuple(r) for r in R.current_ratings(log).collect()])


def test_retention(spark):
    log = [(1, 1, "3", 0), (1, 2, "3", 40 * DAY), (2, 1, "4", 5 * DAY), (3, 1, "bad", 0), (3, 1, "1", 40 * DAY), (1, 1, "3", 0)]
    jan, feb = date(1970, 1, 1), date(1970, 2, 1)
    expected = [(jan, jan, 2, 2, 1.0), (jan, feb, 1, 2, 0.5), (feb, feb, 1, 1, 1.0)]
    assert_same_rows(R.rater_retention(spark.createDataFrame(log, LOG)), expected)
    assert_same_rows(R.rater_retention(spark.createDataFrame(log[::-1], LOG)), expected)


def test_favourites_from_delivered_files(spark, scratch):
    files = {"users": "1|30|F|lawyer|00123\n2||F|lawyer|\n3|40|M||1\n4|5|F|Lawyer |2\n",
             "movies": 'movie_id,title,genres\n7,"Say ""Hi"", A (1999)",Drama\n8, Up,\n9,Old,Drama|Comedy\n',
             "ratings": "1\t7\t5\t10\n2\t7\t5.0\t10\n1\t8\t5\t10\n1\t9\t5\t10\n1\t9\t4\t20\n3\t7\t5\t1\n4\t8\t 5\t1\n9\t8\t5\t1\n1\t99\t5\t1\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    found = J.segment_favourites(spark, *(f"{scratch}/{n}" for n in ("users", "movies", "ratings")), out_dir=f"{scratch}/out")
    assert_same_rows(found, [("lawyer", "F", 1, 7, 'Say "Hi", A (1999)', 2), ("lawyer", "F", 2, 8, " Up", 1), ("Lawyer ", "F", 1, 8, " Up", 1)])
    head = {spark.read.text(f.path).first().value for f in spark.read.format("binaryFile").load(f"{scratch}/out/*.csv").select("path").collect()}
    assert head == {"occupation\tgender\trank\tmovie_id\ttitle\tfans"}


def test_one_lookup_reads_a_small_part_of_the_index(spark, scratch):
    data = sf_dir("sf0.01")
    index = JT.word_index(spark, data, f"{scratch}/index", files_per_folder=2)
    word = PT.top_words(tables.text_lines(spark, data)).first().word
    found = JT.look_up_word(spark, f"{scratch}/index", word.upper())
    assert_same_rows(found, [tuple(r)[1:] for r in index.where(index.word == word).collect()])
    assert found.count() > 1
    # The scan is bound to one folder, which holds two of all files at most, and to the word's part of them.
    plan = found._jdf.queryExecution().toString()
    folder = re.search(r"PartitionFilters: \[isnotnull\(folder#\d+\), \(folder#\d+ = (\d+)\)\], PushedFilters: \[IsNotNull\(word\), EqualTo\(word", plan)
    files = index.inputFiles()
    assert 0 < sum(f"/folder={folder[1]}/" in f for f in files) <= 2 < len(files) / 20
