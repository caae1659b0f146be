"""Climate queries on invented records, also as text files; the whole tables against DuckDB."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.jobs import climate as J
from tallyframe.jobs import weather as JW
from tallyframe.plans import climate as P
from tallyframe.plans import weather as W
from tallyframe.sources import tables
from tests.conftest import assert_matches_sql, assert_same_rows, sf_dir
from tests.test_weather import lines_df, record

A, B = "000001-00000", "000002-00000"
#: Station A: January means 10 over both years; B reports only in 1931, so it is never unusual.
RECORDS = [record(A, 1930, "+0080", "1"), record(A, 1930, "+0080", "1", "01020000"), record(A, 1931, "+0140", "1"),
           record(B, 1931, "-0200", "1"), record(B, 1931, "-0200", "1"), record(B, 1931, "+9999", "9"), record(B, 1931, "+0999", "2")]


def test_index_and_trends(spark):
    lines = lines_df(spark, RECORDS)
    assert_same_rows(P.climate_anomaly_index(lines), [(1930, 1, -2.0), (1931, 2, 2.0)])
    assert_same_rows(P.station_temperature_trends(lines), [(A, 1930, 1931, 2, 60.0), (B, 1931, 1931, 1, None)])
    assert P.climate_anomaly_index(lines.limit(0)).collect() == []


def test_warmer_station_changes_nothing(spark):
    tables.ensure_utc(spark)
    lines = tables.weather_lines(spark, sf_dir("sf0.001"))
    tenths = F.substring("line", 89, 4).cast("int")
    station = "991234"
    warm = (F.substring("line", 5, 6) == station) & F.substring("line", 88, 5).rlike("^[+][0-9]{4}$") & (tenths < 9000)
    cold = (F.substring("line", 5, 6) == station) & F.substring("line", 88, 5).rlike("^-[0-9]{4}$")
    value = F.when(warm, tenths).when(cold, -tenths) + 1000
    shifted = lines.withColumn("line", F.when(warm | cold, F.concat(
        F.substring("line", 1, 87), F.lit("+"), F.lpad(value.cast("string"), 4, "0"), F.expr("substring(line, 93)"))).otherwise(F.col("line")))
    before, after = ({r.year: r.anomaly for r in P.climate_anomaly_index(x).collect()} for x in (lines, shifted))
    assert before.keys() == after.keys() and all(abs(before[y] - after[y]) < 1e-6 for y in before)


def test_index_reads_text_files(spark, scratch):
    for year in (1930, 1931):
        with gzip.open(os.path.join(scratch, f"all-{year}.gz"), "wt") as f:
            f.write("".join(r + "\r\n" for r in RECORDS if r[15:19] == str(year)))
    index = J.climate_anomaly_index(spark, "unused", f"{scratch}/out", f"{scratch}/*.gz")
    assert_same_rows(index, [(1930, 1, -2.0), (1931, 2, 2.0)])
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["1930\t1\t-2.0", "1931\t2\t2.0"]


def test_one_unreadable_line_refuses_its_file(spark, scratch):
    good, cut = record(A, 1930, "+9999", "9", "13450000"), RECORDS[0][:90]
    for name, lines in {"good.txt": [good, record(A, 1930, "00012", "2")], "bad.txt": [good, cut, ""]}.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    files = JW.weather_file_acceptance(spark, "unused", f"{scratch}/out", records_path=f"{scratch}/*.txt")
    assert_same_rows(files.drop("first_unreadable"), [("good.txt", 2, 0, True), ("bad.txt", 3, 2, False)])
    assert [r.source_file for r in spark.read.parquet(f"{scratch}/out/readings").collect()] == ["good.txt"] * 2
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/out/unreadable").collect()) == ["", cut]
    with pytest.raises(JW.UnreadableLines, match="bad.txt: 2 of 3 lines"):
        JW.weather_file_acceptance(spark, "unused", f"{scratch}/strict", strict=True, records_path=f"{scratch}/*.txt")
    assert not os.path.exists(f"{scratch}/strict/readings")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan, sql", [(P.climate_anomaly_index, P.CLIMATE_ANOMALY_INDEX_SQL), (W.file_acceptance, W.FILE_ACCEPTANCE_SQL),
                                       (P.station_temperature_trends, P.STATION_TEMPERATURE_TRENDS_SQL)])
def test_matches_statement(spark, plan, sql, scale):
    assert_matches_sql(plan(tables.weather_lines(spark, sf_dir(scale))), sf_dir(scale), sql)


def test_gaps_are_filled_better_than_by_the_usual_temperature(spark, scratch):
    data = sf_dir("sf0.01")
    found = J.temperature_gap_filling(spark, data, f"{scratch}/out")
    readings = P.estimable_readings(tables.weather_lines(spark, data)).cache()
    training = readings.where("valid AND year < 2010")
    usual = training.groupBy("station_id", "month").agg(F.avg("temperature").alias("usual"))
    overall = training.agg(F.avg("temperature")).first()[0]
    tested = readings.where("valid AND year >= 2010").join(usual, ["station_id", "month"], "left")
    bar = tested.select(F.sqrt(F.avg(F.pow(F.coalesce("usual", F.lit(overall)) - F.col("temperature"), F.lit(2))))).first()[0]
    error = json.loads(spark.read.text(f"{scratch}/out/error").first().value)
    assert error["readings"] == tested.count() and error["rmse"] < 0.5 * bar
    gaps = readings.where("missing AND NOT malformed").count()
    assert gaps and found.where("temperature IS NULL").count() == gaps
    assert found.where("estimate IS NULL OR isnan(estimate)").count() == 0


def test_estimates_ignore_the_temperature_field(spark):
    lines = tables.weather_lines(spark, sf_dir("sf0.001"))
    later = F.substring("line", 16, 4) >= "2010"
    changed = lines.withColumn("line", F.when(later & W.has_valid_reading("line"), F.concat(
        F.substring("line", 1, 87), F.lit("+99999"), F.expr("substring(line, 94)"))).otherwise(F.col("line")))
    a, b = ({r.line_id: r.estimate for r in P.temperature_gap_filling(x).collect()} for x in (lines, changed))
    assert a.keys() == b.keys() and all(abs(a[i] - b[i]) < 1e-6 for i in a)


def test_gap_filling_without_training(spark):
    got = P.temperature_gap_filling(lines_df(spark, [record(A, 2011, "+0100", "1"), record(A, 1999, "+9999", "9")])).collect()
    assert sorted((r.line_id, r.temperature, r.estimate) for r in got) == [(1, 10.0, 0.0), (2, None, 0.0)]


def test_gap_filling_reads_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = lines_df(spark, [record(A, 1990 + i, f"+{i:04d}", "1") for i in range(30)])
    assert P.temperature_gap_filling(lines.mapInArrow(counted, lines.schema)).count() == 10
    assert read.value == 30
