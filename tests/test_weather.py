"""Fixed-width weather parsing and the yearly queries on invented records."""

from __future__ import annotations

from tallyframe.plans import weather as P
from tests.conftest import assert_same_rows


def record(station: str, year: int, temp: str, quality: str, time: str = "01010000") -> str:
    """An invented fixed-width record: ignored positions filled with zeros."""
    usaf, wban = station.split("-")
    return "0000" + usaf + wban + f"{year}{time}" + "0" * 60 + temp + quality + "0" * 11


FIXTURE = [
    ("000002-00000", 1930, "+0100", "1"),
    ("000001-00000", 1930, "+0100", "5"),
    ("000001-00000", 1930, "+0100", "0"),
    ("000001-00000", 1930, "-0060", "4"),
    ("000001-00000", 1931, "+0022", "1"),
    ("000002-00000", 1931, "+0400", "2"),
    ("000002-00000", 1931, "+9999", "9"),
    ("000002-00000", 1931, "00019", "1"),
]


def lines_df(spark, lines):
    from datetime import datetime
    rows = [(i + 1, "f.gz", ln, datetime(2026, 3, 1, i % 24)) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string, received_at timestamp")


def fixture_df(spark):
    return lines_df(spark, [record(*r) for r in FIXTURE])


def test_layout_offsets(spark):
    r = P.readings(fixture_df(spark)).orderBy("line_id").first()
    assert (r.station_id, r.year, r.tenths, r.temperature, r.quality, r.malformed, r.missing) == \
        ("000002-00000", 1930, 100, 10.0, "1", False, False)
    assert r.observed_at.year == 1930 and r.observed_at.month == 1


def test_yearly_means_unfiltered(spark):
    assert_same_rows(P.yearly_mean(fixture_df(spark)), [(1930, 6.0), (1931, 261.0)])
    assert_same_rows(P.yearly_mean_by_era(fixture_df(spark)), [(0, 1930, 6.0), (1, 1931, 261.0)])


def test_merged_summaries_equal_direct_mean(spark):
    df = fixture_df(spark)
    summaries = P.batch_summaries(df)
    assert summaries.select("batch").distinct().count() == 1
    parts = [P.batch_summaries(df.where(df.line_id <= 3)), P.batch_summaries(df.where(df.line_id > 3))]
    from functools import reduce
    merged = P.merged_yearly_mean(reduce(lambda a, b: a.unionByName(b), parts))
    assert_same_rows(merged, [(1930, 6.0), (1931, 261.0)])


def test_distinct_readings(spark):
    rows = P.distinct_readings(fixture_df(spark))
    assert_same_rows(rows, [("000001-00000", 10.0, 1930), ("000001-00000", 2.200000047683716, 1931),
                            ("000001-00000", -6.0, 1930), ("000002-00000", 10.0, 1930)])


def test_yearly_max_ties_and_missing(spark):
    df = fixture_df(spark)
    assert_same_rows(P.yearly_max_stations(df), [
        (1930, 10.0, "000001-00000, 000001-00000, 000002-00000"),
        (1931, 2.200000047683716, "000001-00000")])
    legacy = {r.year: r for r in P.yearly_max_stations(df, keep_missing=True).collect()}
    assert abs(legacy[1931].temperature - 999.9) < 1e-3 and legacy[1931].stationId == "000002-00000"


def test_yearly_min_and_valid_mean(spark):
    df = fixture_df(spark)
    assert_same_rows(P.yearly_min_stations(df), [(1930, -6.0, "000001-00000", 1), (1931, 2.2, "000001-00000", 1)])
    assert_same_rows(P.yearly_mean_valid(df), [(1930, 4, (100 * 3 - 60) / 40.0), (1931, 1, 2.2)])


def test_malformed_reasons(spark):
    good = record("000001-00000", 1950, "+0100", "1")
    lines = [
        "",                                   # empty
        "   \t",                              # blank
        good[:90],                            # cut inside the temperature field
        good[:15] + "19x5" + good[19:],       # non-digit in the year
        good[:87] + "+01a0" + good[92:],      # bad temperature text
        good[:87] + "00100" + good[92:],      # no sign
        good[:19] + "13" + good[21:],         # month 13
        good + "\r",                          # trailing CR: fine
        good,
    ]
    got = {r.line_id: r.reason for r in P.malformed_lines(lines_df(spark, lines)).collect()}
    assert got == {1: "empty", 2: "empty", 3: "short", 4: "bad_year", 5: "bad_temperature", 6: "no_sign", 7: "bad_time"}
    parsed = {r.line_id: r for r in P.readings(lines_df(spark, lines)).collect()}
    assert parsed[8].tenths == 100 and parsed[8].quality == "1" and not parsed[8].malformed
    assert parsed[6].tenths == 100 and parsed[6].malformed
    assert parsed[7].observed_at is None and not parsed[7].malformed
    assert parsed[1].station_id is None and parsed[1].malformed and not parsed[1].missing


def test_dedup_keeps_first_arrival(spark):
    from datetime import datetime
    ln = record("000001-00000", 1950, "+0100", "1")
    rows = [(5, "a.gz", ln, datetime(2026, 3, 2)), (3, "b.gz", ln, datetime(2026, 3, 2)),
            (9, "c.gz", ln, datetime(2026, 3, 1)), (4, "d.gz", ln + "\r", datetime(2026, 3, 1))]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string, received_at timestamp")
    got = {(r.line_id, r.source_file, r.copies) for r in P.dedup_lines(df).collect()}
    assert got == {(9, "c.gz", 3), (4, "d.gz", 1)}


def test_station_extremes_prefers_known_time(spark):
    a = record("000001-00000", 1950, "+0100", "1", time="03010000")
    b = record("000001-00000", 1951, "+0100", "1", time="02300000")
    c = record("000001-00000", 1949, "+0100", "1", time="05010000")
    d = record("000001-00000", 1952, "-0100", "1", time="01010000")
    r = P.station_extremes(lines_df(spark, [a, b, c, d])).first()
    assert r.readings == 4 and r.max_temperature == 10.0 and r.max_at.year == 1949
    assert r.min_temperature == -10.0 and r.min_at.year == 1952


def test_station_year_gaps(spark):
    lines = [record("000001-00000", y, "+0100", "1") for y in (1950, 1953)] + \
            [record("000001-00000", 1951, "+0100", "2")]
    assert_same_rows(P.station_year_gaps(lines_df(spark, lines)), [("000001-00000", 1951), ("000001-00000", 1952)])


def test_plans_accept_the_typed_readings_table(spark, scratch):
    import os
    from tallyframe.jobs import weather as jw
    from tests.conftest import sf_dir
    out = os.path.join(scratch, "parsed")
    jw.parse_weather_readings(spark, sf_dir("sf0.01"), out_dir=out)
    typed = spark.read.parquet(os.path.join(out, "readings"))
    raw = __import__("tallyframe.sources.tables", fromlist=["x"]).weather_lines(spark, sf_dir("sf0.01"))
    for plan in (P.yearly_mean, P.yearly_max_stations, P.station_year_stats, P.monthly_mean_temperature):
        assert sorted(map(tuple, plan(typed).collect())) == sorted(map(tuple, plan(raw).collect()))


def test_trailing_carriage_returns_change_nothing(spark):
    # An invented record without a quality code, and a complete one.
    from tallyframe.functions.weather import record

    for text in ("0" * 92, "0" * 93, "0" * 150):
        rows = spark.createDataFrame([(text + "\r" * n,) for n in (0, 5, 20)], "line string").select(record("line").alias("r"))
        assert {r.r for r in rows.collect()} == {text[:100]}
