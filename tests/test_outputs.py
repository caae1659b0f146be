"""Written outputs: file layout, order, headers, schemas and round trips."""

from __future__ import annotations

import glob
import json
import os

from tallyframe.jobs import catalogue as jc
from tallyframe.jobs import text as jt
from tallyframe.jobs import weather as jw
from tallyframe.sinks import read_avro
from tests.conftest import assert_same_rows, sf_dir
from tests.test_weather import record


def part_files(path, pattern="part-*"):
    return sorted(glob.glob(os.path.join(path, pattern)))


def lines_of(path):
    with open(path, encoding="utf-8", newline="") as fh:
        return fh.read().split("\n")[:-1]


def test_two_sorted_disjoint_shards(spark, scratch):
    out = os.path.join(scratch, "wc")
    back = jt.word_count_folded(spark, sf_dir("sf0.01"), out_dir=out)
    files = part_files(out)
    assert len(files) == 2
    shards = [[ln.rsplit("\t", 1)[0] for ln in lines_of(f)] for f in files]
    for words in shards:
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert not set(shards[0]) & set(shards[1])
    assert sum(len(s) for s in shards) == back.count()


def test_avro_key_value_sorted(spark, scratch):
    out = os.path.join(scratch, "avro")
    jt.word_count_avro(spark, sf_dir("sf0.01"), out_dir=out)
    df = read_avro(spark, out)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "int"]
    keys = [r.key for f in part_files(out, "part-*.avro") for r in read_avro(spark, f).collect()]
    assert len(keys) == df.count()
    assert keys == sorted(keys, key=lambda w: w.encode("utf-8"))


def test_delimited_refuses_existing_output(spark, scratch):
    out = os.path.join(scratch, "wcd")
    jt.word_count_delimited(spark, sf_dir("sf0.001"), out_dir=out)
    try:
        jt.word_count_delimited(spark, sf_dir("sf0.001"), out_dir=out)
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "exist" in str(exc).lower()
    else:
        raise AssertionError("second write should fail")


def test_yearly_mean_text_order(spark, scratch):
    asc = os.path.join(scratch, "asc")
    desc = os.path.join(scratch, "desc")
    jw.yearly_mean(spark, sf_dir("sf0.01"), out_dir=asc)
    jw.yearly_mean_desc(spark, sf_dir("sf0.01"), out_dir=desc)
    years_asc = [int(ln.split("\t")[0]) for f in part_files(asc) for ln in lines_of(f)]
    years_desc = [int(ln.split("\t")[0]) for f in part_files(desc) for ln in lines_of(f)]
    assert years_asc == sorted(years_asc) and years_desc == sorted(years_desc, reverse=True)


def test_era_buckets(spark, scratch):
    out = os.path.join(scratch, "era")
    jw.yearly_mean_by_era(spark, sf_dir("sf0.01"), out_dir=out)
    for bucket, test in (("0", lambda y: y <= 1930), ("1", lambda y: y > 1930)):
        files = part_files(os.path.join(out, f"bucket={bucket}"))
        years = [int(ln.split("\t")[0]) for f in files for ln in lines_of(f)]
        assert years and all(test(y) for y in years) and years == sorted(years, reverse=True)


def test_avro_readings_schema_and_order(spark, scratch):
    out = os.path.join(scratch, "dr")
    jw.distinct_readings(spark, sf_dir("sf0.01"), out_dir=out)
    with open(part_files(out, "part-*.avro")[0], "rb") as fh:
        head = fh.read(4096)
    assert b'"order":"descending"' in head
    rows = [(r.stationId, -r.temperature, r.year) for f in part_files(out, "part-*.avro")
            for r in spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(f).collect()]
    assert rows == sorted(rows)
    out2 = os.path.join(scratch, "ym")
    jw.yearly_max_stations(spark, sf_dir("sf0.01"), out_dir=out2)
    years = [r.year for f in part_files(out2, "part-*.avro")
             for r in spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(f).collect()]
    assert years == sorted(years, reverse=True)


def test_parse_job_quarantine_and_counts(spark, scratch):
    out = os.path.join(scratch, "parse")
    back = jw.parse_weather_readings(spark, sf_dir("sf0.01"), out_dir=out)
    counts = json.loads(lines_of(part_files(os.path.join(out, "_counts"))[0])[0])
    assert counts["parsed"] == back.count()
    assert counts["quarantined"] == spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


def test_headed_tsv_and_roundtrips(spark, scratch):
    out = os.path.join(scratch, "rt")
    jc.rated_titles_in_genre(spark, sf_dir("sf0.01"), out_dir=out)
    first = lines_of(part_files(out)[0])
    assert first[0] == "MovieId\tGenre\tRating\tTitle"
    ids = [int(ln.split("\t")[0]) for ln in first[1:]]
    assert ids == sorted(ids) and len(ids) <= 20
    jc.movies_csv_roundtrip(spark, sf_dir("odd"), out_dir=os.path.join(scratch, "csv"))
    jc.users_delimited_roundtrip(spark, sf_dir("odd"), out_dir=os.path.join(scratch, "pipe"))


def test_word_count_from_plain_text_files(spark, scratch):
    src = os.path.join(scratch, "plain.txt")
    # Invented text: a blank line, trailing white space and mixed case.
    with open(src, "w", encoding="utf-8", newline="") as fh:
        fh.write("Red fox red\n\n  fox,\tRed \n \n")
    back = jt.word_count_folded(spark, "unused", out_dir=os.path.join(scratch, "o"), lines_path=src)
    assert sorted(tuple(r) for r in back.collect()) == [("", 2), ("fox", 1), ("fox,", 1), ("red", 3)]


def test_ratings_read_from_tsv(spark, scratch):
    from tallyframe.sinks import write_tab_text
    from tallyframe.sources import tables
    tsv = os.path.join(scratch, "ratings.tsv")
    write_tab_text(tables.ratings(spark, sf_dir("sf0.01")), tsv)
    from_tsv = jc.rated_titles_in_genre(spark, sf_dir("sf0.01"), out_dir=os.path.join(scratch, "a"), ratings_tsv=tsv)
    from_table = jc.rated_titles_in_genre(spark, sf_dir("sf0.01"), out_dir=os.path.join(scratch, "b"))
    assert sorted(map(tuple, from_tsv.collect())) == sorted(map(tuple, from_table.collect()))


def test_sort_by_avro_schema(spark):
    from tallyframe.sinks.writers import avro_schema, sort_by_avro_schema
    schema = avro_schema("R", [("a", "string", "ascending"), ("b", "int", "descending"), ("c", "int", "ignore")])
    df = spark.createDataFrame([("x", 1, 3), ("w", 1, 2), ("x", 2, 1)], "a string, b int, c int")
    assert [tuple(r) for r in sort_by_avro_schema(df, schema).collect()] == [("w", 1, 2), ("x", 2, 1), ("x", 1, 3)]


def test_weather_jobs_read_the_typed_table(spark, scratch):
    out = os.path.join(scratch, "parsed")
    jw.parse_weather_readings(spark, sf_dir("sf0.01"), out_dir=out)
    typed = os.path.join(out, "readings")
    a = jw.yearly_max_stations(spark, sf_dir("sf0.01"), out_dir=os.path.join(scratch, "a"), readings_dir=typed)
    b = jw.yearly_max_stations(spark, sf_dir("sf0.01"), out_dir=os.path.join(scratch, "b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, jw.station_year_gaps(spark, "unused", readings_dir=typed).collect())) == \
        sorted(map(tuple, jw.station_year_gaps(spark, sf_dir("sf0.01")).collect()))


def test_jobs_read_delivered_text_files(spark, scratch):
    # Made-up profiles, titles and records as files.

    files = {"users": "1|30|M|lawyer|00123\n2|50|F|lawyer|\n3|61|F|lawyer|1\n4||M|lawyer|2\n",
             "movies": 'movie_id,title,genres\n7,"A ""b"", c (1999)",Drama|War\n8,Zed,Drama\n',
             "records": "\n".join([record("000001-00000", 1930, "+0100", "1"), record("000002-00000", 1931, "-0060", "1"), "cut"]) + "\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    assert_same_rows(jc.segment_count(spark, "unused", f"{scratch}/a", f"{scratch}/users"), [(2,)])
    assert_same_rows(jc.oldest_in_segment(spark, "unused", f"{scratch}/b", f"{scratch}/users"), [(3,)])
    assert_same_rows(jc.genre_counts(spark, "unused", f"{scratch}/c", f"{scratch}/movies"), [("Drama", 1), ("War", 1)])
    text = f"{scratch}/records"
    assert_same_rows(jw.yearly_mean(spark, "unused", f"{scratch}/d", records_path=text), [(1930, 10.0), (1931, -6.0)])
    assert_same_rows(jw.yearly_max_stations(spark, "unused", f"{scratch}/e", records_path=text),
                     [(1931, -6.0, "000002-00000"), (1930, 10.0, "000001-00000")])
