"""Weather jobs over ``weather_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.weather import has_measurement
from tallyframe.jobs.common import output_dir, report, single_row_counts
from tallyframe.plans import weather as P
from tallyframe.sinks import (read_avro, read_tab_text, write_avro, write_bucketed_tab_text,
                              write_tab_text)
from tallyframe.sinks.writers import avro_schema, sort_by_avro_schema
from tallyframe.sources.tables import ensure_utc, weather_lines
from tallyframe.sources.weather import READING_COLUMNS, parse_readings, read_weather_text

YEARLY_MEAN_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()),
                                   T.StructField("mean_temperature", T.DoubleType())])
#: Avro record of a distinct reading, sorted station ascending, temperature descending, year ascending.
DISTINCT_READING_AVRO = avro_schema("StationTempYear", [
    ("stationId", "string", "ascending"), ("temperature", "float", "descending"), ("year", "int", "ascending")])
#: Avro record of a year's maximum with its stations, sorted year descending.
YEARLY_MAX_AVRO = avro_schema("YearMaxStations", [
    ("year", "int", "descending"), ("temperature", "float", "ascending"), ("stationId", "string", "ascending")])


def weather_input(spark: SparkSession, data_dir: str, readings_dir: str | None = None,
                  records_path: str | None = None) -> DataFrame:
    """The raw weather lines of the table, or of text files where ``records_path`` names some, or,
    when ``readings_dir`` is given, the typed readings table written by
    :func:`parse_weather_readings` or the incremental ingestion (``<out>/readings``).
    Analytics over typed readings scan a few narrow columns instead of re-parsing raw text."""
    ensure_utc(spark)
    if readings_dir:
        return spark.read.parquet(readings_dir)
    if records_path:
        return read_weather_text(spark, records_path)
    return weather_lines(spark, data_dir)


def parse_weather_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every raw line into the typed readings table and quarantine the bad lines.

    One pass over the raw lines writes ``readings``: the typed columns, the quarantine
    ``reason`` and, for bad lines only, the raw text.  The quarantine output and the
    counts are then read from that table's narrow columns, so the raw text is scanned once.
    """
    out = output_dir(spark, "parse_weather_readings", out_dir)
    lines = weather_lines(spark, data_dir)
    typed = parse_readings(lines, with_reason=True)
    typed.write.mode("overwrite").parquet(f"{out}/readings")
    table = spark.read.parquet(f"{out}/readings")
    quarantine = table.where(F.col("reason").isNotNull()).select(
        "line_id", "source_file", F.col("bad_line").alias("line"), "reason")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = single_row_counts(table.agg(
        F.count(F.lit(1)).alias("parsed"), F.sum(F.col("malformed").cast("long")).alias("malformed"),
        F.sum(F.col("missing").cast("long")).alias("missing"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("quarantined")))
    report(spark, f"{out}/_counts", "parse_weather_readings", counts)
    return table.select(*READING_COLUMNS)


class UnreadableLines(ValueError):
    """Raised by strict loading when a line has no readable year or temperature."""


def weather_file_acceptance(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False,
                            records_path: str | None = None) -> DataFrame:
    """Load whole files or nothing of them: one unreadable line refuses its file.

    Writes ``files`` (the verdicts, which are returned), ``readings`` of the accepted files and
    ``unreadable`` lines of the refused ones.  With ``strict``, any unreadable line raises
    :class:`UnreadableLines` before readings are written.  ``records_path`` loads text files
    of raw records instead of the table."""
    out = output_dir(spark, "weather_file_acceptance", out_dir)
    lines = weather_input(spark, data_dir, records_path=records_path)
    P.file_acceptance(lines).write.mode("overwrite").parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    refused = files.where(~F.col("accepted"))
    if strict and (worst := refused.orderBy("source_file").limit(5).collect()):
        raise UnreadableLines("; ".join(f"{r.source_file}: {r.unreadable} of {r.lines} lines, first {r.first_unreadable}" for r in worst))
    names = refused.select("source_file")
    accepted = lines.join(names, lines["source_file"].eqNullSafe(names["source_file"]), "left_anti")
    parse_readings(accepted).write.mode("overwrite").parquet(f"{out}/readings")
    lines.where(~has_measurement("line")).select("source_file", "line_id", "line").write.mode("overwrite").parquet(f"{out}/unreadable")
    return files


def malformed_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.malformed_lines(weather_lines(spark, data_dir))


def valid_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   readings_dir: str | None = None,
                   records_path: str | None = None) -> DataFrame:
    """Write and return the valid readings table."""
    out = output_dir(spark, "valid_readings", out_dir)
    P.valid_readings(weather_input(spark, data_dir, readings_dir, records_path)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dedup_weather_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one row per distinct line text (first arrival, copy count)."""
    out = output_dir(spark, "dedup_weather_lines", out_dir)
    P.dedup_lines(weather_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _write_means(means: DataFrame, out: str, descending: bool) -> None:
    order = F.col("year").desc() if descending else F.col("year").asc()
    write_tab_text(means.orderBy(order), out, ["year", "mean_temperature"], mode="overwrite")


def yearly_mean(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                readings_dir: str | None = None,
                records_path: str | None = None) -> DataFrame:
    """Yearly means over every usable line as ``year TAB mean`` text, ascending year."""
    out = output_dir(spark, "yearly_mean", out_dir)
    _write_means(P.yearly_mean(weather_input(spark, data_dir, readings_dir, records_path)), out, descending=False)
    return read_tab_text(spark, out, YEARLY_MEAN_SCHEMA)


def yearly_mean_desc(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     readings_dir: str | None = None,
                     records_path: str | None = None) -> DataFrame:
    """Yearly means as ``year TAB mean`` text, newest year first."""
    out = output_dir(spark, "yearly_mean_desc", out_dir)
    _write_means(P.yearly_mean(weather_input(spark, data_dir, readings_dir, records_path)), out, descending=True)
    return read_tab_text(spark, out, YEARLY_MEAN_SCHEMA)


def yearly_mean_merged(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly means from per-batch (total, n) summaries.

    The summaries of every arrival day are written in one pass, as a table partitioned by
    batch; any subset of batches can be merged later.  Here all of them are merged and the
    means written as ``year TAB mean`` text, ascending.
    """
    out = output_dir(spark, "yearly_mean_merged", out_dir)
    P.batch_summaries(weather_lines(spark, data_dir)) \
        .write.mode("overwrite").partitionBy("batch").parquet(f"{out}/summaries")
    summaries = spark.read.parquet(f"{out}/summaries")
    _write_means(P.merged_yearly_mean(summaries), f"{out}/means", descending=False)
    return read_tab_text(spark, f"{out}/means", YEARLY_MEAN_SCHEMA)


def yearly_mean_by_era(spark: SparkSession, data_dir: str, boundary: int = 1930,
                       out_dir: str | None = None, readings_dir: str | None = None,
                       records_path: str | None = None) -> DataFrame:
    """Yearly means in two outputs, ``bucket=0`` up to ``boundary`` and ``bucket=1`` after,
    each written as ``year TAB mean`` text, newest first."""
    out = output_dir(spark, "yearly_mean_by_era", out_dir)
    eras = P.yearly_mean_by_era(weather_input(spark, data_dir, readings_dir, records_path), boundary)
    write_bucketed_tab_text(eras, out, "bucket", [F.col("year").desc()], ["year", "mean_temperature"])
    back = read_tab_text(spark, out, YEARLY_MEAN_SCHEMA)
    return back.select(F.col("bucket").cast("int").alias("bucket"), "year", "mean_temperature")


def distinct_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      readings_dir: str | None = None,
                      records_path: str | None = None) -> DataFrame:
    """Distinct valid readings as Avro, station ascending, temperature descending, year ascending."""
    out = output_dir(spark, "distinct_readings", out_dir)
    found = P.distinct_readings(weather_input(spark, data_dir, readings_dir, records_path))
    rows = sort_by_avro_schema(found, DISTINCT_READING_AVRO)
    write_avro(rows, out, DISTINCT_READING_AVRO, mode="overwrite")
    return read_avro(spark, out).select("stationId", "temperature", "year")


def _yearly_max(spark: SparkSession, data_dir: str, keep_missing: bool, name: str, out_dir: str | None,
                readings_dir: str | None = None,
                records_path: str | None = None) -> DataFrame:
    out = output_dir(spark, name, out_dir)
    source = weather_input(spark, data_dir, readings_dir, records_path)
    rows = P.yearly_max_stations(source, keep_missing=keep_missing).orderBy(F.col("year").desc())
    write_avro(rows, out, YEARLY_MAX_AVRO, mode="overwrite")
    return read_avro(spark, out).select("year", "temperature", "stationId")


def yearly_max_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        readings_dir: str | None = None,
                        records_path: str | None = None) -> DataFrame:
    """Each year's highest valid temperature with the stations of every reading at it, as Avro."""
    return _yearly_max(spark, data_dir, False, "yearly_max_stations", out_dir, readings_dir, records_path)


def yearly_max_stations_keep_missing(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                     readings_dir: str | None = None,
                                     records_path: str | None = None) -> DataFrame:
    """The legacy yearly maximum in which a +9999 marker of good quality counts as 999.9."""
    return _yearly_max(spark, data_dir, True, "yearly_max_stations_keep_missing", out_dir, readings_dir, records_path)


def yearly_mean_valid(spark: SparkSession, data_dir: str, readings_dir: str | None = None,
                      records_path: str | None = None) -> DataFrame:
    return P.yearly_mean_valid(weather_input(spark, data_dir, readings_dir, records_path))


def yearly_min_stations(spark: SparkSession, data_dir: str, readings_dir: str | None = None,
                        records_path: str | None = None) -> DataFrame:
    return P.yearly_min_stations(weather_input(spark, data_dir, readings_dir, records_path))


def monthly_mean_temperature(spark: SparkSession, data_dir: str,
                             readings_dir: str | None = None,
                             records_path: str | None = None) -> DataFrame:
    return P.monthly_mean_temperature(weather_input(spark, data_dir, readings_dir, records_path))


def station_year_stats(spark: SparkSession, data_dir: str, readings_dir: str | None = None,
                       records_path: str | None = None) -> DataFrame:
    return P.station_year_stats(weather_input(spark, data_dir, readings_dir, records_path))


def station_extremes(spark: SparkSession, data_dir: str, readings_dir: str | None = None,
                     records_path: str | None = None) -> DataFrame:
    return P.station_extremes(weather_input(spark, data_dir, readings_dir, records_path))


def quality_code_counts(spark: SparkSession, data_dir: str, readings_dir: str | None = None,
                        records_path: str | None = None) -> DataFrame:
    return P.quality_code_counts(weather_input(spark, data_dir, readings_dir, records_path))


def station_monthly_normals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of usual temperatures per station and month to a new folder, and return
    it as written."""
    out = output_dir(spark, "station_monthly_normals", out_dir)
    P.station_monthly_normals(weather_lines(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reading_anomalies(weather_lines(spark, data_dir))


def station_year_gaps(spark: SparkSession, data_dir: str, readings_dir: str | None = None,
                      records_path: str | None = None) -> DataFrame:
    return P.station_year_gaps(weather_input(spark, data_dir, readings_dir, records_path))


def approx_yearly_temperature_quantiles(spark: SparkSession, data_dir: str,
                                        readings_dir: str | None = None,
                                        records_path: str | None = None) -> DataFrame:
    return P.approx_yearly_temperature_quantiles(weather_input(spark, data_dir, readings_dir, records_path))


def approx_distinct_stations_per_year(spark: SparkSession, data_dir: str,
                                      readings_dir: str | None = None,
                                      records_path: str | None = None) -> DataFrame:
    return P.approx_distinct_stations_per_year(weather_input(spark, data_dir, readings_dir, records_path))
