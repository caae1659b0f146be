"""Fixed-width weather ingestion: raw record lines to typed readings.

The whole parse is one projection of substring, regex and cast expressions, so it runs
inside whole-stage codegen next to the scan; no row is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import weather as W

READING_COLUMNS = ("line_id", "source_file", "station_id", "observed_at", "year", "tenths",
                   "temperature", "quality", "malformed", "missing")


def reading_columns(rec: str = "_rec") -> dict[str, Column]:
    """Typed reading columns computed from the record column ``rec`` (see :func:`W.record`)."""
    r = F.col(rec)
    yr = W.year(r)
    tn = W.tenths(r)
    return {
        "station_id": W.station_id(r),
        "observed_at": W.observed_at(r),
        "year": yr,
        "tenths": tn,
        "signed": W.signed(r),
        "quality": W.quality(r),
    }


def parse_readings(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "source_file"),
                   line: str = "line", with_reason: bool = False) -> DataFrame:
    """One typed reading per raw line, bad lines kept and flagged ``malformed``.

    ``lines`` may also be a typed readings table (as written by the parse and ingestion
    jobs); it is then passed through, so analytics can read the narrow typed table instead
    of re-parsing raw text.  The record is cut once into its own column, fields are read
    from it in a second projection and flags from the fields in a third, so no expression
    is evaluated twice.  ``with_reason`` adds the quarantine ``reason`` and ``bad_line``,
    the raw text of lines with a reason, both derived from the same parsed fields.  The
    reason is the first that applies of: ``empty`` (blank line), ``short`` (under 92
    characters), ``bad_year``, ``bad_temperature`` (neither sign and four digits nor five
    digits), ``no_sign``, ``bad_time`` (not a real date and time); null when the line parses.
    """
    if line not in lines.columns and "malformed" in lines.columns:
        # Already typed (the table written by ingestion): read it, do not parse again.
        return lines.select(*keep, *READING_COLUMNS[2:])
    extra = [W.is_blank_line(line).alias("_blank"), F.col(line).alias("_line")] if with_reason else []
    cut = lines.select(*keep, W.record(line).alias("_rec"), *extra)
    carried = ["_blank", "_line"] if with_reason else []
    fields = cut.select(*keep, *carried, F.length("_rec").alias("_len"),
                        *[c.alias(n) for n, c in reading_columns().items()])
    out = [*keep, "station_id", "observed_at", "year", "tenths",
           (F.col("tenths").cast("double") / 10.0).alias("temperature"), "quality",
           (F.col("year").isNull() | F.col("tenths").isNull() | ~F.col("signed")).alias("malformed"),
           F.coalesce(F.col("tenths") == W.MISSING_TENTHS, F.lit(False)).alias("missing")]
    if with_reason:
        reason = (F.when(F.col("_blank"), F.lit("empty"))
                  .when(F.col("_len") < 92, F.lit("short"))
                  .when(F.col("year").isNull(), F.lit("bad_year"))
                  .when(F.col("tenths").isNull(), F.lit("bad_temperature"))
                  .when(~F.col("signed"), F.lit("no_sign"))
                  .when(F.col("observed_at").isNull(), F.lit("bad_time")))
        staged = fields.withColumn("reason", reason)
        return staged.select(*out, "reason", F.when(F.col("reason").isNotNull(), F.col("_line")).alias("bad_line"))
    return fields.select(*out)


def is_valid(keep_missing: bool = False) -> Column:
    """A reading is valid when well formed, not missing and of good quality.

    ``keep_missing=True`` drops the missing test, so a +9999 marker with a good code counts
    as a 999.9-degree reading (the legacy behaviour of the yearly maximum).
    """
    ok = ~F.col("malformed") & W.is_good_quality(F.col("quality"))
    if not keep_missing:
        ok = ok & ~F.col("missing")
    return ok


def parse_valid(lines: DataFrame, keep: tuple[str, ...], keep_missing: bool = False) -> DataFrame:
    """The valid readings of raw lines or of a typed table.  Raw lines are tested once, before
    they are parsed; a filter on parsed fields would repeat the parse under the projection."""
    if "line" in lines.columns:
        return parse_readings(lines.where(W.has_valid_reading("line", keep_missing)), keep)
    return parse_readings(lines, keep).where(is_valid(keep_missing))


def parse_measured(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Readings with a year and a temperature, whatever their quality."""
    if "line" in lines.columns:
        return parse_readings(lines.where(W.has_measurement("line")), keep)
    return parse_readings(lines, keep).where(F.col("year").isNotNull() & F.col("tenths").isNotNull())


def read_weather_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw fixed-width files, one record per line: (line_id, source_file, line).

    ``line_id`` is unique; within one piece of a file it grows from line to line."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_name").alias("source_file"),
                       F.col("value").alias("line"))
