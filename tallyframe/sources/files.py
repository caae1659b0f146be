"""Readers for plain text, lenient delimited text and quoted CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text, one ``value`` row per line; blank lines are kept."""
    return spark.read.option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Lenient delimited text without quoting or header.

    Empty fields and fields that do not parse as their declared type become null, and
    fields beyond the declared ones are ignored.  Values are not trimmed.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("lineSep", "\n")
            .option("enforceSchema", "true")
            .csv(path))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Comma-separated text with double-quoted fields and doubled quotes inside them."""
    return (spark.read.schema(schema)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("header", str(header).lower())
            .option("multiLine", "true")
            .option("mode", "PERMISSIVE")
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_headed_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated text with a header, as :func:`tallyframe.sinks.write_headed_tsv` writes it."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", "true").option("quote", '"').option("escape", '"')
            .option("lineSep", "\n").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))
