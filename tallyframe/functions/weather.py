"""Field expressions for fixed-width surface weather records.

Record layout, as 1-based character positions:

====== ===================================================
1-4    length of the additional section (ignored)
5-10   station USAF number
11-15  station WBAN number (station id is ``USAF-WBAN``)
16-27  observation time ``yyyyMMddHHmm`` (year in 16-19)
28-87  other fixed fields (ignored)
88-92  air temperature in tenths of a degree: a sign and four digits
93     quality code of the temperature
94-98  dew point, like the temperature
====== ===================================================

A trailing carriage return is removed before fields are cut, so it never changes a field.
Every field that cannot be read becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.tokens import WS_CLASS

#: Quality codes that mark a trustworthy temperature.
GOOD_QUALITY = ("0", "1", "4", "5", "9")
#: Temperature value meaning "not measured".
MISSING_TENTHS = 9999
#: (name, first character, width) of the fields the jobs read.
LAYOUT = (
    ("usaf", 5, 6),
    ("wban", 11, 5),
    ("timestamp", 16, 12),
    ("year", 16, 4),
    ("temperature", 88, 5),
    ("quality", 93, 1),
    ("dew_point", 94, 5),
)
_FIELDS = {name: (start, width) for name, start, width in LAYOUT}


#: Characters of a record that any field or length test looks at.
RECORD_HEAD = 100


def record(line) -> Column:
    """The record's first ``RECORD_HEAD`` characters, trailing carriage returns removed first.

    Fields end at character 98 and length tests stop at 93, so only this much of a line is
    ever looked at by a regex."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring(F.rtrim(line, F.lit("\r")), 1, RECORD_HEAD)


def head(line) -> Column:
    """The first ``RECORD_HEAD`` + 1 characters: enough for :func:`record` to give the same
    result as on the whole line, so only this much needs to travel with a row."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring(F.rtrim(line, F.lit("\r")), 1, RECORD_HEAD + 1)


def has_measurement(line) -> Column:
    """Whether a year and a temperature can be read from the line, by one anchored pattern."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(r"(?s)\A.{15}[0-9]{4}.{68}(?:[+-][0-9]{4}|[0-9]{5})")


def has_valid_reading(line, keep_missing: bool = False) -> Column:
    """Whether the line holds a year, a signed temperature and a good quality code, and unless
    ``keep_missing`` a temperature other than the missing marker."""
    line = F.col(line) if isinstance(line, str) else line
    measured = "" if keep_missing else rf"(?!\+{MISSING_TENTHS})"
    return line.rlike(rf"(?s)\A.{{15}}[0-9]{{4}}.{{68}}{measured}[+-][0-9]{{4}}[{''.join(GOOD_QUALITY)}]")


def text_digest(line) -> Column:
    """SHA-256 of the line text: the identity of a text when grouping re-deliveries, so
    the full text (up to thousands of characters) need not be shuffled."""
    line = F.col(line) if isinstance(line, str) else line
    return F.sha2(line, 256)


def field(rec: Column, name: str) -> Column:
    start, width = _FIELDS[name]
    return F.substring(rec, start, width)


def station_id(rec: Column) -> Column:
    return F.when(F.length(rec) >= 15,
                  F.concat(field(rec, "usaf"), F.lit("-"), field(rec, "wban")))


def year(rec: Column) -> Column:
    txt = field(rec, "year")
    return F.when(txt.rlike(r"\A[0-9]{4}\z"), txt.cast("int"))


def observed_at(rec: Column) -> Column:
    """Observation time in UTC; null unless the 12 characters form a real date and time."""
    txt = field(rec, "timestamp")
    return F.when(txt.rlike(r"\A[0-9]{12}\z"), F.try_to_timestamp(txt, F.lit("yyyyMMddHHmm")))


def tenths(rec: Column) -> Column:
    """Signed temperature in tenths; five unsigned digits keep their value."""
    txt = field(rec, "temperature")
    ok = txt.rlike(r"\A[+-][0-9]{4}\z") | txt.rlike(r"\A[0-9]{5}\z")
    return F.when((F.length(rec) >= 92) & ok, F.regexp_replace(txt, r"\A\+", "").cast("int"))


def dew_point(rec: Column) -> Column:
    """Dew point in degrees; null when missing or unreadable."""
    txt = field(rec, "dew_point")
    return F.when(txt.rlike(r"\A[+-][0-9]{4}\z") & (txt != f"+{MISSING_TENTHS}"), txt.cast("int") / 10)


def signed(rec: Column) -> Column:
    return field(rec, "temperature").substr(1, 1).isin("+", "-")


def quality(rec: Column) -> Column:
    return F.when(F.length(rec) >= 93, field(rec, "quality"))


def is_good_quality(q: Column) -> Column:
    return F.coalesce(q.isin(*GOOD_QUALITY), F.lit(False))


def is_blank_line(line) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(r"\A" + WS_CLASS + r"*\z")
