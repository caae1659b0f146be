"""Expressions for the rating log and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.tokens import WS_CLASS

#: A plain decimal number (optional sign, digits with an optional fraction, or a bare
#: fraction) with optional surrounding white space; group 1 is the number.
_DECIMAL = r"\A" + WS_CLASS + r"*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))" + WS_CLASS + r"*\z"
#: The valid star values.
STAR_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text) -> Column:
    """Text with surrounding white space (space, tab, LF, VT, FF, CR) removed."""
    return F.regexp_replace(_col(text), r"\A" + WS_CLASS + "+|" + WS_CLASS + r"+\z", "")


def rating_number(text) -> Column:
    """The rating text read as a decimal number (DOUBLE), or null; one regex evaluation."""
    num = F.regexp_extract(_col(text), _DECIMAL, 1)
    return F.when(num != "", num.cast("double"))


def stars(text) -> Column:
    """Star value when it is one of 0.5, 1.0, ..., 5.0; otherwise null."""
    x = rating_number(text)
    return F.when(x.isin(*STAR_VALUES), x)


def is_five_star(text) -> Column:
    """True when the rating reads as a number whose integer part (toward zero) is 5."""
    x = rating_number(text)
    return F.coalesce(x.between(5.0, 5.999999999999999), F.lit(False))


def epoch_seconds_to_ts(col) -> Column:
    """Seconds since 1970-01-01 UTC as a TIMESTAMP."""
    return F.timestamp_seconds(_col(col))


#: Stands for a missing time: before every real one.
_NO_TIME = -(1 << 59)


def rating_rank(rated_at="rated_at", stars="stars") -> Column:
    """Time and stars as one number, ordered by time and then by stars.  A maximum of numbers
    is hash-aggregated; a maximum of structs would sort the log."""
    return F.coalesce(_col(rated_at).cast("long"), F.lit(_NO_TIME)) * 16 + (_col(stars) * 2).cast("long")


def ranked_time(rank) -> Column:
    """Seconds since 1970 of a :func:`rating_rank`."""
    return F.nullif(F.shiftright(_col(rank), 4), F.lit(_NO_TIME))


def ranked_stars(rank) -> Column:
    """Stars of a :func:`rating_rank`."""
    return _col(rank).bitwiseAND(F.lit(15).cast("long")).cast("double") / 2


def genre_pieces(genres) -> Column:
    """Genre entries split at '|', empty pieces dropped, others unchanged; null stays null."""
    return F.filter(F.split(_col(genres), r"\|"), lambda g: g != F.lit(""))


def title_year(title) -> Column:
    """Release year from a title ending in '(YYYY)' once trailing white space is removed."""
    t = F.regexp_replace(_col(title), WS_CLASS + r"+\z", "")
    y = F.regexp_extract(t, r"\(([0-9]{4})\)\z", 1)
    return F.when(y != "", y.cast("int"))


def starts_with_char(title, ch: str) -> Column:
    """Case-sensitive test on the untrimmed first character."""
    return F.coalesce(F.substring(_col(title), 1, 1) == F.lit(ch), F.lit(False))
