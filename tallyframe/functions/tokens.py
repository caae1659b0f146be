"""Tokenisers for text lines.

Two rules are supported:

* **whitespace tokens** – the split used by the word counts: white space is space, tab,
  LF, VT, FF and CR.  A non-empty line made only of white space has no token; otherwise
  trailing white space is dropped and the line is split at every run of white space, so
  an empty line yields one empty token and leading white space yields a leading empty
  token.  Punctuation, U+00A0 and U+FFFD belong to tokens.
* **delimiter tokens** – maximal runs of characters outside a delimiter set (space and
  tab by default); no token is ever empty.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space characters of the whitespace rule: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\f\r"
#: The same set as a Java regular-expression character class.
WS_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line) -> Column:
    """ARRAY<STRING> of the whitespace tokens of ``line`` (see the module docstring)."""
    line = _col(line)
    stripped = F.regexp_replace(line, WS_CLASS + r"+\z", "")
    return F.when((F.length(line) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, WS_CLASS + "+"))


def delimiter_tokens(line, delimiters: str = " \t") -> Column:
    """ARRAY<STRING> of maximal runs of characters not in ``delimiters``; never an empty token."""
    pattern = "[^" + "".join(re.escape(ch) if ch not in "\t" else "\t" for ch in delimiters) + "]+"
    return F.regexp_extract_all(_col(line), F.lit(pattern), 0)


def lower_tokens(tokens) -> Column:
    """Lower-case every token (Unicode rules, independent of the locale's special cases)."""
    return F.transform(_col(tokens), lambda t: F.lower(t))


def non_empty(tokens) -> Column:
    """Drop empty tokens."""
    return F.filter(_col(tokens), lambda t: t != F.lit(""))


def adjacent_pairs(tokens) -> Column:
    """ARRAY<STRUCT<first, second>> of neighbouring tokens, in line order.

    The tokens are bound to a lambda variable, so they are cut once per line, not per token."""
    pairs = lambda ts: F.transform(F.slice(ts, 2, F.greatest(F.size(ts) - 1, F.lit(0))),
                                   lambda t, i: F.struct(F.element_at(ts, i + 1).alias("first"), t.alias("second")))
    return F.flatten(F.transform(F.array(_col(tokens)), pairs))


def is_blank(line) -> Column:
    """True when the line is empty or holds only white space."""
    return _col(line).rlike(r"\A" + WS_CLASS + r"*\z")
