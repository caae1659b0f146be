"""Rule-based cleaning, line by line first.

Every line is judged on its own: a long line must hold punctuation, and none may be a
navigation bar, a row of symbols, shouting or standard boilerplate.  Failing lines go; a
document that loses more than half of its characters this way, has under 50 words, or
consists mostly of repeated passages is rejected.

Everything is built-in functions over one scan: no shuffle, so a hot source or a very long
text costs what its own characters cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: the ASCII characters 0x20 and 0x09 to 0x0D.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: Menu separators, symbols and exclamation marks; a line with more than one of them for
#: every so many characters is navigation or noise.
CLUTTER = "[|»•·#*$%&<>!]"
CLUTTER_CHARS = 15
#: A letter that is not upper case: a line of some length without one is shouting.
UNCAPPED = r"[\p{L}&&[^\p{Lu}]]"

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5

#: Phrases of licence notes, consent banners and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "released under the", "licensed under the", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "we use cookies", "accept cookies", "enable javascript",
    "click here", "sign up for", "subscribe to our", "follow us on", "share this", "skip to content",
    "back to top", "powered by",
)
#: A boilerplate phrase condemns only a short line; only longer ones must hold punctuation.
SHORT_LINE = 200


def line_fails(line: Column) -> Column:
    """Whether a line with words is furniture rather than text."""
    size = F.length(line)
    cluttered = F.regexp_count(line, F.lit(CLUTTER)) * CLUTTER_CHARS > size
    prose = F.when(size > SHORT_LINE, F.regexp_like(line, F.lit(r"(?s)^(?=.*?[.!?;:\u2026\u3002]).*?" + UNCAPPED))) \
        .otherwise((size < 20) | F.regexp_like(line, F.lit(UNCAPPED)))
    boilerplate = (size <= SHORT_LINE) & F.regexp_like(F.lower(line), F.lit("|".join(BOILERPLATE)))
    return cluttered | ~prose | boilerplate


def _repeated_words() -> str:
    """Words inside 3-word windows that occur again in the text (columns words, grams).

    Window hashes are sorted with their positions packed into the low bits, so equal windows
    become neighbours; the full hashes settle whether neighbours are really equal."""
    equal = "coalesce((p & high) = (get(packed, {k}) & high) AND get(grams, int(p & ~high)) = " \
            "get(grams, int(get(packed, {k}) & ~high)), false)"
    return f"""aggregate(
        sort_array(transform(filter(packed, (p, k) -> {equal.format(k='k - 1')} OR {equal.format(k='k + 1')}),
                             p -> int(p & ~high))),
        struct(-3 AS last, 0L AS n),
        (a, x) -> struct(x AS last, a.n + least(3, x - a.last) AS n),
        a -> a.n)"""


def quality_rules(docs: DataFrame, carried: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, word statistics, ``base_failed``, ``kept``,
    ``lost`` (share of characters in failing lines) and ``cleaned`` (the text without them).

    A null or blank text has no words, fails and is not kept; its ``cleaned`` is null or
    blank.  Repeated rows are judged alike and stay repeated; other columns are ignored,
    but for ``carried``, which comes back as ``row``.
    """
    docs = docs.select("doc_id", "text", (F.lit(None) if carried is None else carried).alias("row"))
    d = docs.select("doc_id", "row", "text", F.btrim("text", F.lit(BLANKS)).alias("body"))
    d = d.select("doc_id", "row", F.split("text", "\n", -1).alias("lines"),
                 F.when(F.length("body") > 0, F.split("body", r"[\x20\x09-\x0D]+", -1))
                 .otherwise(F.array().cast("array<string>")).alias("words"),
                 F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"))
    d = d.withColumn("good", F.filter("lines", lambda x: ~F.regexp_like(x, F.lit(WORD)) | ~line_fails(x)))
    d = d.withColumn("wordy", F.filter("lines", lambda x: F.regexp_like(x, F.lit(WORD))))
    d = d.select(
        "doc_id", "row", "words", "n_symbols", F.size("words").alias("n"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.size("wordy") - F.size(F.array_distinct("wordy")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.array_join("good", "\n").alias("cleaned"),
        F.length(F.array_join("good", "")).alias("good_chars"), F.length(F.array_join("lines", "")).alias("all_chars"))
    d = d.withColumn("grams", F.expr("slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), "
                                     "1, greatest(n - 2, 0))"))
    d = d.drop("words").withColumn("again", F.size(F.array_distinct("grams")) < F.size("grams"))
    d = d.withColumn("high", F.expr("shiftleft(-1L, int(ceil(log2(n + 2))))"))
    d = d.withColumn("packed", F.when(F.col("again"), F.expr("sort_array(transform(grams, (g, i) -> (g & high) | i))")))
    d = d.withColumn("n_repeat_words", F.when(F.col("again"), F.expr(_repeated_words())).otherwise(F.lit(0)).cast("long"))
    lost = F.when(F.col("all_chars") > 0, 1 - F.col("good_chars") / F.col("all_chars")).otherwise(0.0)
    failed = (F.col("n") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n"))
    return d.select("doc_id", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"), lost.alias("lost"), "cleaned", "row") \
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MAX_LOST))


def clean(docs: DataFrame) -> DataFrame:
    """The kept documents with all their columns and the cleaned text in place of the raw one.

    Rejected rows fall out of an ``inline`` rather than a filter: a filter on the verdict would
    be pushed below the steps that compute it and repeat them for every word."""
    judged = quality_rules(docs, F.struct(*[F.col(c) for c in docs.columns if c != "text"]))
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    row = F.struct(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
    return judged.select(F.inline(F.when(F.col("kept"), F.array(row))))
