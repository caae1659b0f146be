"""Word counts and text statistics over ``text_lines`` (line_id, doc_name, line_no, value).

All token work is built from ``split`` / ``regexp_extract_all`` / ``explode`` and grouped
with ordinary aggregations, so counting a hot word is pre-aggregated in every map task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import tokens as TK
from tallyframe.operators.heavy_hitters import frequent_items
from tallyframe.session import durable


def folded_words(lines: DataFrame, keep: tuple[str, ...] = (), drop_empty: bool = False) -> DataFrame:
    """One row per lower-cased whitespace token (``word``), with the ``keep`` columns."""
    toks = TK.lower_tokens(TK.whitespace_tokens("value"))
    if drop_empty:
        toks = TK.non_empty(toks)
    return lines.select(*keep, F.explode(toks).alias("word"))


def word_count_folded(lines: DataFrame) -> DataFrame:
    """(word, n): lower-cased whitespace tokens, punctuation kept, the empty token included."""
    return folded_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_cased(lines: DataFrame) -> DataFrame:
    """(key, value INT): case-sensitive whitespace tokens, the empty token included."""
    words = lines.select(F.explode(TK.whitespace_tokens("value")).alias("key"))
    return words.groupBy("key").agg(F.count(F.lit(1)).cast("int").alias("value"))


def word_count_delimited(lines: DataFrame, delimiters: str = " \t") -> DataFrame:
    """(word, n): tokens are runs of characters outside ``delimiters``; never empty."""
    words = lines.select(F.explode(TK.delimiter_tokens("value", delimiters)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """(rank, word, n): the ``k`` most frequent non-empty folded words, ties by word."""
    counts = folded_words(lines, drop_empty=True).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def line_tokens(lines: DataFrame) -> DataFrame:
    """(line_id, pos, token): case-sensitive whitespace tokens with 1-based positions."""
    exploded = lines.select("line_id", F.posexplode(TK.whitespace_tokens("value")).alias("p", "token"))
    return exploded.select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


def word_count_per_document(lines: DataFrame) -> DataFrame:
    """(doc_name, word, n) for non-empty folded words."""
    words = folded_words(lines, keep=("doc_name",), drop_empty=True)
    return words.groupBy("doc_name", "word").agg(F.count(F.lit(1)).alias("n"))


def document_stats(lines: DataFrame) -> DataFrame:
    """Per document: lines, blank lines, non-empty tokens, distinct folded words, last line number.

    One scan and two chained aggregations.  Each line becomes one row per distinct folded
    word (or one row without a word), the line's own figures riding on its first row; the
    first aggregation on (doc_name, word) de-duplicates words across lines and spreads a
    long document over many tasks, the second sums per document and counts its words.
    """
    words = TK.non_empty(TK.lower_tokens(TK.whitespace_tokens("value")))
    rows = lines.select("doc_name", "line_no", TK.is_blank("value").alias("blank"),
                        F.size(words).alias("ntok"), F.posexplode_outer(F.array_distinct(words)).alias("pos", "word"))
    first = F.coalesce(F.col("pos") == 0, F.lit(True))
    per_word = rows.groupBy("doc_name", "word").agg(
        F.sum(F.when(first, 1).otherwise(0)).alias("lines"),
        F.sum(F.when(first & F.col("blank"), 1).otherwise(0)).alias("blank_lines"),
        F.sum(F.when(first, F.col("ntok")).otherwise(0)).alias("tokens"),
        F.max("line_no").alias("max_line_no"))
    per_doc = per_word.groupBy("doc_name").agg(
        F.sum("lines").alias("lines"), F.sum("blank_lines").alias("blank_lines"),
        F.sum("tokens").alias("tokens"), F.count("word").alias("distinct_words"),
        F.max("max_line_no").alias("max_line_no"))
    return per_doc.select("doc_name", F.col("lines").cast("long"), F.col("blank_lines").cast("long"),
                          F.col("tokens").cast("long"), "distinct_words", "max_line_no")


def bigram_counts(lines: DataFrame) -> DataFrame:
    """(first, second, n): adjacent non-empty folded words within a line."""
    toks = TK.non_empty(TK.lower_tokens(TK.whitespace_tokens("value")))
    pairs = lines.select(F.explode(TK.adjacent_pairs(toks)).alias("p"))
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")) \
        .agg(F.count(F.lit(1)).alias("n"))


def tfidf_top_terms(lines: DataFrame, k: int = 10) -> DataFrame:
    """(doc_name, rank, term, weight): per document the ``k`` terms with the largest
    ``tf * ln(N / df)``, ties by term.

    ``N`` is a scalar subquery, not a join.  The join of term frequencies with document
    frequencies is on ``term``; a term found in most documents makes one large join
    partition, which adaptive execution splits (skew join).  The per-document top ``k``
    is a window whose rank filter Spark turns into a partial ``WindowGroupLimit``.
    """
    # Term frequencies are written once and read by both branches, so the raw text is
    # scanned and tokenised once.
    tf = durable(word_count_per_document(lines).withColumnRenamed("word", "term"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = lines.agg(F.count_distinct("doc_name")).scalar()
    weighted = tf.join(df_, "term").select(
        "doc_name", "term",
        (F.col("n").cast("double") * F.log(n_docs.cast("double") / F.col("df").cast("double"))).alias("weight"))
    w = Window.partitionBy("doc_name").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = weighted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("doc_name", F.col("rank").cast("int").alias("rank"), "term", "weight")


def word_index(lines: DataFrame) -> DataFrame:
    """(word, doc_name, lines): the numbers of a document's lines that hold a non-empty folded
    word, ascending, each once."""
    found = folded_words(lines, keep=("doc_name", "line_no"), drop_empty=True)
    return found.groupBy("word", "doc_name").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(value, documents, occurrences) for non-blank line texts found in two or more documents.

    The distinct count is planned as two aggregations: first on (value, doc_name), which
    spreads a boilerplate line over its documents, then on value.
    """
    rows = lines.where(~TK.is_blank("value"))
    out = rows.groupBy("value").agg(F.count_distinct("doc_name").alias("documents"),
                                    F.count(F.lit(1)).alias("occurrences"))
    return out.where(F.col("documents") >= 2)


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(distinct_words): HyperLogLog++ estimate of distinct non-empty folded words.

    ``rsd=0.01`` uses 2^14 registers (standard error about 0.8%), so a 3% error is beyond
    three and a half standard errors; the sketch is a few kilobytes per task.
    """
    words = folded_words(lines, drop_empty=True)
    return words.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def approx_top_words(lines: DataFrame, k: int = 100, counters: int = 2000) -> DataFrame:
    """(word, n_estimate): the ``k`` most frequent non-empty folded words from a mergeable
    sketch; estimates overcount by at most total / (counters + 1)."""
    words = folded_words(lines, drop_empty=True)
    return frequent_items(words, "word", k, counters)


# ---------------------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw ``text_lines`` view.
# ---------------------------------------------------------------------------------------

_TOKENS_SQL = r"""
    CASE WHEN length(value) > 0 AND regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = ''
         THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
    END"""

WORD_COUNTS_FOLDED_SQL = f"""
SELECT lower(t) AS word, count(*)::BIGINT AS n
FROM (SELECT unnest({_TOKENS_SQL}) AS t FROM text_lines)
GROUP BY 1"""

WORD_COUNTS_CASED_SQL = f"""
SELECT t AS key, count(*)::INTEGER AS value
FROM (SELECT unnest({_TOKENS_SQL}) AS t FROM text_lines)
GROUP BY 1"""

WORD_COUNTS_DELIMITED_SQL = r"""
SELECT t AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t]+')) AS t FROM text_lines)
GROUP BY 1"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM (SELECT lower(t) AS word, count(*)::BIGINT AS n
      FROM (SELECT unnest({_TOKENS_SQL}) AS t FROM text_lines)
      WHERE t <> '' GROUP BY 1)
ORDER BY n DESC, word LIMIT 20"""

LINE_TOKENS_SQL = f"""
SELECT line_id, (generate_subscripts(toks, 1))::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT line_id, {_TOKENS_SQL} AS toks FROM text_lines)"""

WORD_COUNTS_PER_DOCUMENT_SQL = f"""
SELECT doc_name, lower(t) AS word, count(*)::BIGINT AS n
FROM (SELECT doc_name, unnest({_TOKENS_SQL}) AS t FROM text_lines)
WHERE t <> ''
GROUP BY 1, 2"""

DOCUMENT_STATS_SQL = f"""
WITH l AS (
  SELECT doc_name, count(*)::BIGINT AS lines,
         sum(CASE WHEN regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]*$') THEN 1 ELSE 0 END)::BIGINT AS blank_lines,
         sum(len(list_filter({_TOKENS_SQL}, lambda x: x <> '')))::BIGINT AS tokens,
         max(line_no)::INTEGER AS max_line_no
  FROM text_lines GROUP BY 1),
v AS (
  SELECT doc_name, count(DISTINCT lower(t))::BIGINT AS distinct_words
  FROM (SELECT doc_name, unnest({_TOKENS_SQL}) AS t FROM text_lines)
  WHERE t <> '' GROUP BY 1)
SELECT l.doc_name, lines, blank_lines, tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words,
       max_line_no
FROM l LEFT JOIN v USING (doc_name)"""

BIGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT list_transform(list_filter({_TOKENS_SQL}, lambda x: x <> ''), lambda x: lower(x)) AS toks
           FROM text_lines)
SELECT toks[i] AS first, toks[i + 1] AS second, count(*)::BIGINT AS n
FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM t WHERE len(toks) >= 2)
GROUP BY 1, 2"""

TFIDF_TOP_TERMS_SQL = f"""
WITH tf AS (
  SELECT doc_name, lower(t) AS term, count(*) AS n
  FROM (SELECT doc_name, unnest({_TOKENS_SQL}) AS t FROM text_lines)
  WHERE t <> '' GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
nd AS (SELECT count(DISTINCT doc_name) AS n_docs FROM text_lines),
w AS (SELECT doc_name, term, n::DOUBLE * ln(n_docs::DOUBLE / df::DOUBLE) AS weight
      FROM tf JOIN df USING (term), nd)
SELECT doc_name, rank::INTEGER AS rank, term, weight
FROM (SELECT *, row_number() OVER (PARTITION BY doc_name ORDER BY weight DESC, term) AS rank FROM w)
WHERE rank <= 10"""

WORD_INDEX_SQL = f"""
SELECT lower(t) AS word, doc_name, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT doc_name, line_no, unnest({_TOKENS_SQL}) AS t FROM text_lines)
WHERE t <> ''
GROUP BY 1, 2"""

REPEATED_LINES_SQL = r"""
SELECT value, count(DISTINCT doc_name)::BIGINT AS documents, count(*)::BIGINT AS occurrences
FROM text_lines
WHERE NOT regexp_matches(value, '^[ \t\n\x0B\f\r]*$')
GROUP BY 1
HAVING count(DISTINCT doc_name) >= 2"""
