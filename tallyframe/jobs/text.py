"""Text jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.jobs.common import output_dir
from tallyframe.plans import text as P
from tallyframe.sinks import read_avro, read_tab_text, write_avro, write_sharded_tab_text, write_tab_text
from tallyframe.sinks.writers import avro_schema, sort_by_avro_schema
from tallyframe.sources.files import read_lines
from tallyframe.sources.tables import text_lines as table_lines

def text_lines(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    """The ``text_lines`` table, or plain text files read one ``value`` row per line."""
    return read_lines(spark, lines_path) if lines_path else table_lines(spark, data_dir)


WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
#: Avro record of the case-sensitive word count.
WORD_COUNT_AVRO = avro_schema("WordCount", [("key", "string", ""), ("value", "int", "")])


def word_count_folded(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      shards: int = 2, lines_path: str | None = None) -> DataFrame:
    """Lower-cased word count written as ``shards`` sorted ``word TAB n`` files (replaced)."""
    out = output_dir(spark, "word_count_folded", out_dir)
    counts = P.word_count_folded(text_lines(spark, data_dir, lines_path))
    write_sharded_tab_text(counts, out, "word", shards, mode="overwrite")
    return read_tab_text(spark, out, WORD_COUNT_SCHEMA)


def word_count_avro(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    lines_path: str | None = None) -> DataFrame:
    """Case-sensitive word count as Avro {key string, value int} records sorted by key."""
    out = output_dir(spark, "word_count_avro", out_dir)
    counts = sort_by_avro_schema(P.word_count_cased(text_lines(spark, data_dir, lines_path)), WORD_COUNT_AVRO)
    write_avro(counts, out, WORD_COUNT_AVRO, mode="overwrite")
    return read_avro(spark, out).select("key", "value")


def word_count_delimited(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         lines_path: str | None = None) -> DataFrame:
    """Space/tab-delimited word count as ``word TAB n`` lines; refuses an existing output."""
    out = output_dir(spark, "word_count_delimited", out_dir)
    counts = P.word_count_delimited(text_lines(spark, data_dir, lines_path))
    write_tab_text(counts, out, mode="errorifexists")
    return read_tab_text(spark, out, WORD_COUNT_SCHEMA)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_words(text_lines(spark, data_dir))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.line_tokens(text_lines(spark, data_dir))


def word_count_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.word_count_per_document(text_lines(spark, data_dir))


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.document_stats(text_lines(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bigram_counts(text_lines(spark, data_dir))


#: Folders of the word index; a lookup reads one of them.
INDEX_FOLDERS = 64


def _folder(word: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, folders: int = INDEX_FOLDERS,
               files_per_folder: int = 1) -> DataFrame:
    """Write and return the search index: the lines of each document that hold a word.

    Words are dealt over ``folders`` by a hash and sorted within files, so :func:`look_up_word`
    opens one folder and skips the parts of its files that hold other words.  Large corpora
    take more folders, and more files in each, among which documents are dealt."""
    out = output_dir(spark, "word_index", out_dir)
    index = P.word_index(text_lines(spark, data_dir)).withColumn("folder", _folder(F.col("word"), folders))
    dealt = index.repartition("folder", F.pmod(F.xxhash64("doc_name"), F.lit(files_per_folder)))
    dealt.sortWithinPartitions("folder", "word", "doc_name").write.mode("overwrite").partitionBy("folder").parquet(out)
    return spark.read.parquet(out).select("word", "doc_name", "lines")


def look_up_word(spark: SparkSession, index_dir: str, word: str, folders: int = INDEX_FOLDERS) -> DataFrame:
    """(doc_name, lines) where ``word`` occurs, in any case, from an index written with as many folders."""
    wanted = F.lower(F.lit(word))
    rows = spark.read.parquet(index_dir).where((F.col("folder") == _folder(wanted, folders)) & (F.col("word") == wanted))
    return rows.select("doc_name", "lines")


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.tfidf_top_terms(text_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.repeated_lines(text_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_words(text_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_top_words(text_lines(spark, data_dir))
