"""The corpus tables, read with only the columns an operator names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns of a documents table, in order.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text and its length, all other columns and their order kept."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")) \
        if "n_chars" in docs.columns else docs.withColumn("text", text)


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents to learn from.

    They are an even sample by a hash of the id, never from the held-out fifth; where a
    document has several labels the highest counts.  Only the ids are sent to the tasks,
    so the bound on ``most`` bounds the broadcast, and no text is shuffled."""
    ids = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
