"""Each operator over its whole table with production settings: (spark, data_dir) -> rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import alignment as A
from tallyframe.llm import collocations as L
from tallyframe.llm import embedding_dedup as V
from tallyframe.llm import line_dedup as D
from tallyframe.llm import lm_scoring as C
from tallyframe.llm import ngram_join as N
from tallyframe.llm import packing as P
from tallyframe.llm import quality_model as M
from tallyframe.llm import quality_rules as Q
from tallyframe.llm import sentencepiece as E
from tallyframe.llm import sharding as S
from tallyframe.llm import toxicity as X
from tallyframe.llm.tables import documents, held_out, read

#: Least scores at which a document counts as good and as toxic.
GOOD, TOXIC = 0.3, 0.5


def tokenizer_path(name: str) -> str:
    """A file of the folder that the TOKENIZER_DIR variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_model(name: str) -> str:
    with open(tokenizer_path(name), encoding="utf-8") as f:
        return f.read()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the keep-or-reject verdict of the cleaning rules per document."""
    return Q.quality_rules(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1,024 ids."""
    return P.pack(P.token_pieces(documents(spark, data_dir), tokenizer_model("byte_bpe_50k.json")))


def _verdicts(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score and verdict per document."""
    return _verdicts(M.quality(documents(spark, data_dir), read(spark, data_dir, "labels")), GOOD)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict per document."""
    return _verdicts(X.toxicity(documents(spark, data_dir), read(spark, data_dir, "labels")), TOXIC)


def ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return N.ngram_join(documents(spark, data_dir))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of equal row counts that keep copies of a text together."""
    return S.shard(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like good documents than like the whole corpus."""
    return C.lm_scores(documents(spark, data_dir), read(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line numbers that repeat earlier lines of the corpus, exactly or nearly, per document."""
    docs = documents(spark, data_dir)
    none = F.array().cast("array<int>")
    return docs.select("doc_id").join(D.repeated_lines(docs), "doc_id", "left").select(
        "doc_id", F.coalesce("removed_lines", none).alias("removed_lines"),
        F.coalesce("kept_in", none.cast("array<bigint>")).alias("kept_in"))


def sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return E.encode_documents(documents(spark, data_dir), E.vocabulary(tokenizer_path("piece_bpe_32k.model")))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embedding vectors that nearly coincide."""
    return V.near_vectors(read(spark, data_dir, "embeddings"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return L.collocations(documents(spark, data_dir))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer overlap in each document."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return A.align(documents(spark, data_dir), tokenizer_model("byte_bpe_50k.json"), pieces)
