"""Tables that a job keeps between its steps."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyframe.llm import ngram_join
from tallyframe.session import stored


def _shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return files.mkString(" ").count("/shuffle_")


def _left_over(spark, files: int) -> bool:
    """Whether there are more than ``files`` shuffle files; Spark deletes them in the background."""
    for _ in range(50):
        if _shuffle_files(spark) <= files:
            return False
        time.sleep(0.1)
    return True


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting, None), _shuffle_files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count(F.lit(1)).alias("n")))
    assert not _left_over(spark, files)
    assert spark.conf.get(setting, None) == before
    assert sorted(map(tuple, rows.collect())) == [(k, 143 if k < 6 else 142) for k in range(7)]


def test_an_empty_table_is_stored_with_its_columns(spark):
    got = stored(spark.range(0).select("id", F.array("id").alias("ids")))
    assert got.columns == ["id", "ids"] and got.collect() == []


def test_linking_sets_leaves_no_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SHARD_SETS", 1)
    own = [np.array([first, *range(10, 30)], dtype=np.uint64) for first in (1, 2, 3)]
    offsets = np.arange(4) * 21
    rows = ngram_join.packed_sets(pa.array([1, 2, 3]), np.concatenate(own), offsets, 75)
    sets, files = spark.createDataFrame(rows.to_pylist(), ngram_join.SET), _shuffle_files(spark)
    links = ngram_join.set_links(sets, 3, 75)
    assert not _left_over(spark, files)
    assert {n for link in links.collect() for n in link} == {1, 2, 3}
