"""Tables that consist of one folder per batch.

A batch owns the folder ``batch=<id>``.  Writing it again replaces it, so a batch that is
repeated after a stop counts once.  Spark leaves its ``_SUCCESS`` file in a folder when all of
it is written; folders without one are ignored, and redone by the next run.  Jobs store
partial results per batch and combine them with an aggregation when they read the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import matching


def write_batch(rows: DataFrame, table: str, batch: str | int) -> None:
    """Write or replace one batch."""
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def written_batches(spark: SparkSession, table: str) -> list[str]:
    """Ids of the batches that are complete, in order."""
    return sorted(path.split("/")[-2].split("=", 1)[1] for path in matching(spark, f"{table}/batch=*/_SUCCESS"))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all complete batches under ``schema``, with their ``batch`` id as text."""
    done = written_batches(spark, table)
    if not done:
        return spark.createDataFrame([], f"{schema}, batch string")
    return spark.read.schema(f"{schema}, batch string").option("basePath", table).parquet(*[f"{table}/batch={b}" for b in done])


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The values of each key in its last batch, for numbered batches."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(*[F.max_by(c, F.col("batch").cast("long")).alias(c) for c in values])
