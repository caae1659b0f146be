"""Running streams into result tables, and reading landing folders as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyframe.streaming.batches import latest, read_batches, write_batch

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk, checkpointed to the shared folder) unless
    the session already chose a provider: state grows with every distinct key ever seen and
    must not live on the executors' heaps.  The provider is fixed in a query's checkpoint when
    it first starts."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A file-source stream over a landing folder; each new file is read once."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def run_batches(stream: DataFrame, out_dir: str, each: Callable[[DataFrame, int], None], mode: str = "append",
                available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch to ``each``.  With ``available_now`` the query takes what has landed
    and stops; otherwise it keeps running."""
    writer = stream.writeStream.foreachBatch(each).outputMode(mode).option("checkpointLocation", f"{out_dir}/checkpoint")
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_aggregation(totals: DataFrame, keys: list[str], schema: str, out_dir: str) -> DataFrame:
    """Run a streaming aggregation and return its result so far.

    Spark keeps the totals in its state store.  A micro-batch writes the rows it changed, and
    the last values of a key count; a micro-batch repeated after a stop replaces its rows."""
    spark = totals.sparkSession
    use_disk_state(spark)
    run_batches(totals, out_dir, lambda rows, number: write_batch(rows, f"{out_dir}/table", number), "update")
    return latest(read_batches(spark, f"{out_dir}/table", schema), keys)
