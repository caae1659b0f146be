"""Helpers shared by the jobs: output folders and count reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import fresh_dir

log = logging.getLogger("tallyframe")


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, name)


def report(spark: SparkSession, path: str, name: str, counts: dict) -> dict:
    """Log a job's counts and keep them as a one-line JSON file beside its outputs."""
    clean = {k: (int(v) if v is not None else 0) for k, v in counts.items()}
    log.info("%s: %s", name, clean)
    spark.createDataFrame([(json.dumps(clean, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)
    return clean


def single_row_counts(df: DataFrame) -> dict:
    """Collect a one-row aggregate as a dict (the only row a job ever brings to the driver)."""
    row = df.first()
    return row.asDict() if row is not None else {}
