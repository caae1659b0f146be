"""Climate jobs, from the ``weather_lines`` table or from plain text files of raw records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.jobs.common import log, output_dir
from tallyframe.jobs.weather import weather_input
from tallyframe.plans import climate as P
from tallyframe.sinks import read_tab_text, write_tab_text
from tallyframe.sources.tables import weather_lines

INDEX_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("stations", T.LongType()),
                             T.StructField("anomaly", T.DoubleType())])


def climate_anomaly_index(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          records_path: str | None = None) -> DataFrame:
    """How much warmer or colder than usual each year was, as ``year TAB stations TAB anomaly`` text."""
    out = output_dir(spark, "climate_anomaly_index", out_dir)
    index = P.climate_anomaly_index(weather_input(spark, data_dir, records_path=records_path))
    write_tab_text(index.orderBy("year"), out, mode="overwrite")
    return read_tab_text(spark, out, INDEX_SCHEMA)


def station_temperature_trends(spark: SparkSession, data_dir: str, records_path: str | None = None) -> DataFrame:
    """How fast each station has warmed or cooled, in degrees per decade."""
    return P.station_temperature_trends(weather_input(spark, data_dir, records_path=records_path))


def temperature_gap_filling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate temperatures that records lack: writes the model, the estimates and, as one line
    of JSON, the root mean squared error over later readings whose temperature is known."""
    out = output_dir(spark, "temperature_gap_filling", out_dir)
    found = P.temperature_gap_filling(weather_lines(spark, data_dir), keep=lambda model: model.save(f"{out}/model"))
    found.write.parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    miss = F.col("estimate") - F.col("temperature")
    error = estimates.agg(F.sqrt(F.avg(miss * miss)).alias("rmse"), F.count("temperature").alias("readings")).first().asDict()
    log.info("temperature_gap_filling: %s", error)
    spark.createDataFrame([(json.dumps(error),)], "value string").coalesce(1).write.text(f"{out}/error")
    return estimates
