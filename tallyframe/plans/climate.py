"""How temperatures differ from what is usual, from raw weather lines or record text alone.

A reading's anomaly is its difference from its station's mean for the calendar month, so
warm and cold places, or years in which other stations reported, can be compared.  Raw lines
are reduced to sums per station, year and month in one pass; everything else works on those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import weather as W
from tallyframe.plans.weather import PARSED_READINGS_CTE
from tallyframe.session import durable
from tallyframe.sources.weather import is_valid, parse_readings, parse_valid


def _monthly_sums(lines: DataFrame) -> DataFrame:
    """(station_id, year, month, total, n) of the valid readings; equal record texts count once."""
    valid = lines.where(W.has_valid_reading("line"))
    records = valid.select(W.text_digest("line").alias("digest"), W.head("line").alias("line")).distinct()
    readings = parse_valid(records.select("line"), ()).where(F.col("observed_at").isNotNull())
    return readings.groupBy("station_id", "year", F.month("observed_at").alias("month")).agg(
        F.sum(F.col("tenths").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"))


def station_year_anomalies(lines: DataFrame) -> DataFrame:
    """(station_id, year, anomaly): the mean difference, in degrees, of a station's readings of a
    year from its means for their calendar months.  ``lines`` needs only a ``line`` column."""
    month = Window.partitionBy("station_id", "month")
    usual = F.sum("total").over(month) / F.sum("n").over(month)
    sums = _monthly_sums(lines).withColumn("above", F.col("total") - F.col("n") * usual)
    return sums.groupBy("station_id", "year").agg((F.sum("above") / F.sum("n") / 10).alias("anomaly"))


def climate_anomaly_index(lines: DataFrame) -> DataFrame:
    """(year, stations, anomaly): the mean over stations of their anomalies for the year, each
    station weighing the same however many readings it sent."""
    return station_year_anomalies(lines).groupBy("year").agg(
        F.count(F.lit(1)).alias("stations"), F.avg("anomaly").alias("anomaly"))


def station_temperature_trends(lines: DataFrame) -> DataFrame:
    """(station_id, first_year, last_year, years, trend): degrees per decade by least squares
    through a station's yearly anomalies; null for a single year."""
    g = station_year_anomalies(lines).groupBy("station_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("years"),
        F.regr_slope("anomaly", "year").alias("slope"))
    return g.select("station_id", "first_year", "last_year", "years", F.when(F.col("years") > 1, F.col("slope") * 10).alias("trend"))


#: Readings needed before a station's mean for a month counts as much as the mean of all.
FEW_READINGS = 5


class TemperatureModel:
    """Estimates the air temperature of a record from its other fields.

    ``normals`` (station_id, month, usual) and ``overall`` come from training readings; the
    fitted pipeline adds what the dew point and the hour say."""

    def __init__(self, normals: DataFrame, overall: float, fitted: PipelineModel | None):
        self.normals, self.overall, self.fitted = normals, overall, fitted

    @staticmethod
    def _features(readings: DataFrame, normals: DataFrame, overall: float) -> DataFrame:
        hour = 2 * 3.141592653589793 / 24 * F.coalesce(F.hour("observed_at"), F.lit(0))
        return readings.join(normals, ["station_id", "month"], "left").withColumns(
            {"usual": F.coalesce("usual", F.lit(overall)), "hour_sin": F.sin(hour), "hour_cos": F.cos(hour)})

    @classmethod
    def fit(cls, training: DataFrame) -> TemperatureModel:
        """Learn from valid readings (see :func:`estimable_readings`) and nothing else."""
        from pyspark.ml import Pipeline
        from pyspark.ml.feature import VectorAssembler
        from pyspark.ml.regression import LinearRegression

        overall = training.agg(F.avg("temperature")).first()[0] or 0.0
        total = F.sum("temperature") + FEW_READINGS * overall
        normals = durable(training.groupBy("station_id", "month").agg((total / (F.count(F.lit(1)) + FEW_READINGS)).alias("usual")))
        rows = cls._features(training, normals, overall).where(F.col("dew_point").isNotNull())
        if rows.isEmpty():
            return cls(normals, overall, None)
        inputs = ["dew_point", "usual", "hour_sin", "hour_cos"]
        steps = [VectorAssembler(inputCols=inputs, outputCol="features"),
                 LinearRegression(labelCol="temperature", predictionCol="fitted", solver="normal", regParam=1e-6)]
        return cls(normals, overall, Pipeline(stages=steps).fit(rows))

    def estimate(self, readings: DataFrame) -> DataFrame:
        """``readings`` plus ``estimate``; without a dew point it is what is usual for the month."""
        rows = self._features(readings, self.normals, self.overall)
        if self.fitted is None:
            return rows.withColumn("estimate", F.col("usual"))
        known = F.col("dew_point").isNotNull()
        ready = rows.withColumn("known", known).fillna(0.0, ["dew_point"])
        return self.fitted.transform(ready).withColumn("estimate", F.when(F.col("known"), F.col("fitted")).otherwise(F.col("usual")))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.normals.withColumn("overall", F.lit(self.overall)).write.parquet(f"{path}/normals")
        if self.fitted is not None:
            self.fitted.write().save(f"{path}/regression")


def estimable_readings(lines: DataFrame) -> DataFrame:
    """Parsed readings with ``month`` (0 when unknown), ``dew_point`` and whether they are ``valid``."""
    with_dew = lines.withColumn("dew_point", W.dew_point(W.record("line")))
    return parse_readings(with_dew, ("line_id", "dew_point")).withColumns(
        {"month": F.coalesce(F.month("observed_at"), F.lit(0)), "valid": is_valid()})


def temperature_gap_filling(lines: DataFrame, first_test_year: int = 2010,
                            keep: Callable[[TemperatureModel], None] | None = None) -> DataFrame:
    """(line_id, temperature, estimate) for readings without a temperature, and, to measure the
    error, for valid ones from ``first_test_year`` on.  The model learns from valid readings
    before that year; ``keep`` gets it, for example to save it."""
    gap = F.col("missing") & ~F.col("malformed")
    # Learning and estimating pass over the readings many times; the raw lines are parsed once.
    readings = durable(estimable_readings(lines).select(
        "line_id", "station_id", "observed_at", "year", "month", "temperature", "dew_point", "valid", gap.alias("gap"))
        .where("gap OR valid"))
    model = TemperatureModel.fit(readings.where(F.col("valid") & (F.col("year") < first_test_year)))
    if keep is not None:
        keep(model)
    wanted = readings.where(F.col("gap") | (F.col("valid") & (F.col("year") >= first_test_year)))
    return model.estimate(wanted).select("line_id", F.when(~F.col("gap"), F.col("temperature")).alias("temperature"), "estimate")


_ANOMALIES_CTE = PARSED_READINGS_CTE + """
, firsts AS (SELECT min(line_id) AS line_id FROM weather_lines GROUP BY line),
r AS (SELECT station_id, year, month(observed_at) AS month, temperature FROM valid JOIN firsts USING (line_id)
      WHERE observed_at IS NOT NULL),
normals AS (SELECT station_id, month, avg(temperature) AS usual FROM r GROUP BY 1, 2),
anomalies AS (SELECT station_id, year, avg(temperature - usual) AS anomaly FROM r JOIN normals USING (station_id, month) GROUP BY 1, 2)
"""

CLIMATE_ANOMALY_INDEX_SQL = _ANOMALIES_CTE + """
SELECT year, count(*)::BIGINT AS stations, avg(anomaly) AS anomaly FROM anomalies GROUP BY 1"""

STATION_TEMPERATURE_TRENDS_SQL = _ANOMALIES_CTE + """
SELECT station_id, min(year) AS first_year, max(year) AS last_year, count(*)::BIGINT AS years,
       CASE WHEN count(*) > 1 THEN 10 * regr_slope(anomaly, year) END AS trend
FROM anomalies GROUP BY 1"""
