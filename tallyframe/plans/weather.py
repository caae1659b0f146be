"""Queries over raw fixed-width weather lines (line_id, source_file, line, received_at).

Every query starts from the one-projection parse in :mod:`tallyframe.sources.weather`,
so parsing fuses with the Parquet scan and Catalyst prunes the fields a query never uses.
Temperatures are grouped and ranked as integer tenths and divided only at the end, which
keeps means and extremes independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.weather import has_measurement, has_valid_reading, head, is_good_quality, text_digest
from tallyframe.operators import summaries as S
from tallyframe.operators.ties import extreme_with_members
from tallyframe.session import durable
from tallyframe.sources.weather import is_valid, parse_measured, parse_readings, parse_valid

def readings(lines: DataFrame) -> DataFrame:
    """One typed reading per raw line (parse_weather_readings)."""
    return parse_readings(lines)

def malformed_lines(lines: DataFrame) -> DataFrame:
    """(line_id, source_file, line, reason) for every line that does not fully parse."""
    parsed = parse_readings(lines, with_reason=True)
    return parsed.where(F.col("reason").isNotNull()) \
        .select("line_id", "source_file", F.col("bad_line").alias("line"), "reason")

def valid_readings(lines: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Well-formed, non-missing readings with a good quality code; copies kept."""
    return parse_valid(lines, ("line_id",), keep_missing) \
        .select("line_id", "station_id", "observed_at", "year", "tenths", "temperature", "quality")

def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per exact line text: the earliest arrival (then lowest line_id) and the copy count.

    A single aggregation: the minimum of the struct (received_at, line_id, source_file)
    is the first arrival, and it combines map-side, so a much re-delivered text costs one
    partial row per task.
    """
    first = F.min(F.struct("received_at", "line_id", "source_file")).alias("first")
    agg = lines.groupBy("line").agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select(F.col("first.line_id").alias("line_id"), F.col("first.source_file").alias("source_file"),
                      "line", F.col("first.received_at").alias("received_at"), "copies")

def file_acceptance(lines: DataFrame) -> DataFrame:
    """(source_file, lines, unreadable, first_unreadable, accepted): a file is accepted when a
    year and a temperature can be read from each of its lines, whatever their quality."""
    bad = ~has_measurement("line")
    g = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(bad, 1)).alias("unreadable"),
                                         F.min(F.when(bad, F.col("line_id"))).alias("first_unreadable"))
    return g.withColumn("accepted", F.col("unreadable") == 0)

def _usable(lines: DataFrame) -> DataFrame:
    keep = tuple(c for c in ("received_at",) if c in lines.columns)
    return parse_measured(lines, keep)

def yearly_mean(lines: DataFrame) -> DataFrame:
    """(year, mean_temperature) over every line with a year and a temperature, whatever
    its quality; mean = sum of tenths / (10 * rows)."""
    summary = S.summarise(_usable(lines), ["year"], "tenths")
    return S.finish_mean(summary, ["year"], 10.0, "mean_temperature")

def batch_summaries(lines: DataFrame, batch: str = "batch") -> DataFrame:
    """(batch, year, total, n): one mergeable summary per arrival day of ``received_at``."""
    usable = _usable(lines).withColumn(batch, F.to_date("received_at"))
    return S.summarise(usable, ["year"], "tenths", batch=[batch])

def merged_yearly_mean(summaries: DataFrame) -> DataFrame:
    """(year, mean_temperature) from any set of (…, year, total, n) summaries."""
    return S.finish_mean(S.merge(summaries.select("year", "total", "n"), ["year"]), ["year"], 10.0,
                         "mean_temperature")

def era_of(year_col, boundary: int = 1930):
    """Bucket 0 for years up to and including ``boundary``, 1 after it."""
    return F.when(year_col <= boundary, F.lit(0)).otherwise(F.lit(1))

def yearly_mean_by_era(lines: DataFrame, boundary: int = 1930) -> DataFrame:
    """(bucket, year, mean_temperature) with bucket 0 up to ``boundary`` and 1 after."""
    means = yearly_mean(lines)
    return means.select(era_of(F.col("year"), boundary).alias("bucket"), "year", "mean_temperature")

def distinct_readings(lines: DataFrame) -> DataFrame:
    """(stationId, temperature FLOAT, year): distinct valid readings.  Distinct on integer
    tenths first, then narrowed, so no two float renderings of one value can appear."""
    v = valid_readings(lines).select(F.col("station_id").alias("stationId"), "tenths", "year").distinct()
    return v.select("stationId", (F.col("tenths").cast("double") / 10.0).cast("float").alias("temperature"), "year")

def yearly_max_stations(lines: DataFrame, keep_missing: bool = False) -> DataFrame:
    """(year, temperature FLOAT, stationId): each year's highest valid reading and the station
    of every reading at it, sorted and joined with ', '."""
    v = valid_readings(lines, keep_missing=keep_missing)
    top = extreme_with_members(v, ["year"], "tenths", "station_id", highest=True)
    return top.select("year", (F.col("tenths").cast("double") / 10.0).cast("float").alias("temperature"),
                      F.col("members").alias("stationId"))

def yearly_min_stations(lines: DataFrame) -> DataFrame:
    """(year, temperature, stations, readings) at each year's lowest valid reading."""
    v = valid_readings(lines)
    low = extreme_with_members(v, ["year"], "tenths", "station_id", highest=False)
    return low.select("year", (F.col("tenths").cast("double") / 10.0).alias("temperature"),
                      F.col("members").alias("stations"), F.col("rows").alias("readings"))

def yearly_mean_valid(lines: DataFrame) -> DataFrame:
    """(year, readings, mean_temperature) over valid readings."""
    s = S.summarise(valid_readings(lines), ["year"], "tenths")
    return s.select("year", F.col("n").alias("readings"),
                    (F.col("total").cast("double") / (F.col("n") * 10.0)).alias("mean_temperature"))

def monthly_mean_temperature(lines: DataFrame) -> DataFrame:
    """(year, month, readings, mean, min, max) over valid readings with an observation time."""
    v = valid_readings(lines).where(F.col("observed_at").isNotNull())
    g = v.groupBy("year", F.month("observed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("tenths").cast("long")).alias("total"),
        F.min("tenths").alias("lo"), F.max("tenths").alias("hi"))
    return g.select("year", F.col("month").cast("int").alias("month"), "readings",
                    (F.col("total").cast("double") / (F.col("readings") * 10.0)).alias("mean_temperature"),
                    (F.col("lo").cast("double") / 10.0).alias("min_temperature"),
                    (F.col("hi").cast("double") / 10.0).alias("max_temperature"))

def station_year_stats(lines: DataFrame) -> DataFrame:
    """Per (station_id, year): line, valid, missing and malformed counts and the valid
    temperature range and mean (null when nothing is valid)."""
    r = parse_readings(lines, keep=()).where(F.col("station_id").isNotNull() & F.col("year").isNotNull())
    ok = is_valid()
    vt = F.when(ok, F.col("tenths"))
    g = r.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(ok.cast("long")).alias("valid"),
        F.sum(F.col("missing").cast("long")).alias("missing"),
        F.sum(F.col("malformed").cast("long")).alias("malformed"),
        F.min(vt).alias("lo"), F.sum(vt.cast("long")).alias("total"), F.max(vt).alias("hi"))
    return g.select("station_id", "year", "lines", "valid", "missing", "malformed",
                    (F.col("lo").cast("double") / 10.0).alias("min_temperature"),
                    F.when(F.col("valid") > 0, F.col("total").cast("double") / (F.col("valid") * 10.0))
                     .alias("mean_temperature"),
                    (F.col("hi").cast("double") / 10.0).alias("max_temperature"))

def station_extremes(lines: DataFrame) -> DataFrame:
    """Per station: highest and lowest valid temperature and the earliest time each was seen.

    One aggregation: the max of (tenths, has time, -time) picks the highest reading and,
    among its ties, the earliest known time; the min of (tenths, lacks time, time) mirrors it.
    """
    v = valid_readings(lines)
    us = F.unix_micros("observed_at")
    hi = F.max(F.struct(F.col("tenths"), F.col("observed_at").isNotNull().alias("k"), (-us).alias("t"))).alias("hi")
    lo = F.min(F.struct(F.col("tenths"), F.col("observed_at").isNull().alias("k"), us.alias("t"))).alias("lo")
    g = v.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), hi, lo)
    return g.select("station_id", "readings",
                    (F.col("hi.tenths").cast("double") / 10.0).alias("max_temperature"),
                    F.timestamp_micros(-F.col("hi.t")).alias("max_at"),
                    (F.col("lo.tenths").cast("double") / 10.0).alias("min_temperature"),
                    F.timestamp_micros(F.col("lo.t")).alias("min_at"))

def quality_code_counts(lines: DataFrame) -> DataFrame:
    """(year, quality, lines, good): quality codes as found, per year."""
    r = parse_readings(lines, keep=()).where(F.col("year").isNotNull() & F.col("quality").isNotNull())
    g = r.groupBy("year", "quality").agg(F.count(F.lit(1)).alias("lines"))
    return g.select("year", "quality", "lines", is_good_quality(F.col("quality")).alias("good"))

def _distinct_valid(lines: DataFrame) -> DataFrame:
    """Valid readings with a time, and their ``month``; each distinct line text counts once.

    Whether a line is valid depends on its text alone, so others are dropped first.
    Re-deliveries are collapsed by the SHA-256 digest of the text, carrying only the
    record's head."""
    keyed = lines.where(has_valid_reading("line")).select(text_digest("line").alias("digest"), F.struct("line_id", head("line").alias("line")).alias("f"))
    first = keyed.groupBy("digest").agg(F.min("f").alias("f")).select("f.line_id", "f.line")
    return valid_readings(first).where(F.col("observed_at").isNotNull()).withColumn("month", F.month("observed_at"))


def _monthly_normals(readings: DataFrame) -> DataFrame:
    """Moments per station and month, from exact integer sums of tenths and squared tenths, so
    they do not depend on summation order."""
    tenths = F.col("tenths").cast("long")
    g = readings.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(tenths).alias("s1"), F.sum(tenths * tenths).alias("s2"))
    mean = F.col("s1").cast("double") / (F.col("readings") * 10.0)
    var = F.col("s2").cast("double") / (F.col("readings") * 100.0) - mean * mean
    return g.select("station_id", "month", "readings", mean.alias("mean_temperature"),
                    F.sqrt(F.greatest(var, F.lit(0.0))).alias("deviation"))


def station_monthly_normals(lines: DataFrame) -> DataFrame:
    """(station_id, month, readings, mean_temperature, deviation): what is usual for a station
    in a calendar month, over all years; the baseline of :func:`reading_anomalies`."""
    return _monthly_normals(_distinct_valid(lines))


def reading_anomalies(lines: DataFrame, min_readings: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Valid readings more than ``z_limit`` population deviations from their station's mean
    for the calendar month, over groups of at least ``min_readings`` distinct line texts.

    The table of normals (stations x 12) is joined back on
    (station_id, month); adaptive execution broadcasts it when its measured size is small
    and otherwise keeps a shuffle join, splitting a hot station's partition.
    """
    v = _distinct_valid(lines)
    stats = _monthly_normals(v).where(F.col("readings") >= min_readings) \
        .select("station_id", "month", "mean_temperature", F.col("deviation").alias("sd"))
    j = v.join(stats, ["station_id", "month"]).where(F.col("sd") > 0)
    z = (F.col("temperature") - F.col("mean_temperature")) / F.col("sd")
    return j.where(F.abs(F.col("temperature") - F.col("mean_temperature")) > z_limit * F.col("sd")) \
        .select("line_id", "station_id", "observed_at", "temperature", "mean_temperature", z.alias("z"))


def station_year_gaps(lines: DataFrame) -> DataFrame:
    """(station_id, year): years strictly inside a station's span of valid years with no
    valid reading.  Spans are bounded by the four-digit year field, so the generated year
    list per station is small; the anti join is on (station_id, year)."""
    present = valid_readings(lines).select("station_id", "year").distinct()
    spans = present.groupBy("station_id").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    inner = spans.where(F.col("hi") - F.col("lo") >= 2).select(
        "station_id", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("year"))
    return inner.join(present, ["station_id", "year"], "left_anti")

def approx_yearly_temperature_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """(year, n, median, p90): exact counts and approximate quantiles whose rank error is at
    most n / ``accuracy``; quantiles are values taken from the readings."""
    v = valid_readings(lines)
    q = F.percentile_approx("tenths", [0.5, 0.9], accuracy)
    g = v.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("year", "n", (F.col("q")[0].cast("double") / 10.0).alias("median"),
                    (F.col("q")[1].cast("double") / 10.0).alias("p90"))

def approx_distinct_stations_per_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(year, stations): HyperLogLog++ estimate of distinct reporting stations per year."""
    v = valid_readings(lines)
    return v.groupBy("year").agg(F.approx_count_distinct("station_id", rsd).cast("long").alias("stations"))

def monthly_profiles(lines: DataFrame) -> DataFrame:
    """(station_id, m1 … m12): each station's mean valid temperature per calendar month; a
    month without readings takes the mean of the station's other monthly means.  The pivot
    names its twelve values, so Spark needs no extra pass to find them."""
    v = valid_readings(lines).where(F.col("observed_at").isNotNull()) \
        .withColumn("month_no", F.month("observed_at"))
    m = v.groupBy("station_id").pivot("month_no", list(range(1, 13))).agg(F.avg("temperature"))
    months = [F.col(str(i)) for i in range(1, 13)]
    known = F.filter(F.array(*months), lambda x: x.isNotNull())
    fill = F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x) / F.size(known)
    return m.select("station_id", *[F.coalesce(c, fill).alias(f"m{i}") for i, c in enumerate(months, 1)])

# ---------------------------------------------------------------------------------------
# DuckDB statements stating the same results over the raw ``weather_lines`` view.
# ---------------------------------------------------------------------------------------

PARSED_READINGS_CTE = r"""
WITH rec AS (SELECT *, regexp_replace(line, '\r+$', '') AS rec FROM weather_lines),
parsed AS (
  SELECT line_id, source_file, line, received_at,
    CASE WHEN length(rec) >= 15 THEN substr(rec, 5, 6) || '-' || substr(rec, 11, 5) END AS station_id,
    CASE WHEN regexp_matches(substr(rec, 16, 12), '^[0-9]{12}$')
         THEN try_strptime(substr(rec, 16, 12), '%Y%m%d%H%M') END AS observed_at,
    CASE WHEN regexp_matches(substr(rec, 16, 4), '^[0-9]{4}$') THEN CAST(substr(rec, 16, 4) AS INTEGER) END AS year,
    CASE WHEN length(rec) >= 92 AND (regexp_matches(substr(rec, 88, 5), '^[+-][0-9]{4}$')
                                      OR regexp_matches(substr(rec, 88, 5), '^[0-9]{5}$'))
         THEN CAST(ltrim(substr(rec, 88, 5), '+') AS INTEGER) END AS tenths,
    CASE WHEN length(rec) >= 93 THEN substr(rec, 93, 1) END AS quality,
    substr(rec, 88, 1) IN ('+', '-') AS signed,
    rec
  FROM rec),
readings AS (
  SELECT line_id, source_file, station_id, observed_at, year, tenths,
         tenths::DOUBLE / 10.0 AS temperature, quality,
         (year IS NULL OR tenths IS NULL OR NOT signed) AS malformed,
         coalesce(tenths = 9999, false) AS missing,
         line, received_at, rec
  FROM parsed),
valid AS (
  SELECT * FROM readings
  WHERE NOT malformed AND NOT missing AND coalesce(quality IN ('0', '1', '4', '5', '9'), false))
"""

PARSED_READINGS_SQL = PARSED_READINGS_CTE + """
SELECT line_id, source_file, station_id, observed_at, year, tenths, temperature, quality, malformed, missing
FROM readings"""

MALFORMED_LINES_SQL = PARSED_READINGS_CTE + r"""
SELECT line_id, source_file, line,
  CASE WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]*$') THEN 'empty'
       WHEN length(rec) < 92 THEN 'short'
       WHEN year IS NULL THEN 'bad_year'
       WHEN tenths IS NULL THEN 'bad_temperature'
       WHEN NOT (substr(rec, 88, 1) IN ('+', '-')) THEN 'no_sign'
       WHEN observed_at IS NULL THEN 'bad_time' END AS reason
FROM readings
WHERE year IS NULL OR tenths IS NULL OR NOT (substr(rec, 88, 1) IN ('+', '-')) OR observed_at IS NULL"""

VALID_READINGS_SQL = PARSED_READINGS_CTE + """
SELECT line_id, station_id, observed_at, year, tenths, temperature, quality FROM valid"""

DEDUP_LINES_SQL = """
SELECT arg_min(line_id, (received_at, line_id)) AS line_id,
       arg_min(source_file, (received_at, line_id)) AS source_file,
       line,
       timezone('UTC', min(received_at)) AS received_at,
       count(*)::BIGINT AS copies
FROM weather_lines GROUP BY line"""

FILE_ACCEPTANCE_SQL = PARSED_READINGS_CTE + """
SELECT source_file, count(*)::BIGINT AS lines, count(*) FILTER (year IS NULL OR tenths IS NULL)::BIGINT AS unreadable,
       min(line_id) FILTER (year IS NULL OR tenths IS NULL) AS first_unreadable,
       count(*) FILTER (year IS NULL OR tenths IS NULL) = 0 AS accepted
FROM readings GROUP BY 1"""

YEARLY_MEAN_SQL = PARSED_READINGS_CTE + """
SELECT year, sum(tenths)::DOUBLE / (count(*) * 10.0)::DOUBLE AS mean_temperature
FROM readings WHERE year IS NOT NULL AND tenths IS NOT NULL GROUP BY year"""

YEARLY_MEAN_BY_ERA_SQL = PARSED_READINGS_CTE + """
SELECT CASE WHEN year <= 1930 THEN 0 ELSE 1 END AS bucket, year,
       sum(tenths)::DOUBLE / (count(*) * 10.0)::DOUBLE AS mean_temperature
FROM readings WHERE year IS NOT NULL AND tenths IS NOT NULL GROUP BY year"""

DISTINCT_READINGS_SQL = PARSED_READINGS_CTE + """
SELECT DISTINCT station_id AS "stationId", (tenths::DOUBLE / 10.0)::FLOAT AS temperature, year FROM valid"""

YEARLY_MAX_STATIONS_SQL = PARSED_READINGS_CTE + """
SELECT year, (tenths::DOUBLE / 10.0)::FLOAT AS temperature,
       string_agg(station_id, ', ' ORDER BY station_id) AS "stationId"
FROM (SELECT *, rank() OVER (PARTITION BY year ORDER BY tenths DESC) AS r FROM valid)
WHERE r = 1 GROUP BY year, tenths"""

YEARLY_MAX_STATIONS_KEEP_MISSING_SQL = PARSED_READINGS_CTE + """
SELECT year, (tenths::DOUBLE / 10.0)::FLOAT AS temperature,
       string_agg(station_id, ', ' ORDER BY station_id) AS "stationId"
FROM (SELECT *, rank() OVER (PARTITION BY year ORDER BY tenths DESC) AS r FROM readings
      WHERE NOT malformed AND coalesce(quality IN ('0', '1', '4', '5', '9'), false))
WHERE r = 1 GROUP BY year, tenths"""

YEARLY_MIN_STATIONS_SQL = PARSED_READINGS_CTE + """
SELECT year, tenths::DOUBLE / 10.0 AS temperature,
       string_agg(station_id, ', ' ORDER BY station_id) AS stations, count(*)::BIGINT AS readings
FROM (SELECT *, rank() OVER (PARTITION BY year ORDER BY tenths ASC) AS r FROM valid)
WHERE r = 1 GROUP BY year, tenths"""

YEARLY_MEAN_VALID_SQL = PARSED_READINGS_CTE + """
SELECT year, count(*)::BIGINT AS readings, sum(tenths)::DOUBLE / (count(*) * 10.0)::DOUBLE AS mean_temperature
FROM valid GROUP BY year"""

MONTHLY_MEAN_TEMPERATURE_SQL = PARSED_READINGS_CTE + """
SELECT year, month(observed_at)::INTEGER AS month, count(*)::BIGINT AS readings,
       sum(tenths)::DOUBLE / (count(*) * 10.0)::DOUBLE AS mean_temperature,
       min(tenths)::DOUBLE / 10.0 AS min_temperature, max(tenths)::DOUBLE / 10.0 AS max_temperature
FROM valid WHERE observed_at IS NOT NULL GROUP BY 1, 2"""

STATION_YEAR_STATS_SQL = PARSED_READINGS_CTE + """
, flagged AS (
  SELECT *, (NOT malformed AND NOT missing AND coalesce(quality IN ('0', '1', '4', '5', '9'), false)) AS ok
  FROM readings WHERE station_id IS NOT NULL AND year IS NOT NULL)
SELECT station_id, year, count(*)::BIGINT AS lines,
       sum(ok::INTEGER)::BIGINT AS valid, sum(missing::INTEGER)::BIGINT AS missing,
       sum(malformed::INTEGER)::BIGINT AS malformed,
       min(CASE WHEN ok THEN tenths END)::DOUBLE / 10.0 AS min_temperature,
       CASE WHEN sum(ok::INTEGER) > 0
            THEN sum(CASE WHEN ok THEN tenths END)::DOUBLE / (sum(ok::INTEGER) * 10.0)::DOUBLE END AS mean_temperature,
       max(CASE WHEN ok THEN tenths END)::DOUBLE / 10.0 AS max_temperature
FROM flagged GROUP BY 1, 2"""

STATION_EXTREMES_SQL = PARSED_READINGS_CTE + """
, agg AS (SELECT station_id, count(*)::BIGINT AS readings, max(tenths) AS hi, min(tenths) AS lo
          FROM valid GROUP BY 1)
SELECT a.station_id, a.readings, a.hi::DOUBLE / 10.0 AS max_temperature,
       (SELECT min(observed_at) FROM valid v WHERE v.station_id = a.station_id AND v.tenths = a.hi) AS max_at,
       a.lo::DOUBLE / 10.0 AS min_temperature,
       (SELECT min(observed_at) FROM valid v WHERE v.station_id = a.station_id AND v.tenths = a.lo) AS min_at
FROM agg a"""

QUALITY_CODE_COUNTS_SQL = PARSED_READINGS_CTE + """
SELECT year, quality, count(*)::BIGINT AS lines, quality IN ('0', '1', '4', '5', '9') AS good
FROM readings WHERE year IS NOT NULL AND quality IS NOT NULL GROUP BY 1, 2"""

STATION_MONTHLY_NORMALS_SQL = PARSED_READINGS_CTE + """
, firsts AS (SELECT min(line_id) AS line_id FROM weather_lines GROUP BY line)
SELECT station_id, month(observed_at)::INTEGER AS month, count(*)::BIGINT AS readings,
       sum(tenths)::DOUBLE / (count(*) * 10.0)::DOUBLE AS mean_temperature,
       stddev_pop(tenths / 10.0) AS deviation
FROM valid JOIN firsts USING (line_id) WHERE observed_at IS NOT NULL GROUP BY 1, 2"""

READING_ANOMALIES_SQL = PARSED_READINGS_CTE + """
, firsts AS (SELECT min(line_id) AS line_id FROM weather_lines GROUP BY line),
v AS (SELECT valid.*, month(observed_at) AS month FROM valid JOIN firsts USING (line_id)
      WHERE observed_at IS NOT NULL),
g AS (SELECT station_id, month, count(*) AS n, sum(tenths::BIGINT) AS s1, sum(tenths::BIGINT * tenths::BIGINT) AS s2
      FROM v GROUP BY 1, 2 HAVING count(*) >= 30),
s AS (SELECT station_id, month, s1::DOUBLE / (n * 10.0)::DOUBLE AS mean_temperature,
             sqrt(greatest(s2::DOUBLE / (n * 100.0)::DOUBLE
                           - (s1::DOUBLE / (n * 10.0)::DOUBLE) * (s1::DOUBLE / (n * 10.0)::DOUBLE), 0.0)) AS sd
      FROM g)
SELECT line_id, station_id, observed_at, temperature, mean_temperature,
       (temperature - mean_temperature) / sd AS z
FROM v JOIN s USING (station_id, month)
WHERE sd > 0 AND abs(temperature - mean_temperature) > 3.0 * sd"""

STATION_YEAR_GAPS_SQL = PARSED_READINGS_CTE + """
, present AS (SELECT DISTINCT station_id, year FROM valid),
spans AS (SELECT station_id, min(year) AS lo, max(year) AS hi FROM present GROUP BY 1)
SELECT g.station_id, g.y::INTEGER AS year
FROM (SELECT station_id, unnest(range(lo + 1, hi)) AS y FROM spans WHERE hi - lo >= 2) g
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.station_id = g.station_id AND p.year = g.y)"""

def station_climate_clusters(lines: DataFrame, k: int = 4, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """(station_id, cluster, annual_mean, seasonal_range, months_observed): stations grouped
    by k-means over their twelve monthly mean temperatures.

    The profile table has one row per station, so it is small next to the readings; it is
    checkpointed before the iterative fit so every k-means pass rereads twelve numbers per
    station, not the raw lines.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = monthly_profiles(lines)
    months = [f"m{i}" for i in range(1, 13)]
    observed = valid_readings(lines).where(F.col("observed_at").isNotNull()) \
        .groupBy("station_id").agg(F.count_distinct(F.month("observed_at")).alias("months_observed"))
    feats = durable(VectorAssembler(inputCols=months, outputCol="features").transform(profiles)
                    .join(observed, "station_id"))
    n = feats.count()
    if n == 0:
        return feats.select("station_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("annual_mean"),
                            F.lit(0.0).alias("seasonal_range"), "months_observed")
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(feats)
    out = model.transform(feats)
    return out.select("station_id", F.col("cluster").cast("int").alias("cluster"),
                      (sum(F.col(c) for c in months) / 12.0).alias("annual_mean"),
                      (F.greatest(*[F.col(c) for c in months]) - F.least(*[F.col(c) for c in months]))
                      .alias("seasonal_range"), "months_observed")
