"""Yearly temperature statistics from fixed-width station records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.trends import slope
from kiln.session import read_table, run_dir
from kiln.sources.catalog import replace_table

# Quality codes of trustworthy readings, and the marker of a missing reading.
GOOD_QUALITY = ("0", "1", "4", "5", "9")
MISSING = "+9999"


def extract_readings(lines: DataFrame) -> DataFrame:
    """``year, temperature, quality, valid`` of every line.

    Zero-based positions: year [15,19), signed temperature in tenths [87,92),
    quality code at 92. A reading is valid when the line has at least 93
    characters, the temperature is a sign and four digits other than ``+9999``
    and the quality code is trusted.
    """
    return lines.select(F.substring("line", 16, 4).alias("year"), *[_reading(name) for name in ("temperature", "quality", "valid")])


def _reading(name: str) -> Column:
    """One of the fields ``temperature``, ``quality`` and ``valid`` of a line."""
    temp_text = F.substring("line", 88, 5)
    quality = F.substring("line", 93, 1)
    fields = {
        "temperature": temp_text.try_cast("int"),
        "quality": quality,
        "valid": (F.length("line") >= 93) & temp_text.rlike("^[+-][0-9]{4}$") & (temp_text != MISSING) & quality.isin(*GOOD_QUALITY),
    }
    return fields[name].alias(name)


def valid_readings(lines: DataFrame) -> DataFrame:
    return extract_readings(lines).where("valid").select("year", "temperature")


def truncated_mean(col: str) -> F.Column:
    """Mean truncated toward zero: integral division of the sum by the count."""
    return F.expr(f"sum({col}) div count({col})").cast("int")


def yearly_max(readings: DataFrame) -> DataFrame:
    return readings.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def yearly_min(readings: DataFrame) -> DataFrame:
    return readings.groupBy("year").agg(F.min("temperature").alias("min_temperature"))


def yearly_mean(readings: DataFrame) -> DataFrame:
    return readings.groupBy("year").agg(truncated_mean("temperature").alias("mean_temperature"))


def yearly_summary(readings: DataFrame) -> DataFrame:
    """Max, min, truncated mean and count per year in one aggregation."""
    return readings.groupBy("year").agg(
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        truncated_mean("temperature").alias("mean_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )


def station_trend(lines: DataFrame) -> DataFrame:
    """Warming or cooling of each station in degrees Celsius per decade: ``station, months, trend_per_decade``.

    Every month with readings has one mean temperature. Taking off the
    station's average for that calendar month leaves out the seasons, and a
    straight line through the rest gives the trend. It is null for a station
    whose means are all from one year.
    """
    readings = lines.select(
        F.substring("line", 5, 11).alias("station"), F.substring("line", 16, 4).alias("year"), F.substring("line", 20, 2).alias("month"), "line")
    dated = readings.where(F.col("year").rlike("^[0-9]{4}$") & F.col("month").rlike("^(0[1-9]|1[0-2])$"))
    valid = dated.select("station", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), _reading("temperature"), _reading("valid")).where("valid")
    means = valid.groupBy("station", "year", "month").agg((F.avg("temperature") / 10).alias("mean"))
    # One row for each year in a window.
    usual = F.avg("mean").over(Window.partitionBy("station", "month"))
    unusual = means.withColumn("anomaly", F.col("mean") - usual).withColumn("time", F.col("year") + (F.col("month") - 0.5) / 12)
    trend = F.when(F.max("year") > F.min("year"), 10 * slope(F.col("anomaly"), F.col("time")))
    return unusual.groupBy("station").agg(F.count(F.lit(1)).alias("months"), trend.alias("trend_per_decade"))


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return valid_readings(read_table(spark, tables, "weather_lines"))


def yearly_max_job(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_max(_readings(spark, tables))


def yearly_min_job(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_min(_readings(spark, tables))


def yearly_mean_job(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_mean(_readings(spark, tables))


def yearly_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_summary(_readings(spark, tables))


def station_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    return station_trend(read_table(spark, tables, "weather_lines"))


def save_yearly_max_job(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the catalog table ``yearly_max_temperature`` with the yearly
    maxima and read it back by name."""
    return replace_table(spark, yearly_max_job(spark, tables), "yearly_max_temperature", run_dir(spark, "yearly-max"))


VALID_READINGS_SQL = """
SELECT substr(line, 16, 4) AS year, CAST(substr(line, 88, 5) AS INTEGER) AS temperature
FROM weather_lines
WHERE length(line) >= 93 AND regexp_matches(substr(line, 88, 5), '^[+-][0-9]{4}$')
  AND substr(line, 88, 5) <> '+9999' AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
"""
STATION_TREND_SQL = """
WITH m AS (
  SELECT substr(line, 5, 11) AS station, CAST(substr(line, 16, 4) AS INTEGER) AS year, CAST(substr(line, 20, 2) AS INTEGER) AS month,
         avg(CAST(substr(line, 88, 5) AS INTEGER)) / 10 AS mean
  FROM weather_lines
  WHERE length(line) >= 93 AND regexp_matches(substr(line, 88, 5), '^[+-][0-9]{4}$') AND substr(line, 88, 5) <> '+9999'
    AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9') AND regexp_matches(substr(line, 16, 4), '^[0-9]{4}$')
    AND regexp_matches(substr(line, 20, 2), '^(0[1-9]|1[0-2])$')
  GROUP BY ALL
), a AS (SELECT *, mean - avg(mean) OVER (PARTITION BY station, month) AS anomaly, year + (month - 0.5) / 12 AS t FROM m)
SELECT station, count(*) AS months,
  CASE WHEN max(year) > min(year) THEN 10 * regr_slope(anomaly, t::DOUBLE) END AS trend_per_decade
FROM a GROUP BY station
"""
YEARLY_MAX_SQL = f"SELECT year, max(temperature) AS max_temperature FROM ({VALID_READINGS_SQL}) GROUP BY year"
YEARLY_MIN_SQL = f"SELECT year, min(temperature) AS min_temperature FROM ({VALID_READINGS_SQL}) GROUP BY year"
YEARLY_MEAN_SQL = (
    "SELECT year, CAST(trunc(sum(temperature)::DOUBLE / count(*)) AS INTEGER) AS mean_temperature "
    f"FROM ({VALID_READINGS_SQL}) GROUP BY year"
)
YEARLY_SUMMARY_SQL = (
    "SELECT year, max(temperature) AS max_temperature, min(temperature) AS min_temperature, "
    "CAST(trunc(sum(temperature)::DOUBLE / count(*)) AS INTEGER) AS mean_temperature, count(*) AS readings "
    f"FROM ({VALID_READINGS_SQL}) GROUP BY year"
)
