"""Quality, climate and forecasting queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.times import utc_date
from stratus.operators import chunks, climate, forecast, rollups, sensors, unified
from stratus.plans import marine, weather
from stratus.sources.tables import read_table

TREND_START, TREND_END = "2024-01-01", "2024-12-31"
FORECAST_CUTOFF = "2024-07-01T00:00:00Z"
CHUNK_START, CHUNK_END = "2024-01-01", "2025-01-01"


def stuck_sensor_runs(spark: SparkSession, root: str, column: str = "avg_humidity", min_length: int = 12) -> DataFrame:
    """Per station, maximal runs of at least ``min_length`` consecutive equal non-null ``column`` readings."""
    return sensors.stuck_sensor_runs(weather.raw_table(spark, root), column, min_length)


def observation_gaps(spark: SparkSession, root: str, minutes: int = 120) -> DataFrame:
    """Pairs of consecutive raw observations per station more than ``minutes`` apart."""
    return sensors.observation_gaps(weather.raw_table(spark, root), minutes)


def temperature_spikes(spark: SparkSession, root: str, threshold: float = 25.0) -> DataFrame:
    """Single raw readings that differ by more than ``threshold`` from both neighbours, in the same direction."""
    return sensors.temperature_spikes(weather.raw_table(spark, root), threshold)


def wind_rose_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local hour of day: count, frequency and median speed per 10-degree wind sector."""
    return climate.wind_rose_hourly(weather.raw_table(spark, root))


def hourly_wind_direction(spark: SparkSession, root: str) -> DataFrame:
    """Hourly wind speed, gust and mean direction per station, for charts with direction arrows."""
    return climate.hourly_wind(weather.raw_table(spark, root))


def daily_temperature_trend(spark: SparkSession, root: str, start: str = TREND_START, end: str = TREND_END) -> DataFrame:
    """Per station, least-squares slope and intercept of daily mean temperature between two dates."""
    return climate.daily_temperature_trend(rollups.rollup_daily(weather.raw_table(spark, root)), start, end)


def temperature_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per station and month (bounded sketches)."""
    return climate.temperature_percentiles_approx(weather.raw_table(spark, root))


def reporting_ids(spark: SparkSession, root: str) -> DataFrame:
    """(UTC date, source-prefixed station id) for every observation of the three sources."""
    raw = weather.raw_table(spark, root).select(
        utc_date(F.col("utc_time")).alias("date"), F.concat(F.lit("PWS:"), F.col("station_id")).alias("id"))
    met = marine.metar_rows(spark, root).select(
        utc_date(F.col("time_utc")).alias("date"), F.concat(F.lit("METAR:"), F.col("station_id")).alias("id"))
    buoys = marine.buoy_records(spark, root).select(
        utc_date(F.col("time_utc")).alias("date"), F.concat(F.lit("BUOY:"), F.col("station_id")).alias("id"))
    return raw.unionByName(met).unionByName(buoys)


def approx_distinct_reporting_stations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting stations per UTC date over all three sources; small counts are exact."""
    return climate.distinct_per_day(reporting_ids(spark, root))


def forecast_buoy_air_temp(spark: SparkSession, root: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """Hour-ahead buoy air-temperature forecast, fitted on records before ``cutoff`` and scored after it."""
    return forecast.forecast_air_temp(marine.buoy_records(spark, root), cutoff)


def unified_station_observations(spark: SparkSession, root: str) -> DataFrame:
    """Station, airport and buoy observations in one long SI table under canonical registry keys."""
    return unified.unified_observations(weather.raw_table(spark, root), marine.metar_rows(spark, root),
                                        marine.buoy_records(spark, root), read_table(spark, root, "station_registry"))


def plan_missing_chunks(spark: SparkSession, root: str, start: str = CHUNK_START, end: str = CHUNK_END) -> DataFrame:
    """Each registered station's 31-day fetch chunks between two dates that have not landed yet."""
    reg = read_table(spark, root, "station_registry", ["kind", "ids", "meta"])
    stations = (reg.filter(F.col("kind") == "pws")
                   .select(F.col("ids").getItem("twc").alias("station_id"), F.col("meta").getItem("alias").alias("alias"))
                   .filter((F.col("station_id") != "") & (F.col("alias") != "")).distinct())
    return chunks.missing_chunks(stations, read_table(spark, root, "pws_files", ["file_path"]), start, end)
