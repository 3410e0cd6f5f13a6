"""Buoy and airport summaries, coverage and the buoy table loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.moisture import relative_humidity
from stratus.functions.times import instant_literal, seconds_past_hour
from stratus.functions.units import c_to_f, hpa_to_inhg, mps_to_mph
from stratus.operators.serving import filter_stations, station_frame
from stratus.schemas import BUOY_AIR, BUOY_WATER

BUOY_SI_COLUMNS = ["source", "station_id", "time_utc", "temp_c", "dewpoint_c", "wind_mps", "gust_mps",
                   "pressure_hpa", "sea_temp_c"]


def _since(as_of: str, hours: int):
    return instant_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))


def buoy_si(records: DataFrame) -> DataFrame:
    """Buoy records under SI names, tagged ``BUOY``."""
    return records.select(
        F.lit("BUOY").alias("source"), "station_id", "time_utc",
        F.col("ATMP").alias("temp_c"), F.col("DEWP").alias("dewpoint_c"), F.col("WSPD").alias("wind_mps"),
        F.col("GST").alias("gust_mps"), F.col("PRES").alias("pressure_hpa"), F.col("WTMP").alias("sea_temp_c"))


def normalize_buoy(records: DataFrame, as_of: str, hours: int = 6, stations=None) -> DataFrame:
    """Buoy records in SI names with ``time_utc >= as_of - hours`` (no upper bound).

    ``stations`` (a list, or a DataFrame with ``station_id``) limits the rows
    to those stations; a DataFrame is applied as a semi join.
    """
    rows = records.filter(F.col("time_utc") >= _since(as_of, hours))
    if stations is not None:
        rows = filter_stations(rows, stations)
    return buoy_si(rows)


def _upper_ids(spark: SparkSession, stations) -> DataFrame:
    return station_frame(spark, stations).select(F.upper("station_id").alias("station_id")).distinct()


def with_humidity(df: DataFrame) -> DataFrame:
    return df.withColumn("humidity", relative_humidity(F.col("temp_c"), F.col("dewpoint_c")))


SUMMARY_COLUMNS = ["source", "station_id", "period_hours", "count", "time_start_utc", "time_end_utc",
                   "temp_avg", "temp_low", "temp_high", "humidity_avg", "dew_point_avg", "wind_speed_avg",
                   "wind_speed_low", "wind_speed_high", "wind_gust_max", "pressure_avg", "sea_temp_avg", "units"]


def station_window_summary(spark: SparkSession, obs: DataFrame, listed: DataFrame, hours: int,
                           units: str = "us") -> DataFrame:
    """Per listed (source, station_id): count, time span and unrounded figures.

    ``obs`` holds SI rows already limited to the window.  With ``units='us'``
    each row is converted before aggregating.  A listed station without rows
    gets ``count = 0`` and nulls.
    """
    if units not in ("us", "si"):
        raise ValueError("units must be 'us' or 'si'")
    rows = with_humidity(obs)
    if units == "us":
        rows = rows.select("source", "station_id", "time_utc", "humidity",
                           c_to_f(F.col("temp_c")).alias("t"), c_to_f(F.col("dewpoint_c")).alias("td"),
                           mps_to_mph(F.col("wind_mps")).alias("w"), mps_to_mph(F.col("gust_mps")).alias("g"),
                           hpa_to_inhg(F.col("pressure_hpa")).alias("p"), c_to_f(F.col("sea_temp_c")).alias("s"))
    else:
        rows = rows.select("source", "station_id", "time_utc", "humidity", F.col("temp_c").alias("t"),
                           F.col("dewpoint_c").alias("td"), F.col("wind_mps").alias("w"),
                           F.col("gust_mps").alias("g"), F.col("pressure_hpa").alias("p"),
                           F.col("sea_temp_c").alias("s"))
    agg = rows.groupBy("source", "station_id").agg(
        F.count(F.lit(1)).alias("count"), F.min("time_utc").alias("time_start_utc"),
        F.max("time_utc").alias("time_end_utc"),
        F.avg("t").alias("temp_avg"), F.min("t").alias("temp_low"), F.max("t").alias("temp_high"),
        F.avg("humidity").alias("humidity_avg"), F.avg("td").alias("dew_point_avg"),
        F.avg("w").alias("wind_speed_avg"), F.min("w").alias("wind_speed_low"), F.max("w").alias("wind_speed_high"),
        F.max("g").alias("wind_gust_max"), F.avg("p").alias("pressure_avg"), F.avg("s").alias("sea_temp_avg"))
    out = listed.join(agg, ["source", "station_id"], "left")
    return out.select(
        "source", "station_id", F.lit(hours).cast("int").alias("period_hours"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *[F.col(c).cast("double").alias(c) if c not in ("time_start_utc", "time_end_utc") else F.col(c)
          for c in SUMMARY_COLUMNS[4:-1]],
        F.lit(units).alias("units"))


def marine_airport_summary(spark: SparkSession, buoy_records: DataFrame, metar: DataFrame, buoys,
                           airports, hours: int, as_of: str, units: str = "us") -> DataFrame:
    """Station-window summaries for buoys and airports together, tagged by source.

    ``buoys`` and ``airports`` are lists or DataFrames with ``station_id``
    (airport codes are matched upper-cased); they are joined, never
    gathered to the driver, so the station lists may be of any size.
    """
    buoy_ids = station_frame(spark, buoys)
    airport_ids = _upper_ids(spark, airports)
    buoy_rows = normalize_buoy(buoy_records, as_of, hours, buoy_ids)
    metar_rows = (filter_stations(metar.filter(F.col("time_utc") >= _since(as_of, hours)), airport_ids)
                  .withColumn("sea_temp_c", F.lit(None).cast("double")))
    obs = buoy_rows.unionByName(metar_rows.select(*BUOY_SI_COLUMNS))
    listed = (buoy_ids.select(F.lit("BUOY").alias("source"), "station_id")
              .unionByName(airport_ids.select(F.lit("METAR").alias("source"), "station_id")))
    return station_window_summary(spark, obs, listed, hours, units)


def populated_row_counts(df: DataFrame, stations: DataFrame, cols: list[str], threshold_tenths: int = 3) -> DataFrame:
    """Per station, rows with at least ``ceil(threshold * k)`` non-null values of ``cols``.

    ``k`` is the number of those columns the station ever reports.  Rows are
    reduced to (station, non-null bitmask) counts first, so the per-station
    step works on at most 2^len(cols) rows per station.
    """
    mask = sum((F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)),
               F.lit(0))
    counts = df.groupBy("station_id", mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    per_station = counts.groupBy("station_id").agg(F.bit_or("mask").alias("seen"))
    k = F.bit_count(F.col("seen"))
    needed = F.floor((k * threshold_tenths + 9) / 10)
    joined = counts.join(per_station, "station_id")
    good = joined.filter((k > 0) & (F.bit_count(F.col("mask")) >= needed))
    per = good.groupBy("station_id").agg(F.sum("n").alias("populated"))
    return stations.join(per, "station_id", "left").select(
        "station_id", F.coalesce(F.col("populated"), F.lit(0)).cast("long").alias("populated"))


def near_minute(df: DataFrame, minute: int, tolerance_minutes: int) -> DataFrame:
    """Rows within ``tolerance`` minutes (inclusive) of ``minute`` past the same UTC hour."""
    s = seconds_past_hour(F.col("time_utc"))
    return df.filter(s.between(minute * 60 - tolerance_minutes * 60, minute * 60 + tolerance_minutes * 60))


def coverage_report(spark: SparkSession, records: DataFrame, stations) -> DataFrame:
    """Air columns over all records beside ocean columns near minute 10 (within 3 minutes)."""
    listed = station_frame(spark, stations)
    rows = records.join(listed, "station_id", "left_semi")
    air = populated_row_counts(rows, listed, BUOY_AIR).withColumnRenamed("populated", "air_populated")
    ocean = populated_row_counts(near_minute(rows, 10, 3), listed, BUOY_WATER) \
        .withColumnRenamed("populated", "ocean_10_populated")
    return air.join(ocean, "station_id").select("station_id", "air_populated", "ocean_10_populated")


AIR_TABLE_COLUMNS = ["station_id", "time_utc"] + BUOY_AIR
WATER_TABLE_COLUMNS = ["station_id", "time_utc"] + BUOY_WATER


def air_batch(records: DataFrame) -> DataFrame:
    return records.select(*AIR_TABLE_COLUMNS)


def water_batch(records: DataFrame) -> DataFrame:
    """Records taken exactly at minute 10 of their hour."""
    return records.filter(seconds_past_hour(F.col("time_utc")) == 600).select(*WATER_TABLE_COLUMNS)
