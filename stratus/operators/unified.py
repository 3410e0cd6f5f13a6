"""One long SI table of station, airport and buoy observations under canonical keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.moisture import relative_humidity
from stratus.functions.units import HPA_PER_INHG, MPH_PER_MPS, f_to_c
from stratus.operators.registry import resolve_rows

UNIFIED_COLUMNS = ["source", "station_id", "canonical_key", "time_utc", "temp_c", "dewpoint_c", "humidity",
                   "wind_mps", "gust_mps", "pressure_hpa"]
PROVIDER_OF_SOURCE = {"PWS": "twc", "METAR": "awc", "BUOY": "ndbc"}


def pws_si(raw: DataFrame) -> DataFrame:
    """Personal-station rows in SI; a UTC instant repeated keeps the earliest local time."""
    rows = raw.filter(F.col("station_id").isNotNull() & F.col("utc_time").isNotNull())
    w = Window.partitionBy("station_id", "utc_time").orderBy(F.col("local_time").asc())
    first = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return first.select(
        F.lit("PWS").alias("source"), "station_id", F.col("utc_time").alias("time_utc"),
        f_to_c(F.col("avg_temp")).alias("temp_c"), f_to_c(F.col("avg_dewpt")).alias("dewpoint_c"),
        F.col("avg_humidity").alias("humidity"),
        (F.col("avg_wnd_spd") / MPH_PER_MPS).alias("wind_mps"), (F.col("avg_wnd_gust") / MPH_PER_MPS).alias("gust_mps"),
        (F.col("pressure_max") * HPA_PER_INHG).alias("pressure_hpa"))


def unified_observations(raw: DataFrame, metar: DataFrame, buoy_records: DataFrame, registry: DataFrame) -> DataFrame:
    """Union of the three sources with the canonical key from the registry (null when unknown).

    Rows are resolved directly against the registry, so each source is
    read and parsed once.
    """
    m = metar.select("source", "station_id", "time_utc", "temp_c", "dewpoint_c",
                     relative_humidity(F.col("temp_c"), F.col("dewpoint_c")).alias("humidity"),
                     "wind_mps", "gust_mps", "pressure_hpa")
    b = buoy_records.select(F.lit("BUOY").alias("source"), "station_id", "time_utc",
                            F.col("ATMP").alias("temp_c"), F.col("DEWP").alias("dewpoint_c"),
                            relative_humidity(F.col("ATMP"), F.col("DEWP")).alias("humidity"),
                            F.col("WSPD").alias("wind_mps"), F.col("GST").alias("gust_mps"),
                            F.col("PRES").alias("pressure_hpa"))
    rows = pws_si(raw).unionByName(m).unionByName(b)
    provider = F.when(F.col("source") == "PWS", F.lit("twc")).when(F.col("source") == "METAR", F.lit("awc")) \
                .otherwise(F.lit("ndbc"))
    rows = rows.withColumn("provider", provider)
    return resolve_rows(rows, registry, code="station_id").select(*UNIFIED_COLUMNS)


def hourly_observations(rows: DataFrame) -> DataFrame:
    """Hourly figures per source and station from :func:`unified_observations`; nulls are skipped."""
    seconds = F.unix_seconds("time_utc")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    return rows.groupBy("source", "station_id", hour.alias("hour_utc"), "canonical_key").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("temp_c").alias("temp_avg_c"), F.min("temp_c").alias("temp_min_c"),
        F.max("temp_c").alias("temp_max_c"), F.avg("dewpoint_c").alias("dewpoint_avg_c"), F.avg("humidity").alias("humidity_avg"),
        F.avg("wind_mps").alias("wind_avg_mps"), F.max("gust_mps").alias("gust_max_mps"), F.avg("pressure_hpa").alias("pressure_avg_hpa"))
