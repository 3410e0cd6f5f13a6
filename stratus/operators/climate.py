"""Climate summaries: wind roses, trends, percentiles and reporting counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import floor_hour_ntz

CALM_MPH = 1.0
SECTOR_DEGREES = 10


def wind_rose_hourly(raw: DataFrame) -> DataFrame:
    """Per station and local hour of day: count, frequency and median speed per 10-degree sector.

    Calm readings (below 1 mph, or without a direction) go to sector -1.
    """
    rows = raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull()
                      & F.col("avg_wnd_spd").isNotNull())
    calm = (F.col("avg_wnd_spd") < CALM_MPH) | F.col("avg_wnd_dir").isNull()
    sector = F.when(calm, F.lit(-1)).otherwise(
        F.floor(F.pmod(F.col("avg_wnd_dir"), F.lit(360.0)) / SECTOR_DEGREES).cast("int"))
    binned = rows.select("station_id", F.hour("local_time").alias("hour_of_day"), sector.alias("sector"),
                         "avg_wnd_spd")
    agg = binned.groupBy("station_id", "hour_of_day", "sector").agg(
        F.count(F.lit(1)).alias("n"), F.median("avg_wnd_spd").alias("median_speed"))
    total = F.sum("n").over(Window.partitionBy("station_id", "hour_of_day"))
    return agg.select("station_id", F.col("hour_of_day").cast("int"), F.col("sector").cast("int"),
                      F.col("n").cast("long"), (F.col("n") / total).alias("frequency"),
                      F.col("median_speed").cast("double"))


CALM_SUM = 0.001


def hourly_wind(raw: DataFrame) -> DataFrame:
    """Per station and local hour: mean speed, highest gust, and the direction the wind came from.

    The direction is that of the vector sum of the hour's readings, in degrees
    from north, so 350 and 10 give 0.  It is null when winds cancel out or no
    reading has both speed and direction.
    """
    rows = raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull())
    angle = F.radians(F.pmod("avg_wnd_dir", F.lit(360.0)))
    sums = rows.groupBy("station_id", floor_hour_ntz(F.col("local_time")).alias("hour")).agg(
        F.avg("avg_wnd_spd").alias("wind_speed_avg"), F.max("avg_wnd_gust").alias("wind_gust_max"),
        F.sum(F.col("avg_wnd_spd") * F.sin(angle)).alias("east"), F.sum(F.col("avg_wnd_spd") * F.cos(angle)).alias("north"))
    degrees = F.round(F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360.0)), 1)
    return sums.select("station_id", "hour", "wind_speed_avg", "wind_gust_max", F.when(
        F.hypot("east", "north") >= CALM_SUM, F.when(degrees >= 360, 0.0).otherwise(degrees)).alias("wind_dir_deg"))


def daily_temperature_trend(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Least-squares slope and intercept of daily mean temperature against days since ``start``."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    rows = daily.filter((F.col("date") >= F.lit(s)) & (F.col("date") <= F.lit(e)) & F.col("temp_avg").isNotNull())
    x = F.datediff(F.col("date"), F.lit(s)).cast("double")
    agg = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope(F.col("temp_avg"), x).alias("slope"),
        F.regr_intercept(F.col("temp_avg"), x).alias("icpt"))
    ok = F.col("n_days") >= 2
    return agg.select("station_id", F.col("n_days").cast("long"),
                      F.when(ok, F.col("slope")).alias("slope_per_day"),
                      F.when(ok & F.col("slope").isNotNull(), F.col("icpt")).alias("intercept"))


def temperature_percentiles_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of temperature per station and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), so a busy station is no harder than any other.
    """
    rows = raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull()
                      & F.col("avg_temp").isNotNull())
    month = F.trunc(F.to_date("local_time"), "month")
    agg = rows.groupBy("station_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_temp", [0.05, 0.5, 0.95], accuracy).alias("p"))
    return agg.select("station_id", "month", F.col("n").cast("long"), F.col("p")[0].alias("p05"),
                      F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"))


def distinct_per_day(ids: DataFrame) -> DataFrame:
    """Distinct ``id`` per ``date``.

    There are at most as many pairs as stations times days, so they are
    counted exactly, after duplicates are dropped in each task.
    """
    rows = ids.filter(F.col("date").isNotNull() & F.col("id").isNotNull())
    return rows.select("date", "id").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("stations"))


def monthly_summary(raw: DataFrame) -> DataFrame:
    """Per station and month: temperatures, the first dates of their extremes, peak gust and rain.

    ``total_precip`` is a running total of the day, so a day's rain is its
    highest value.  Figures without a value are null; ``rain_days`` is 0 then.
    """
    days = raw.groupBy("station_id", F.to_date("local_time").alias("date")).agg(
        F.avg("avg_temp").alias("mean"), F.max("avg_temp").alias("high"), F.min("avg_temp").alias("low"),
        F.max("avg_wnd_gust").alias("gust"), F.max("total_precip").alias("rain"))
    month = F.trunc("date", "month").alias("month")
    hottest = F.when(F.col("high").isNotNull(), F.struct(-F.col("high"), "date"))
    coldest = F.when(F.col("low").isNotNull(), F.struct("low", "date"))
    return days.groupBy("station_id", month).agg(
        F.count(F.lit(1)).alias("days"), F.avg("mean").alias("temp_mean"), F.avg("high").alias("temp_mean_high"),
        F.avg("low").alias("temp_mean_low"), F.max("high").alias("temp_max"), F.min_by("date", hottest).alias("temp_max_date"),
        F.min("low").alias("temp_min"), F.min_by("date", coldest).alias("temp_min_date"),
        F.max("gust").alias("wind_gust_max"), F.sum("rain").alias("rainfall"), F.count_if(F.col("rain") > 0).alias("rain_days"))
