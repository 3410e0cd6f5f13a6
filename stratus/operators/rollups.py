"""Hourly and daily rollups of the raw observation table.

Measures are data: ``(output, function, raw input)``.  Extremes come from
the *average* columns of the raw rows, as the stored tables always have.
Precipitation is a plain sum of ``total_precip`` (0 when all are null); a
feed that reports running daily totals is therefore over-counted, which is
how the stored tables define it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.times import floor_hour_ntz, midnight_ntz
from stratus.schemas import DAILY_COLUMNS, HOURLY_COLUMNS

HOURLY_MEASURES = [
    ("temp_avg", "avg", "avg_temp"), ("temp_min", "min", "avg_temp"), ("temp_max", "max", "avg_temp"),
    ("humidity_avg", "avg", "avg_humidity"), ("humidity_min", "min", "avg_humidity"),
    ("humidity_max", "max", "avg_humidity"),
    ("wind_speed_avg", "avg", "avg_wnd_spd"), ("wind_speed_min", "min", "avg_wnd_spd"),
    ("wind_speed_max", "max", "avg_wnd_spd"),
    ("wind_gust_max", "max", "avg_wnd_gust"),
    ("dew_point_avg", "avg", "avg_dewpt"), ("windchill_avg", "avg", "avg_wnd_chill"),
    ("heatindex_avg", "avg", "avg_heat_indx"),
    ("pressure_max", "max", "pressure_max"), ("pressure_min", "min", "pressure_min"),
    ("pressure_avg", "avg", "pressure_trend"), ("pressure_trend", "avg", "pressure_trend"),
    ("precip_total", "sum0", "total_precip"),
    ("solar_rad_max", "max", "solar_rad_max"), ("uv_max", "max", "uv_max"),
]

DAILY_MEASURES = [
    ("temp_avg", "avg", "avg_temp"), ("temp_low", "min", "avg_temp"), ("temp_high", "max", "avg_temp"),
    ("humidity_avg", "avg", "avg_humidity"), ("humidity_min", "min", "avg_humidity"),
    ("humidity_max", "max", "avg_humidity"),
    ("wind_speed_avg", "avg", "avg_wnd_spd"), ("wind_speed_low", "min", "avg_wnd_spd"),
    ("wind_speed_high", "max", "avg_wnd_spd"),
    ("wind_gust_max", "max", "avg_wnd_gust"),
    ("dew_point_avg", "avg", "avg_dewpt"), ("windchill_avg", "avg", "avg_wnd_chill"),
    ("heatindex_avg", "avg", "avg_heat_indx"),
    ("pressure_max", "max", "pressure_max"), ("pressure_min", "min", "pressure_min"),
    ("pressure_trend", "avg", "pressure_trend"),
    ("precip_total", "sum0", "total_precip"),
    ("solar_rad_max", "max", "solar_rad_max"), ("uv_max", "max", "uv_max"),
]

_FUNCS = {
    "avg": F.avg, "min": F.min, "max": F.max, "sum": F.sum,
    "sum0": lambda c: F.coalesce(F.sum(c), F.lit(0.0)),
}


def measure_columns(measures: list[tuple[str, str, str]]) -> list[Column]:
    """Aggregate expressions for a measure list (nulls skipped)."""
    return [_FUNCS[fn](F.col(src)).cast("double").alias(out) for out, fn, src in measures]


def rollup_hourly(raw: DataFrame) -> DataFrame:
    """One row per station and wall-clock hour of ``local_time``."""
    keyed = (raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull())
                .withColumn("hour", floor_hour_ntz(F.col("local_time"))))
    out = keyed.groupBy("station_id", "hour").agg(*measure_columns(HOURLY_MEASURES))
    return (out.withColumn("local_time", F.col("hour"))
               .withColumn("day", F.to_date("hour"))
               .select(*HOURLY_COLUMNS))


def rollup_daily(raw: DataFrame) -> DataFrame:
    """One row per station and local calendar date, computed from raw rows."""
    keyed = (raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull())
                .withColumn("date", F.to_date("local_time")))
    out = keyed.groupBy("station_id", "date").agg(*measure_columns(DAILY_MEASURES))
    return (out.withColumn("local_time", midnight_ntz(F.col("date")))
               .withColumn("day", F.col("date"))
               .select(*DAILY_COLUMNS))


# Older rollup of normalised flat observations (temp, humidity, wind_speed,
# precipRate): mean, min and max of the first three, sum of the rate (0 when
# every rate is missing).
BASIC_MEASURES = [
    (f"{c}_{fn}", fn, c) for c in ("temp", "humidity", "wind_speed") for fn in ("mean", "min", "max")
] + [("precipRate_sum", "sum0", "precipRate")]


def rollup_basic(obs: DataFrame, grain: str = "hourly") -> DataFrame:
    """Hourly (``grain='hourly'``) or daily rollup of P4-style observations.

    Columns are ``station_id``, the bucket (``hour`` or ``date``) and
    ``<column>_<function>``.
    """
    if grain == "hourly":
        bucket, name = floor_hour_ntz(F.col("local_time")), "hour"
    elif grain == "daily":
        bucket, name = F.to_date("local_time"), "date"
    else:
        raise ValueError(f"unknown grain {grain!r}; use 'hourly' or 'daily'")
    funcs = {"mean": F.avg, "min": F.min, "max": F.max, "sum0": _FUNCS["sum0"]}
    keyed = obs.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull())
    return keyed.groupBy("station_id", bucket.alias(name)).agg(
        *[funcs[fn](F.col(src)).cast("double").alias(out) for out, fn, src in BASIC_MEASURES])


# How a daily measure follows from hourly ones; measures not listed keep their name and function.
FROM_HOURLY = {"temp_low": "temp_min", "temp_high": "temp_max",
               "wind_speed_low": "wind_speed_min", "wind_speed_high": "wind_speed_max"}
TOLERANCE = 1e-6


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Daily rollup of hourly rows.  Every hour weighs the same in a mean, however many readings it had."""
    measures = [(out, fn, FROM_HOURLY.get(out, out)) for out, fn, _ in DAILY_MEASURES]
    return (hourly.groupBy("station_id", F.col("day").alias("date")).agg(*measure_columns(measures))
                  .withColumn("local_time", midnight_ntz(F.col("date"))).withColumn("day", F.col("date"))
                  .select(*DAILY_COLUMNS))


def compare_daily(daily: DataFrame, other: DataFrame) -> DataFrame:
    """``daily`` with ``differs``: sorted names of measures that aren't equal in ``other``, null against a value included."""
    names = sorted(name for name, _, _ in DAILY_MEASURES)
    differs = F.array(*[
        F.when(F.col(n).isNull() != F.col(f"other.{n}").isNull(), F.lit(n))
         .when(~F.col(n).eqNullSafe(F.col(f"other.{n}")) & (F.abs(F.col(n) - F.col(f"other.{n}")) > TOLERANCE), F.lit(n))
        for n in names])
    packed = other.select("station_id", "date", F.struct(*names).alias("other"))
    return (daily.join(packed, ["station_id", "date"], "left")
                 .select(*DAILY_COLUMNS, F.array_compact(differs).alias("differs")))
