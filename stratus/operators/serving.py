"""Serving queries over the hourly, daily and raw tables.

Stations may be given as a list (pushed to the scan as an ``IN`` filter) or
as a DataFrame with a ``station_id`` column (a semi join).  ``as_of`` is a
zone-free wall-clock value such as ``"2024-07-01 00:00:00"``; trailing
periods have no upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.times import midnight_ntz

TRAILING_DAYS = {"1d": 1, "7d": 7, "30d": 30}
# The series reads hourly rows for short periods and daily rows for long ones.
SERIES_PERIODS = {"1d": ("hourly", 1), "7d": ("hourly", 7), "30d": ("daily", 30), "ytd": ("daily", 365)}

# The dashboard table's columns, in their order.
DISPLAY_COLUMNS = ["station_id", "local_time", "temp_avg", "humidity_avg", "dew_point_avg", "wind_speed_avg",
                   "wind_gust_max", "windchill_avg", "heatindex_avg", "precip_total", "pressure_avg"]


def parse_wall_clock(as_of: str) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of.replace("T", " "))


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def station_frame(spark: SparkSession, stations) -> DataFrame:
    """Distinct listed stations as a one-column DataFrame."""
    if isinstance(stations, DataFrame):
        return stations.select(F.col("station_id").cast("string")).distinct()
    unique = list(dict.fromkeys(stations))
    return spark.createDataFrame([(s,) for s in unique], T.StructType([T.StructField("station_id", T.StringType())]))


def filter_stations(df: DataFrame, stations, column: str = "station_id") -> DataFrame:
    """Rows of the listed stations (exact, case-sensitive match)."""
    if isinstance(stations, DataFrame):
        ids = stations.select(F.col("station_id").alias(column)).distinct()
        return df.join(ids, on=column, how="left_semi")
    return df.filter(F.col(column).isin(list(dict.fromkeys(stations))))


def filter_period(df: DataFrame, column: str, period: str, as_of: str, calendar_ytd: bool = True) -> DataFrame:
    """Inclusive lower bound for trailing periods; ``ytd`` as the calendar year.

    With ``calendar_ytd=False`` the year is the trailing 365 days.  Any other
    period keeps every row.
    """
    now = parse_wall_clock(as_of)
    c = F.col(column)
    if period in TRAILING_DAYS:
        return df.filter(c >= _ntz(now - dt.timedelta(days=TRAILING_DAYS[period])))
    if period == "ytd":
        if not calendar_ytd:
            return df.filter(c >= _ntz(now - dt.timedelta(days=365)))
        start = dt.datetime(now.year, 1, 1)
        return df.filter((c >= _ntz(start)) & (c < _ntz(dt.datetime(now.year + 1, 1, 1))))
    return df


def filter_hours(df: DataFrame, column: str, hours: int, as_of: str) -> DataFrame:
    return df.filter(F.col(column) >= _ntz(parse_wall_clock(as_of) - dt.timedelta(hours=hours)))


EXACT_FIGURE = "decimal(38,10)"
SUMMARY_FIGURES = [
    ("temp_avg", F.avg, "temp_avg"), ("temp_low", F.min, "temp_avg"), ("temp_high", F.max, "temp_avg"),
    ("humidity_avg", F.avg, "humidity_avg"),
    ("wind_speed_avg", F.avg, "wind_speed_avg"), ("wind_speed_low", F.min, "wind_speed_avg"),
    ("wind_speed_high", F.max, "wind_speed_avg"),
    ("wind_gust_max", F.max, "wind_gust_max"), ("dew_point_avg", F.avg, "dew_point_avg"),
    ("windchillAvg", F.avg, "windchill_avg"), ("heatindexAvg", F.avg, "heatindex_avg"),
    ("pressureTrend", F.avg, "pressure_avg"), ("precip_total", F.sum, "precip_total"),
    ("solar_rad_max", F.max, "solar_rad_max"), ("uv_max", F.max, "uv_max"),
]


def period_summary(spark: SparkSession, hourly: DataFrame, stations, period: str, as_of: str) -> DataFrame:
    """Sixteen figures per listed station, rounded to 2 places (ties to even).

    Means are unweighted means of hourly means.  A station without rows gets
    nulls, ``precip_total = 0`` and ``precipRate = 0``.
    """
    rows = filter_period(filter_stations(hourly, stations), "hour", period, as_of, calendar_ytd=True)
    # Exact decimal sums make a mean that falls on a rounding tie land on it
    # whatever order the rows are added in; ten places absorb the last-bit
    # noise of the hourly means.
    agg = rows.groupBy("station_id").agg(*[fn(F.col(src).cast(EXACT_FIGURE)).alias(out)
                                           for out, fn, src in SUMMARY_FIGURES])
    listed = station_frame(spark, stations)
    out = listed.join(agg, on="station_id", how="left")

    def cents(c: Column) -> Column:
        return F.bround(c, 2).cast("double")

    figures = [cents(F.col(out_name)).alias(out_name) for out_name, _, _ in SUMMARY_FIGURES
               if out_name != "precip_total"]
    return out.select(
        "station_id", *figures[:12],
        cents(F.coalesce(F.col("precip_total"), F.lit(0).cast(EXACT_FIGURE))).alias("precip_total"),
        *figures[12:], F.lit(0.0).alias("precipRate"),
    )


def series_source(hourly: DataFrame, daily: DataFrame, period: str, column: str) -> tuple[DataFrame, Column]:
    """The table and time column a series of ``period`` reads; errors on bad arguments."""
    if period not in SERIES_PERIODS:
        raise ValueError(f"unknown period {period!r}; use one of {sorted(SERIES_PERIODS)}")
    grain, _ = SERIES_PERIODS[period]
    table = hourly if grain == "hourly" else daily
    if column not in table.columns or column in ("station_id", "hour", "date", "local_time", "day"):
        raise ValueError(f"column {column!r} is not a metric of the {grain} table")
    t = F.col("hour") if grain == "hourly" else midnight_ntz(F.col("date"))
    return table, t


def format_minute(t: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a zone-free timestamp, built from its parts."""
    return F.format_string("%04d-%02d-%02d %02d:%02d", F.year(t), F.month(t), F.dayofmonth(t),
                           F.hour(t), F.minute(t))


def _series_rows(hourly, daily, stations, period, column, as_of) -> DataFrame:
    table, t = series_source(hourly, daily, period, column)
    grain, days = SERIES_PERIODS[period]
    bound = parse_wall_clock(as_of) - dt.timedelta(days=days)
    rows = filter_stations(table, stations)
    if grain == "hourly":
        rows = rows.filter(F.col("hour") >= _ntz(bound))
    else:
        # A daily row counts as its midnight, so a bound inside a day excludes that day.
        first = bound.date() if bound.time() == dt.time(0) else bound.date() + dt.timedelta(days=1)
        rows = rows.filter(F.col("date") >= F.lit(first))
    return rows.select("station_id", t.alias("_t"), F.col(column).cast("double").alias("value"))


def graph_series(hourly: DataFrame, daily: DataFrame, station: str, period: str, column: str,
                 as_of: str) -> DataFrame:
    """One station's ``(ts, value)`` in time order; nulls kept."""
    rows = _series_rows(hourly, daily, [station], period, column, as_of)
    return rows.orderBy("_t").select(format_minute(F.col("_t")).alias("ts"), "value")


def graph_series_mean(hourly: DataFrame, daily: DataFrame, stations, period: str, column: str,
                      as_of: str) -> DataFrame:
    """Unweighted mean of the metric across the listed stations per timestamp."""
    rows = _series_rows(hourly, daily, stations, period, column, as_of)
    return (rows.groupBy("_t").agg(F.avg("value").alias("value")).orderBy("_t")
                .select(format_minute(F.col("_t")).alias("ts"), "value"))


def series_by_station(hourly: DataFrame, daily: DataFrame, stations: list[str], period: str, column: str,
                      as_of: str) -> DataFrame:
    """One column per listed station, aligned by timestamp (never by position)."""
    unique = list(dict.fromkeys(stations))
    rows = _series_rows(hourly, daily, unique, period, column, as_of)
    wide = rows.groupBy("_t").pivot("station_id", unique).agg(F.first("value"))
    return (wide.orderBy("_t")
                .select(format_minute(F.col("_t")).alias("ts"),
                        *[F.col(f"`{s}`").cast("double").alias(s) for s in unique]))


def recent_rows_by_hours(hourly: DataFrame, stations, hours: int, as_of: str) -> DataFrame:
    """Every hourly row of the last N hours, newest first, no limit."""
    rows = filter_hours(filter_stations(hourly, stations), "hour", hours, as_of)
    return rows.orderBy(F.col("hour").desc(), F.col("station_id").asc())


def recent_rows_by_limit(hourly: DataFrame, stations, limit: int = 100) -> DataFrame:
    """The newest N rows across the listed stations together (a top-k)."""
    rows = filter_stations(hourly, stations)
    return rows.orderBy(F.col("hour").desc(), F.col("station_id").asc()).limit(limit)


def latest_observation(raw: DataFrame, stations) -> DataFrame:
    """Each listed station's newest raw row."""
    rows = filter_stations(raw, stations)
    w = Window.partitionBy("station_id").orderBy(F.col("local_time").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def select_display_columns(df: DataFrame, preferred: list[str] = DISPLAY_COLUMNS) -> DataFrame:
    """Those preferred columns that exist, in the preferred order."""
    return df.select(*[c for c in preferred if c in df.columns])
