"""How far stations read from the nearest airport, over observations matched in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.units import convert_units


def nearest_in_time(rows: DataFrame, reports: DataFrame, key: str, minutes: int) -> DataFrame:
    """``rows`` with report: the one of ``reports`` with the same ``key`` nearest to utc_time, or none.

    It may lie before or after, up to ``minutes`` away; ties go to the
    earlier.  ``reports`` has ``key``, time_utc and more columns, which
    ``report`` holds.  Both sides are joined on spans of time as long as the
    limit, so a row meets the reports of three spans only.
    """
    span = minutes * 60_000_000
    near = (reports.filter(F.col("time_utc").isNotNull())
                   .withColumn("_span", F.explode(F.array(*[F.floor(F.unix_micros("time_utc") / span) + k for k in (-1, 0, 1)])))
                   .groupBy(key, "_span").agg(F.collect_list(F.struct("time_utc", *[
                       c for c in reports.columns if c not in (key, "time_utc")])).alias("_near")))
    away = lambda r: F.abs(F.unix_micros(r["time_utc"]) - F.unix_micros("utc_time"))
    nearest = F.array_min(F.transform(F.filter("_near", lambda r: away(r) <= span), lambda r: F.struct(away(r).alias("away"), r.alias("report"))))
    return (rows.withColumn("_span", F.floor(F.unix_micros("utc_time") / span)).join(near, [key, "_span"], "left")
                .withColumn("report", nearest["report"]).drop("_span", "_near"))


def airport_bias(raw: DataFrame, reports: DataFrame, nearest: DataFrame, minutes: int = 30) -> DataFrame:
    """Per station of ``nearest``: matched pairs, and the median of station minus airport in three measures.

    ``reports`` has station_id, time_utc, temp_c, dewpoint_c and pressure_hpa.
    Medians are rounded to two places; one without values is null.
    """
    measures = {"avg_temp": "temp_c", "avg_dewpt": "dewpoint_c", "pressure_max": "pressure_hpa"}
    metric = convert_units(raw.filter(F.col("utc_time").isNotNull()).select("station_id", "utc_time", *measures), {
        "avg_temp": "f_to_c", "avg_dewpt": "f_to_c", "pressure_max": "inhg_to_hpa"}).withColumnsRenamed(measures)
    rows = nearest.join(metric, "station_id", "left")
    airport = reports.select(F.col("station_id").alias("airport_id"), "time_utc", "temp_c", "dewpoint_c", "pressure_hpa")
    matched = nearest_in_time(rows, airport, "airport_id", minutes)
    return matched.groupBy("station_id", "airport_id", "distance_km").agg(F.count("report").alias("pairs"), *[
        F.round(F.median(F.col(c) - F.col(f"report.{c}")), 2).alias(name) for c, name in (
            ("temp_c", "temp_bias_c"), ("dewpoint_c", "dewpoint_bias_c"), ("pressure_hpa", "pressure_bias_hpa"))])
