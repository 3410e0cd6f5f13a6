"""Sensor checks over ordered station observations: stuck values, gaps and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.times import utc_date
from stratus.operators.sequence import fill_forward, with_neighbours


def with_run_start(raw: DataFrame, column: str) -> DataFrame:
    """station_id, local_time, value and run_start: where the run of equal consecutive values that a reading is in began.

    Nulls are skipped.  Runs may cross day boundaries; the run start is carried
    forward across buckets, so no station's history has to sit in one task.
    """
    rows = (raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull()
                       & F.col(column).isNotNull())
               .select("station_id", "local_time", F.col(column).cast("double").alias("value"),
                       F.to_date("local_time").alias("_day")))
    nb = with_neighbours(rows, ["station_id"], "_day", ["local_time"], ["value"], nxt=False)
    starts = nb.withColumn("_start", F.when(F.col("prev_value").isNull() | (F.col("prev_value") != F.col("value")),
                                            F.col("local_time")))
    return fill_forward(starts, ["station_id"], "_day", ["local_time"], "_start", "run_start")


def stuck_sensor_runs(raw: DataFrame, column: str = "avg_humidity", min_length: int = 12) -> DataFrame:
    """Maximal runs of equal consecutive non-null values, at least ``min_length`` long."""
    runs = with_run_start(raw, column).groupBy("station_id", "run_start").agg(
        F.first("value").alias("value"), F.max("local_time").alias("run_end"),
        F.count(F.lit(1)).alias("run_length"))
    return runs.filter(F.col("run_length") >= min_length).select(
        "station_id", "value", "run_start", "run_end", F.col("run_length").cast("long"))


def stuck_readings(raw: DataFrame, column: str = "avg_humidity", min_length: int = 12) -> DataFrame:
    """station_id and local_time of every reading in a run that :func:`stuck_sensor_runs` finds."""
    rows = with_run_start(raw, column).select("station_id", "local_time", "run_start")
    runs = rows.groupBy("station_id", "run_start").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_length)
    return rows.join(runs.select("station_id", "run_start"), ["station_id", "run_start"]).select("station_id", "local_time")


def observation_gaps(raw: DataFrame, minutes: int = 120) -> DataFrame:
    """Consecutive observations of a station more than ``minutes`` apart (UTC order)."""
    rows = (raw.filter(F.col("station_id").isNotNull() & F.col("utc_time").isNotNull())
               .select("station_id", "utc_time").distinct()
               .withColumn("_day", utc_date(F.col("utc_time"))))
    nb = with_neighbours(rows, ["station_id"], "_day", ["utc_time"], ["utc_time"], prev=False)
    seconds = F.unix_micros("next_utc_time") - F.unix_micros("utc_time")
    gaps = nb.filter(F.col("next_utc_time").isNotNull() & (seconds > F.lit(minutes * 60 * 1_000_000)))
    return gaps.select("station_id", F.col("utc_time").alias("gap_start"), F.col("next_utc_time").alias("gap_end"),
                       F.floor(seconds / F.lit(60 * 1_000_000)).cast("long").alias("gap_minutes"))


def temperature_spikes(raw: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Single readings that differ by more than ``threshold`` from both neighbours, same direction."""
    rows = (raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull()
                       & F.col("avg_temp").isNotNull())
               .select("station_id", "local_time", "avg_temp", F.to_date("local_time").alias("_day")))
    nb = with_neighbours(rows, ["station_id"], "_day", ["local_time"], ["avg_temp"])
    t, p, n = F.col("avg_temp"), F.col("prev_avg_temp"), F.col("next_avg_temp")
    up = (t - p > threshold) & (t - n > threshold)
    down = (p - t > threshold) & (n - t > threshold)
    return (nb.filter(p.isNotNull() & n.isNotNull() & (up | down))
              .select("station_id", "local_time", "avg_temp", p.alias("prev_temp"), n.alias("next_temp")))
