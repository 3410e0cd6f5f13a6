"""What follows from the order of a station's readings: spells of rain, and values on a regular time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import utc_date
from stratus.operators.sequence import fill_forward, with_neighbours


def rain_events(raw: DataFrame, dry_gap_minutes: int = 360) -> DataFrame:
    """Spells of rain per station: when each started and ended, and its amount.

    ``total_precip`` runs up over the local day and restarts at midnight.  Rain
    is what a reading adds to the day's highest total before it, so a total
    that dips and recovers counts once.  A spell ends when no rain is added for
    ``dry_gap_minutes``.
    """
    rows = raw.filter(F.col("station_id").isNotNull() & F.col("utc_time").isNotNull() & F.col("total_precip").isNotNull())
    earlier = Window.partitionBy("station_id", F.to_date("local_time")).orderBy("utc_time", "local_time") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.coalesce(F.max("total_precip").over(earlier), F.lit(0.0)), F.lit(0.0))
    wet = rows.withColumn("rise", F.col("total_precip") - before).filter("rise > 0").select(
        "station_id", "utc_time", "local_time", "rise", utc_date(F.col("utc_time")).alias("_day"))
    order = ["utc_time", "local_time"]
    follows = with_neighbours(wet, ["station_id"], "_day", order, ["utc_time"], nxt=False)
    dry = F.unix_micros("utc_time") - F.unix_micros("prev_utc_time")
    starts = follows.withColumn("_start", F.when(F.coalesce(dry >= dry_gap_minutes * 60_000_000, F.lit(True)), F.col("utc_time")))
    return fill_forward(starts, ["station_id"], "_day", order, "_start", "started_at").groupBy("station_id", "started_at").agg(
        F.max("utc_time").alias("ended_at"), F.sum("rise").alias("amount"))


def interpolated_series(raw: DataFrame, column: str = "avg_temp", step_minutes: int = 60, max_gap_minutes: int = 120) -> DataFrame:
    """station_id, time_utc and value at every multiple of the step between a station's first and last reading.

    A value lies on the straight line between the readings on both sides, and
    is null if they are further apart than ``max_gap_minutes``.  Time is counted
    in UTC, so daylight saving changes nothing.
    """
    step, gap = step_minutes * 60_000_000, max_gap_minutes * 60_000_000
    known = raw.filter(F.col("station_id").isNotNull() & F.col("utc_time").isNotNull() & F.col(column).isNotNull())
    readings = known.groupBy("station_id", "utc_time").agg(F.min_by(column, "local_time").cast("double").alias("value")) \
        .select("station_id", F.unix_micros("utc_time").alias("t"), "value", utc_date(F.col("utc_time")).alias("_day"))
    spans = with_neighbours(readings, ["station_id"], "_day", ["t"], ["t", "value"], prev=False)
    first = F.ceil(F.col("t") / step) * step
    last = F.coalesce(F.col("next_t") - 1, F.col("t"))  # the next reading's own time belongs to its span
    grid = spans.filter(first <= last).withColumn("at", F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
    between = F.col("value") + (F.col("next_value") - F.col("value")) * (F.col("at") - F.col("t")) / (F.col("next_t") - F.col("t"))
    value = F.when(F.col("at") == F.col("t"), F.col("value")).when(F.col("next_t") - F.col("t") <= gap, between)
    return grid.select("station_id", F.timestamp_micros("at").alias("time_utc"), value.alias("value"))
