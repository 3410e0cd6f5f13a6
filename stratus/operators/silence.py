"""Stations that fall silent and are heard again, followed from one batch of responses to the next.

A station is silent while its latest reading is more than a limit old.  What
is known of a station fits in one row: its latest reading, whether it is
silent, and until when that has been checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE = "station_id string, last_seen timestamp, silent boolean, checked_at timestamp"
ALERTS = "station_id string, event string, at timestamp, last_seen timestamp"


def follow_stations(state: DataFrame, responses: DataFrame, now: Column, limit: dt.timedelta) -> DataFrame:
    """Every station of ``state`` and ``responses`` in time order up to ``now``, for the two functions below.

    ``responses`` has station_id, requested_at and timestamp_utc; rows
    without one of them don't count.  Responses of one instant count
    together.  One older than the state was checked at counts as received
    then.
    """
    heard = responses.dropna(subset=["station_id", "requested_at", "timestamp_utc"]) \
        .groupBy("station_id", F.col("requested_at").alias("at")).agg(F.max("timestamp_utc").alias("last_seen"))
    known = state.select("station_id", F.col("checked_at").alias("at"), "last_seen", F.col("silent").alias("was_silent"))
    order = Window.partitionBy("station_id").orderBy(F.col("was_silent").isNull(), "at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = known.unionByName(heard, allowMissingColumns=True).select(
        "station_id", "was_silent", F.max("at").over(so_far).alias("at"), F.max("last_seen").over(so_far).alias("last_seen"))
    due = F.col("last_seen") + F.lit(limit)
    rows = (rows.withColumn("next_at", F.lead("at").over(order))
                .withColumn("silent", F.coalesce("was_silent", F.col("at") > due))
                .withColumn("lapses", ~F.col("silent") & (F.coalesce("next_at", F.greatest("at", now)) > due)))
    return rows.withColumn("before", F.lag(F.col("silent") | F.col("lapses")).over(order)).withColumn("due", due)


def alerts(followed: DataFrame) -> DataFrame:
    """One row per change: the station fell silent, or returned."""
    response = F.col("was_silent").isNull()
    event = lambda when, name, at: F.when(when, F.struct(F.lit(name).alias("event"), F.col(at).alias("at")))
    changes = F.array_compact(F.array(
        event(response & F.col("before").isNull() & F.col("silent"), "silent", "at"),
        event(response & F.col("before") & ~F.col("silent"), "returned", "at"),
        event(F.col("lapses"), "silent", "due")))
    return followed.select("station_id", F.explode(changes).alias("change"), "last_seen") \
        .select("station_id", "change.event", "change.at", "last_seen")


def state_after(followed: DataFrame, now: Column) -> DataFrame:
    """What the next batch has to know of each station."""
    return followed.filter(F.col("next_at").isNull()).select(
        "station_id", "last_seen", (F.col("silent") | F.col("lapses")).alias("silent"), F.greatest("at", now).alias("checked_at"))
