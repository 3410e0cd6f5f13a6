"""Live-condition queries and the five-minute feed loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import conditions, rollups
from stratus.plans.refresh import days_in, insert_by_date
from stratus.schemas import RAPID_FIELDS
from stratus.session import cut_lineage, scratch_location
from stratus.sources import current, pws
from stratus.sources.tables import overwrite_partitions, read_location, read_table

RAPID_COLUMNS = [name for _, name, _ in RAPID_FIELDS]


def requests_table(spark: SparkSession, root: str) -> DataFrame:
    """The landed live-condition responses."""
    return read_table(spark, root, "pws_current")


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Per response, its first observation projected to the current-conditions fields with an expiry flag."""
    return current.current_conditions(requests_table(spark, root)).select(*current.CURRENT_COLUMNS)


def combined_now(spark: SparkSession, root: str) -> DataFrame:
    """Blend of every personal station in the registry."""
    reg = read_table(spark, root, "station_registry", ["kind", "ids"])
    selected = (reg.filter(F.col("kind") == "pws").select(F.col("ids").getItem("twc").alias("station_id"))
                   .filter(F.col("station_id").isNotNull() & (F.col("station_id") != "")))
    return conditions.combined_now(spark, current.current_conditions(requests_table(spark, root)), selected)


def load_rapid_into(spark: SparkSession, requests: DataFrame, registry: DataFrame, location: str) -> int:
    """Insert new (station_id, local_time) keys of a batch of responses into the rapid table.

    Stored rows are never replaced.  Returns the number of rows appended.
    """
    batch = cut_lineage(conditions.rapid_table_rows(current.rapid_rows(requests), registry).select(*RAPID_COLUMNS))
    days = days_in(batch.select(F.to_date("local_time").alias("day")), "day")
    return insert_by_date(spark, batch, location, ["station_id", "local_time"], days).count()


def load_rapid_observations(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load every response into a fresh rapid table (twice, to show the rerun adds nothing)."""
    location = location or scratch_location(spark, "rapid-raw")
    requests = requests_table(spark, root)
    registry = read_table(spark, root, "station_registry")
    load_rapid_into(spark, requests, registry, location)
    load_rapid_into(spark, requests, registry, location)
    return spark.read.parquet(location).select(*RAPID_COLUMNS)


def current_conditions_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Current conditions per request; expired ones show the station's latest stored observation."""
    live = current.current_conditions(requests_table(spark, root))
    raw = pws.raw_observations(pws.with_few_bodies_a_file(read_table(spark, root, "pws_files")))
    return conditions.with_stored_fallback(live, raw).select(*current.CURRENT_COLUMNS)


def store_hours(spark: SparkSession, arrived: DataFrame, location: str) -> None:
    """Bring hourly rows of history or live readings into a stored table, where history replaces provisional hours.

    ``arrived`` holds whole hours.  Only the months it touches are rewritten.
    """
    month = F.trunc(F.to_date("hour"), "month")
    arrived, stored = cut_lineage(arrived.select(*conditions.LIVE_HOUR_COLUMNS)), read_location(spark, location)
    if stored is not None:
        months = days_in(arrived.select(month.alias("month")), "month")
        stored = stored.filter(F.col("month").cast("date").isin(months)).drop("month")
    merged = cut_lineage(conditions.prefer_history(stored, arrived).withColumn("month", month))
    overwrite_partitions(merged, location, ["month"])


def hourly_with_live_conditions(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the hours of live readings, then the landed history, which replaces those it covers."""
    location = location or scratch_location(spark, "hourly-live")
    store_hours(spark, conditions.live_hours(current.current_conditions(requests_table(spark, root))), location)
    history = rollups.rollup_hourly(pws.raw_observations(pws.with_few_bodies_a_file(read_table(spark, root, "pws_files"))))
    store_hours(spark, history.withColumn("provisional", F.lit(False)), location)
    return spark.read.parquet(location).select(*conditions.LIVE_HOUR_COLUMNS)
