"""The scheduled batch job: landed station files -> raw -> daily and hourly rollups.

Storage layout below ``warehouse`` (plain Parquet):

* ``weather_raw``    partitioned by ``obs_date`` (local date); append-only.
* ``weather_hourly`` and ``weather_daily`` partitioned by ``day``; only the
  days a run touches are rewritten.
* ``_landed_log``    the file ids already processed, so a run parses only
  newly landed files.

A run inserts raw keys not yet stored (the stored row always wins), then
recomputes the hourly and daily buckets of every touched (station, day) from
raw rows (never from earlier means).  Running again with no new files
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import rollups
from stratus.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, RAW_COLUMNS, RAW_KEY
from stratus.session import cut_lineage, scratch_location
from stratus.sources import pws
from stratus.sources.tables import append_table, overwrite_partitions, read_location

log = logging.getLogger(__name__)


@dataclass
class RefreshReport:
    files: int
    with_observations: int
    empty: int
    error_body: int
    unparseable: int
    new_raw_rows: int
    touched_station_days: int


def table_locations(warehouse: str) -> dict[str, str]:
    """Folders of the stored tables below ``warehouse``."""
    w = warehouse.rstrip("/")
    return {"raw": f"{w}/weather_raw", "hourly": f"{w}/weather_hourly", "daily": f"{w}/weather_daily",
            "log": f"{w}/_landed_log"}


def read_raw(spark: SparkSession, location: str) -> DataFrame | None:
    """The stored raw table with its date partition column, or None before the first run."""
    df = read_location(spark, location)
    return None if df is None else df.select(*RAW_COLUMNS, F.col("obs_date").cast("date"))


def read_hourly(spark: SparkSession, location: str) -> DataFrame | None:
    """The stored hourly table, or None before the first run."""
    df = read_location(spark, location)
    return None if df is None else df.withColumn("day", F.col("day").cast("date")).select(*HOURLY_COLUMNS)


def read_daily(spark: SparkSession, location: str) -> DataFrame | None:
    """The stored daily table, or None before the first run."""
    df = read_location(spark, location)
    return None if df is None else df.withColumn("day", F.col("day").cast("date")).select(*DAILY_COLUMNS)


def days_in(df: DataFrame, column: str) -> list[dt.date]:
    """The distinct dates of a column.  There are never more than the calendar has, so they can name partitions."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def insert_by_date(spark: SparkSession, batch: DataFrame, location: str, key: list[str], days: list[dt.date]) -> DataFrame:
    """Append the rows of ``batch`` whose key a table lacks, and return them.

    The table is partitioned by ``obs_date``, the local date.  Only its
    partitions of ``days``, the dates in the batch, are read.
    """
    batch, stored = batch.withColumn("obs_date", F.to_date("local_time")), read_location(spark, location)
    if stored is not None:
        nearby = stored.withColumn("obs_date", F.col("obs_date").cast("date")).filter(F.col("obs_date").isin(days))
        batch = batch.join(nearby.select(*key, "obs_date"), [*key, "obs_date"], "left_anti").select(*batch.columns)
    new_rows = cut_lineage(batch)
    if not new_rows.isEmpty():
        append_table(new_rows, location, ["obs_date"])
    return new_rows


def insert_raw(spark: SparkSession, batch: DataFrame, raw_location: str) -> DataFrame:
    """Append the batch's keys that raw does not hold yet; returns the appended rows."""
    batch = cut_lineage(batch.select(*RAW_COLUMNS))
    return insert_by_date(spark, batch, raw_location, RAW_KEY, days_in(batch.select(F.to_date("local_time").alias("day")), "day"))


def refresh_rollups(spark: SparkSession, touched: DataFrame, locations: dict[str, str]) -> None:
    """Recompute the hourly and daily rows of the touched days (column ``day``) from raw and store them.

    A day is rewritten whole, for all its stations, and nothing is taken over
    from the stored rollups.  So it doesn't matter what an interrupted run
    left there, and only raw partitions of touched days are read.
    """
    days = days_in(touched, "day")
    if not days:
        return
    rows = read_raw(spark, locations["raw"]).filter(F.col("obs_date").isin(days))
    overwrite_partitions(rollups.rollup_hourly(rows), locations["hourly"], ["day"])
    overwrite_partitions(rollups.rollup_daily(rows), locations["daily"], ["day"])


def refresh_tables(spark: SparkSession, landing: str, warehouse: str) -> RefreshReport:
    """Run the batch refresh over every file in ``landing`` (the landed-file table).

    Files are logged as processed last.  After an interruption the next run
    takes them again: stored raw rows are skipped, and all their days are
    rolled up, whether or not their rows are new.
    """
    locations = table_locations(warehouse)
    files = spark.read.parquet(landing)
    done = read_location(spark, locations["log"])
    new_files = files if done is None else files.join(done.select("file_id"), "file_id", "left_anti")
    rows = cut_lineage(pws.files_and_observations(pws.with_few_bodies_a_file(new_files)))
    counts = pws.count_statuses(rows)
    touched = rows.select("station_id", F.to_date("local_time").alias("day")).dropna().distinct()
    new_rows = insert_by_date(spark, pws.observations_of(rows), locations["raw"], RAW_KEY, days_in(touched, "day")).count()
    refresh_rollups(spark, touched, locations)
    append_table(cut_lineage(new_files.select("file_id", "file_path", "landed_at")), locations["log"])
    report = RefreshReport(files=sum(counts.values()), with_observations=counts["with_observations"],
                           empty=counts["empty"], error_body=counts["error_body"], unparseable=counts["unparseable"],
                           new_raw_rows=new_rows, touched_station_days=touched.count())
    log.info("refresh: %s", report)
    return report


def refresh_weather_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh a fresh warehouse from the landed files, run it again, and return the hourly table."""
    warehouse = warehouse or scratch_location(spark, "warehouse")
    landing = f"{root.rstrip('/')}/pws_files.parquet"
    refresh_tables(spark, landing, warehouse)
    refresh_tables(spark, landing, warehouse)
    return read_hourly(spark, table_locations(warehouse)["hourly"])
