"""Table maintenance jobs over stored rollup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import keyed
from stratus.plans import refresh
from stratus.schemas import DAILY_COLUMNS, HOURLY_COLUMNS

PARTITIONS = {"raw": "obs_date", "hourly": "day", "daily": "day"}


def stored_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame | None]:
    """The raw, hourly and daily tables of a warehouse; None for those that don't exist."""
    at = refresh.table_locations(warehouse)
    return {"raw": refresh.read_raw(spark, at["raw"]), "hourly": refresh.read_hourly(spark, at["hourly"]),
            "daily": refresh.read_daily(spark, at["daily"])}


def store_tables(tables: dict[str, DataFrame], warehouse: str) -> None:
    """Write the tables to a new warehouse.  Rows stay in the tasks that read them, so nothing is shuffled."""
    at = refresh.table_locations(warehouse)
    for name, table in tables.items():
        table.write.mode("errorifexists").partitionBy(PARTITIONS[name]).parquet(at[name])


def delete_stations_from(spark: SparkSession, warehouse: str, out: str, stations: list[str]) -> None:
    """Write the raw, hourly and daily tables of ``warehouse`` to ``out`` without the listed stations.

    Tables that don't exist are skipped.  The old warehouse stays as it was,
    so readers change over once the job is done, and a failed run costs nothing.
    """
    store_tables(keyed.delete_keys(stored_tables(spark, warehouse), "station_id", stations), out)


def backfill_times_of(spark: SparkSession, warehouse: str, out: str) -> None:
    """Write the tables of ``warehouse`` to ``out`` with null time columns filled from each table's key.

    Raw gets ``hour`` and ``day``, hourly and daily get ``local_time`` and
    ``day``.  Values that are there stay.  Tables that don't exist are skipped.
    """
    store_tables({name: keyed.backfill_time_columns(table, name)
                  for name, table in stored_tables(spark, warehouse).items() if table is not None}, out)


def retype_bucket_tables(spark: SparkSession, hourly_location: str, daily_location: str,
                         hourly_out: str, daily_out: str) -> tuple[DataFrame, DataFrame]:
    """Rewrite text bucket keys as ``timestamp_ntz`` (hourly) and ``date`` (daily).

    Both tables are checked before either is written, so one bad value in
    either table fails the job and leaves both as they were.  The converted
    tables are written to new locations (Parquet cannot change a column's
    type in place).
    """
    hourly = spark.read.parquet(hourly_location)
    daily = spark.read.parquet(daily_location)
    hourly_typed = keyed.retype_columns(hourly, {"hour": "timestamp_ntz"}).select(*HOURLY_COLUMNS)
    daily_typed = keyed.retype_columns(daily, {"date": "date"}).select(*DAILY_COLUMNS)
    hourly_typed.write.mode("errorifexists").parquet(hourly_out)
    daily_typed.write.mode("errorifexists").parquet(daily_out)
    return spark.read.parquet(hourly_out), spark.read.parquet(daily_out)
