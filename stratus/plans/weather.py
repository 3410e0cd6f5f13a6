"""Station-history queries over a folder of tables.

Each function takes ``(spark, root)`` where ``root`` holds the landed tables
as ``<name>.parquet``, and returns a DataFrame.  Parameters default to a
mid-year reporting instant and to every personal station of the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.moisture import dew_point
from stratus.functions.units import f_to_c
from stratus.operators import climate, keyed, quality, rollups, serving
from stratus.plans import maintenance, refresh
from stratus.schemas import RAW_COLUMNS, RAW_KEY
from stratus.session import cut_lineage, drop_scratch, scratch_location
from stratus.sources import pws
from stratus.sources.tables import read_table

AS_OF = "2024-10-15 12:00:00"
LANDING_CUTOFF = "2024-07-01T00:00:00Z"


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed history files."""
    return pws.with_few_bodies_a_file(read_table(spark, root, "pws_files"))


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated raw observation table built from the landed files."""
    return pws.raw_observations(landed_files(spark, root))


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup of the raw table."""
    return rollups.rollup_hourly(raw_table(spark, root))


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup of the raw table."""
    return rollups.rollup_daily(raw_table(spark, root))


def registered_stations(spark: SparkSession, root: str) -> DataFrame:
    """Provider ids of the personal stations in the registry (a small dimension)."""
    reg = read_table(spark, root, "station_registry", ["kind", "ids"])
    return (reg.filter(F.col("kind") == "pws")
               .select(F.col("ids").getItem("twc").alias("station_id"))
               .filter(F.col("station_id").isNotNull() & (F.col("station_id") != "")).distinct())


def registered_station_list(spark: SparkSession, root: str) -> list[str]:
    """The registry's personal stations as a sorted list (for pivoted outputs)."""
    return sorted(r.station_id for r in registered_stations(spark, root).collect())


def first_registered_station(spark: SparkSession, root: str) -> str:
    """The smallest registered personal-station id."""
    return registered_stations(spark, root).agg(F.min("station_id")).first()[0]


# -- queries -----------------------------------------------------------------

def pws_observations_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every observation element of every landed file as a raw row, with file and position; no deduplication."""
    return pws.flatten_observations(landed_files(spark, root))


def dedup_raw_observations(spark: SparkSession, root: str) -> DataFrame:
    """The raw table: one row per station and local time, from the earliest-landed file."""
    return raw_table(spark, root)


def rollup_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup per station and local wall-clock hour, from raw rows."""
    return hourly_table(spark, root)


def rollup_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup per station and local date, from raw rows."""
    return daily_table(spark, root)


def landed_file_health(spark: SparkSession, root: str) -> DataFrame:
    """Per station alias, counts of landed files by parse status."""
    return pws.landed_file_health(landed_files(spark, root))


def period_summary(spark: SparkSession, root: str, period: str = "30d", as_of: str = AS_OF) -> DataFrame:
    """Summary figures per registered station over a trailing period or the calendar year, from hourly rows."""
    return serving.period_summary(spark, hourly_table(spark, root), registered_stations(spark, root),
                                  period, as_of)


def graph_series(spark: SparkSession, root: str, period: str = "ytd", column: str = "temp_avg",
                 as_of: str = AS_OF) -> DataFrame:
    """One station's series of one metric over a period, from hourly or daily rows, in time order."""
    raw = raw_table(spark, root)
    station = first_registered_station(spark, root)
    return serving.graph_series(rollups.rollup_hourly(raw), rollups.rollup_daily(raw), station, period,
                                column, as_of)


def graph_series_mean(spark: SparkSession, root: str, period: str = "7d", column: str = "temp_avg",
                      as_of: str = AS_OF) -> DataFrame:
    """Unweighted mean of one metric across the registered stations per timestamp, in time order."""
    raw = raw_table(spark, root)
    return serving.graph_series_mean(rollups.rollup_hourly(raw), rollups.rollup_daily(raw),
                                     registered_stations(spark, root), period, column, as_of)


def series_by_station(spark: SparkSession, root: str, period: str = "30d", column: str = "temp_high",
                      as_of: str = AS_OF) -> DataFrame:
    """One metric for the registered stations side by side, one column per station."""
    raw = raw_table(spark, root)
    return serving.series_by_station(rollups.rollup_hourly(raw), rollups.rollup_daily(raw),
                                     registered_station_list(spark, root), period, column, as_of)


def recent_rows_by_hours(spark: SparkSession, root: str, hours: int = 48, as_of: str = AS_OF) -> DataFrame:
    """All hourly rows of the registered stations from the last ``hours``, newest first."""
    return serving.recent_rows_by_hours(hourly_table(spark, root), registered_stations(spark, root), hours, as_of)


def recent_rows_by_limit(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The newest ``limit`` hourly rows across the registered stations together."""
    return serving.recent_rows_by_limit(hourly_table(spark, root), registered_stations(spark, root), limit)


def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    """Each registered station's newest raw observation."""
    return serving.latest_observation(raw_table(spark, root), registered_stations(spark, root))


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest time and row count per station in the raw, hourly and daily tables."""
    raw = raw_table(spark, root)
    return quality.table_freshness(raw, rollups.rollup_hourly(raw), rollups.rollup_daily(raw))


def stale_stations(spark: SparkSession, root: str, as_of: str = "2024-07-01 00:00:00+00:00",
                   threshold_minutes: float = 240) -> DataFrame:
    """Stations to alert on: the newest raw observation at ``as_of`` is older than the threshold."""
    return quality.stale_stations(raw_table(spark, root), as_of, threshold_minutes)


def select_display_columns(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's table: hourly rows of all stations, newest first, in the display columns."""
    return serving.select_display_columns(hourly_table(spark, root)).orderBy(F.col("local_time").desc(), "station_id")


def distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """The distinct station ids in the raw table."""
    return quality.distinct_stations(raw_table(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: name, type, non-null count and the first non-null example in key order."""
    return quality.profile_columns(raw_table(spark, root), RAW_KEY)


def derive_dewpoint(spark: SparkSession, root: str) -> DataFrame:
    """Dew point (Celsius) from temperature and humidity for every raw observation."""
    raw = raw_table(spark, root)
    return raw.select("station_id", "local_time",
                      dew_point(f_to_c(F.col("avg_temp")), F.col("avg_humidity")).alias("dewpoint_c"))


def validate_raw_observations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store raw rows that pass the value checks as ``clean``, the others as ``quarantine``; returns the latter.

    Both tables lie below ``warehouse``, a scratch folder by default.
    """
    warehouse = warehouse or scratch_location(spark, "validated")
    clean, quarantined = quality.split_valid(cut_lineage(raw_table(spark, root)))
    clean.write.parquet(f"{warehouse}/clean")
    quarantined.write.parquet(f"{warehouse}/quarantine")
    return spark.read.parquet(f"{warehouse}/quarantine").select("station_id", "local_time", "reasons")


def _split_by_landing(spark: SparkSession, root: str, cutoff: str):
    files = landed_files(spark, root)
    c = F.lit(cutoff).cast("timestamp")
    return files.filter(F.col("landed_at") < c), files.filter(F.col("landed_at") >= c)


def insert_new_observations(spark: SparkSession, root: str, cutoff: str = LANDING_CUTOFF) -> DataFrame:
    """The stored raw table of earlier files after the later files' new keys were appended (stored rows win)."""
    location = scratch_location(spark, "weather-raw")
    for files in _split_by_landing(spark, root, cutoff):
        refresh.insert_raw(spark, pws.raw_observations(files), location)
    return refresh.read_raw(spark, location).select(*RAW_COLUMNS)


def store_files(spark: SparkSession, files: DataFrame, warehouse: str) -> None:
    """Add the observations of landed files to a warehouse's raw table and recompute the rollups of their days."""
    at, batch = refresh.table_locations(warehouse), cut_lineage(pws.raw_observations(files))
    touched = batch.select(F.to_date("local_time").alias("day"))
    refresh.insert_by_date(spark, batch, at["raw"], RAW_KEY, refresh.days_in(touched, "day"))
    refresh.refresh_rollups(spark, touched, at)


def upsert_hourly_rollup(spark: SparkSession, root: str, cutoff: str = LANDING_CUTOFF) -> DataFrame:
    """The stored hourly table of earlier files after the days that later files touch were rewritten."""
    warehouse = scratch_location(spark, "warehouse")
    for files in _split_by_landing(spark, root, cutoff):
        store_files(spark, files, warehouse)
    return refresh.read_hourly(spark, refresh.table_locations(warehouse)["hourly"])


def delete_stations(spark: SparkSession, root: str, stations: list[str] | None = None) -> DataFrame:
    """Delete stations from the stored raw, hourly and daily tables (default: the registry's first); returns raw."""
    old, new = scratch_location(spark, "warehouse"), scratch_location(spark, "warehouse")
    store_files(spark, landed_files(spark, root), old)
    maintenance.delete_stations_from(spark, old, new,
                                     stations if stations is not None else [first_registered_station(spark, root)])
    drop_scratch(spark, old)
    return refresh.read_raw(spark, refresh.table_locations(new)["raw"]).select(*RAW_COLUMNS)


def backfill_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fill null time columns of the stored raw, hourly and daily tables; returns raw with its hour and day."""
    old, new = scratch_location(spark, "warehouse"), scratch_location(spark, "warehouse")
    store_files(spark, landed_files(spark, root), old)
    maintenance.backfill_times_of(spark, old, new)
    drop_scratch(spark, old)
    return spark.read.parquet(refresh.table_locations(new)["raw"]).select(*RAW_COLUMNS, "hour", "day")


def drop_hourly_solar_uv(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table without the solar and UV maximum columns."""
    return keyed.drop_columns(hourly_table(spark, root), ["solar_rad_max", "uv_max"])


def station_range_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per station, day and measure with readings outside physical bounds, how many lie below and above."""
    return quality.range_checks(raw_table(spark, root))


def daily_from_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup of the hourly table, with the names of measures that differ from the rollup of raw rows."""
    raw = cut_lineage(raw_table(spark, root))
    return rollups.compare_daily(rollups.daily_from_hourly(rollups.rollup_hourly(raw)), rollups.rollup_daily(raw))


def monthly_climate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperatures with the dates of their extremes, peak gust and true rainfall per station."""
    return climate.monthly_summary(raw_table(spark, root))


def ingest_run_audit(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the audit table of landing runs (files, failures, new and repeated observations) and return it."""
    location = location or scratch_location(spark, "run-audit")
    pws.run_audit(landed_files(spark, root)).write.parquet(location)
    return spark.read.parquet(location)
