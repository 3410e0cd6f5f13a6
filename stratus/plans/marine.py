"""Buoy and airport queries over a folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.moisture import relative_humidity
from stratus.operators import keyed, marine
from stratus.plans.refresh import days_in
from stratus.session import cut_lineage, scratch_location
from stratus.sources import buoy, metar
from stratus.sources.tables import overwrite_partitions, read_location, read_table
from stratus.functions.times import utc_date

AS_OF_UTC = "2024-06-01T00:00:00Z"
WINDOW_HOURS = 24 * 365
INGESTED_AT = "2025-01-01T00:00:00Z"
AIRPORT_CUTOFF = "2024-07-01T00:00:00Z"


def buoy_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed buoy records parsed from the landed buoy text."""
    return buoy.parse_buoy_lines(read_table(spark, root, "buoy_lines"))


def metar_rows(spark: SparkSession, root: str, stations: list[str] | None = None) -> DataFrame:
    """Airport reports as SI records keyed by station and UTC time, optionally for listed stations."""
    return metar.normalize_metar(read_table(spark, root, "metar_reports"), stations)


def registry_ids(spark: SparkSession, root: str, kind: str, provider: str) -> DataFrame:
    """Distinct provider ids (``station_id``) of one kind of registry entry."""
    reg = read_table(spark, root, "station_registry", ["kind", "ids"])
    return (reg.filter(F.col("kind") == kind).select(F.col("ids").getItem(provider).alias("station_id"))
               .filter(F.col("station_id").isNotNull() & (F.col("station_id") != "")).distinct())


def parse_buoy_text(spark: SparkSession, root: str) -> DataFrame:
    """Landed buoy text as typed records: one row per station and UTC time, both file modes combined."""
    return buoy_records(spark, root)


def normalize_metar_reports(spark: SparkSession, root: str) -> DataFrame:
    """Airport reports as SI records, each field taken from the first of its alternative names."""
    return metar_rows(spark, root)


def normalize_buoy(spark: SparkSession, root: str, as_of: str = AS_OF_UTC, hours: int = WINDOW_HOURS) -> DataFrame:
    """Buoy records under SI names for the ``hours`` before ``as_of``."""
    return marine.normalize_buoy(buoy_records(spark, root), as_of, hours)


def derive_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Relative humidity from temperature and dew point for every airport and buoy record."""
    airports = metar_rows(spark, root).select("source", "station_id", "time_utc", "temp_c", "dewpoint_c")
    buoys = marine.buoy_si(buoy_records(spark, root)).select("source", "station_id", "time_utc", "temp_c",
                                                             "dewpoint_c")
    rows = airports.unionByName(buoys)
    return rows.select("source", "station_id", "time_utc",
                       relative_humidity(F.col("temp_c"), F.col("dewpoint_c")).alias("humidity"))


def marine_airport_summary(spark: SparkSession, root: str, as_of: str = AS_OF_UTC, hours: int = WINDOW_HOURS,
                           units: str = "us") -> DataFrame:
    """Per registered buoy and airport, a summary of the last ``hours`` in US or SI units."""
    buoys = registry_ids(spark, root, "ndbc", "ndbc")
    airports = registry_ids(spark, root, "icao", "awc")
    return marine.marine_airport_summary(spark, buoy_records(spark, root), metar_rows(spark, root), buoys,
                                         airports, hours, as_of, units)


def buoy_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per registered buoy, records populated enough: air columns over all records, ocean columns near minute 10."""
    return marine.coverage_report(spark, buoy_records(spark, root), registry_ids(spark, root, "ndbc", "ndbc"))


AIR_SCHEMA = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("time_utc", T.TimestampType())]
                          + [T.StructField(c, T.DoubleType()) for c in marine.BUOY_AIR]
                          + [T.StructField("ingested_at", T.TimestampType())])
WATER_SCHEMA = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("time_utc", T.TimestampType())]
                            + [T.StructField(c, T.DoubleType()) for c in marine.BUOY_WATER]
                            + [T.StructField("ingested_at", T.TimestampType())])


def merge_by_time(spark: SparkSession, batch: DataFrame, location: str, schema: T.StructType,
                     ingested_at: str) -> None:
    """Merge a batch into a stored table on (station_id, time_utc).

    The table is partitioned by UTC date; only the dates the batch touches
    are read and rewritten.  An empty batch changes nothing.
    """
    conformed = cut_lineage(keyed.conform_to_schema(batch, schema, ingested_at))
    days = days_in(conformed.select(utc_date(F.col("time_utc")).alias("obs_date")), "obs_date")
    if not days:
        return
    stored = read_location(spark, location)
    target = (stored.filter(F.col("obs_date").isin(days)).drop("obs_date") if stored is not None
              else spark.createDataFrame([], schema))
    merged = keyed.merge_into(target, conformed, ["station_id", "time_utc"], ingested_at)
    merged = cut_lineage(merged.withColumn("obs_date", utc_date(F.col("time_utc"))))
    overwrite_partitions(merged, location, ["obs_date"])


def load_buoy_tables_into(spark: SparkSession, records: DataFrame, air_location: str, water_location: str,
                          ingested_at: str = INGESTED_AT) -> None:
    """Split records into the air table and the minute-10 water table and merge both."""
    records = cut_lineage(records)  # parsed once for both tables
    merge_by_time(spark, marine.air_batch(records), air_location, AIR_SCHEMA, ingested_at)
    merge_by_time(spark, marine.water_batch(records), water_location, WATER_SCHEMA, ingested_at)


def load_buoy_tables(spark: SparkSession, root: str, ingested_at: str = INGESTED_AT) -> DataFrame:
    """Load into fresh tables and return the air table after the merge."""
    base = scratch_location(spark, "buoy-tables")
    load_buoy_tables_into(spark, buoy_records(spark, root), f"{base}/air", f"{base}/water", ingested_at)
    return spark.read.parquet(f"{base}/air").select(*AIR_SCHEMA.fieldNames())


def buoy_air_table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest time and row count per buoy in the stored air and water tables."""
    base = scratch_location(spark, "buoy-tables")
    tables = {"pacific_ocean_air": f"{base}/air", "pacific_ocean_water": f"{base}/water"}
    load_buoy_tables_into(spark, buoy_records(spark, root), *tables.values())
    rows = [table.select(F.lit(name).alias("table_name"), "station_id", "time_utc")
            for name, at in tables.items() if (table := read_location(spark, at)) is not None]
    if not rows:
        rows = [spark.createDataFrame([], "table_name string, station_id string, time_utc timestamp")]
    return (reduce(DataFrame.unionByName, rows).groupBy("table_name", "station_id")
            .agg(F.max("time_utc").alias("latest"), F.count(F.lit(1)).alias("row_count")))


AIRPORT_SCHEMA = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("time_utc", T.TimestampType())]
                              + [T.StructField(c, T.DoubleType()) for c in metar.METAR_COLUMNS[3:]]
                              + [T.StructField("ingested_at", T.TimestampType())])


def load_airport_reports_into(spark: SparkSession, reports: DataFrame, location: str, ingested_at: str) -> None:
    """Normalise airport reports and merge them into the stored table; a matched row takes all new values."""
    merge_by_time(spark, metar.normalize_metar(reports), location, AIRPORT_SCHEMA, ingested_at)


def load_airport_table(spark: SparkSession, root: str, cutoff: str = AIRPORT_CUTOFF) -> DataFrame:
    """The airport table after a load of the reports fetched before ``cutoff`` and one of the others."""
    location = scratch_location(spark, "airports")
    reports, c = read_table(spark, root, "metar_reports"), F.lit(cutoff).cast("timestamp")
    load_airport_reports_into(spark, reports.filter(F.col("fetched_at") < c), location, cutoff)
    load_airport_reports_into(spark, reports.filter(F.col("fetched_at") >= c), location, INGESTED_AT)
    table = read_location(spark, location)
    return spark.createDataFrame([], AIRPORT_SCHEMA) if table is None else table.select(*AIRPORT_SCHEMA.fieldNames())
