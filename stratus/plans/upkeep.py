"""Scheduled jobs that correct, clean and publish the stored weather tables, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import calibration, places, quality, revisions, rollups, sensors, series, sketches
from stratus.plans import refresh
from stratus.plans.marine import metar_rows
from stratus.plans.weather import landed_files, raw_table, store_files
from stratus.schemas import DAILY_COLUMNS, RAW_COLUMNS
from stratus.session import cut_lineage, scratch_location
from stratus.sources.catalog import publish_table, read_published
from stratus.sources.tables import overwrite_partitions, read_table
from stratus.sources.versions import read_set, write_set


def revise_tables(spark: SparkSession, files: DataFrame, warehouse: str) -> DataFrame:
    """Take over revised values from ``files`` into a warehouse; returns what changed in which raw row.

    Only days with revised rows are rewritten.  The raw table comes last: if
    the run stops before, the next one finds the same revisions again.
    """
    at = refresh.table_locations(warehouse)
    newest = cut_lineage(revisions.newest_copies(files))
    stored = refresh.read_raw(spark, at["raw"])
    landed = refresh.days_in(newest.select(F.to_date("local_time").alias("day")), "day")
    found = cut_lineage(revisions.find_revisions(stored.filter(F.col("obs_date").isin(landed)), newest))
    days = refresh.days_in(found.select(F.to_date("local_time").alias("day")), "day")
    if days:
        revised = cut_lineage(revisions.take_over(stored.filter(F.col("obs_date").isin(days)), found))
        overwrite_partitions(rollups.rollup_hourly(revised), at["hourly"], ["day"])
        overwrite_partitions(rollups.rollup_daily(revised), at["daily"], ["day"])
        overwrite_partitions(revised, at["raw"], ["obs_date"])
    return found.select("station_id", "local_time", "changed", "newest.revised_at")


def apply_observation_revisions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the landed files, where first copies win, then take over what the provider revised later."""
    warehouse = warehouse or scratch_location(spark, "warehouse")
    files = landed_files(spark, root)
    store_files(spark, files, warehouse)
    return revise_tables(spark, files, warehouse)


def station_airport_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each personal station reads from its nearest airport in temperature, dew point and pressure."""
    raw = cut_lineage(raw_table(spark, root).select(
        "station_id", "local_time", "utc_time", "lat", "lon", "avg_temp", "avg_dewpt", "pressure_max"))
    reports = cut_lineage(metar_rows(spark, root))
    airports = places.airport_positions(read_table(spark, root, "station_registry"), reports)
    return calibration.airport_bias(raw, reports, places.nearest_airport(places.station_positions(raw), airports))


def clean_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """Raw, hourly and daily tables without invalid and stuck readings, and what was found on the way.

    ``excluded`` has the rows left out with their reasons, ``gaps`` the gaps
    between observations, and ``shares`` the share left out of each station.
    Every check sees all rows.  ``daily`` has a row for each date with raw
    rows, with how many were kept and left out, and kept temperature spikes.
    """
    stuck = sensors.stuck_readings(raw).withColumn("_stuck", F.lit(True))
    spikes = sensors.temperature_spikes(raw).select("station_id", "local_time", F.lit(True).alias("spike"))
    checked = quality.with_failed_rules(raw).join(stuck, ["station_id", "local_time"], "left") \
        .join(spikes, ["station_id", "local_time"], "left") \
        .withColumn("spike", F.coalesce("spike", F.lit(False))) \
        .withColumn("reasons", F.when(F.col("_stuck"), F.array_append("reasons", F.lit("stuck_humidity"))).otherwise(F.col("reasons")))
    checked = cut_lineage(checked.select(*RAW_COLUMNS, "spike", "reasons"))
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    kept = F.size("reasons") == 0
    dates = checked.groupBy("station_id", F.to_date("local_time").alias("date")).agg(
        F.count_if(kept).alias("rows_kept"), F.count_if(~kept).alias("rows_excluded"), F.count_if(kept & F.col("spike")).alias("spikes"))
    measures = [c for c in DAILY_COLUMNS if c not in ("station_id", "date", "local_time", "day")]
    daily = dates.join(rollups.rollup_daily(clean).select("station_id", "date", *measures), ["station_id", "date"], "left") \
        .withColumn("local_time", F.col("date").cast("timestamp_ntz")).withColumn("day", F.col("date")) \
        .select(*DAILY_COLUMNS, "rows_kept", "rows_excluded", "spikes")
    return {
        "raw": clean, "hourly": rollups.rollup_hourly(clean), "daily": daily,
        "excluded": checked.filter(~kept).drop("spike"), "gaps": sensors.observation_gaps(raw),
        "shares": dates.groupBy("station_id").agg(
            (F.sum("rows_excluded") / F.sum(F.col("rows_kept") + F.col("rows_excluded"))).alias("excluded_share")),
    }


def refresh_clean_weather_tables(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the clean tables, which readers see change together, and return the daily one."""
    location = location or scratch_location(spark, "clean")
    write_set(spark, clean_tables(cut_lineage(raw_table(spark, root))), location)
    return read_set(spark, location)["daily"]


def publish_catalog_tables(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publish the weather and sales tables by name; returns how many columns and rows a reader finds in each."""
    location, raw = location or scratch_location(spark, "published"), cut_lineage(raw_table(spark, root))
    tables = {"weather_raw": raw, "weather_hourly": rollups.rollup_hourly(raw), "weather_daily": rollups.rollup_daily(raw),
              "transformer_sales": read_table(spark, root, "transformer_sales")}
    found = None
    for name, df in tables.items():
        publish_table(df, name, location)
        read = read_published(spark, name)
        row = read.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(read.columns)).alias("column_count"), "row_count")
        found = row if found is None else found.union(row)
    return found


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Spells of rain per station, also across midnight."""
    return series.rain_events(raw_table(spark, root))


def interpolated_series(spark: SparkSession, root: str) -> DataFrame:
    """Every station's hourly temperature, filled in between neighbouring readings."""
    return series.interpolated_series(raw_table(spark, root))


def station_neighbour_check(spark: SparkSession, root: str, radius_km: float = 100, limit: float = 10) -> DataFrame:
    """Days on which stations can be compared with those around them, and whether they depart by more than ``limit`` F."""
    raw = cut_lineage(raw_table(spark, root))
    return places.neighbour_check(rollups.rollup_daily(raw), places.station_positions(raw), radius_km, limit)


def temperature_quantiles_by_period(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store a temperature summary per station and day, and answer months, quarters and years from those alone."""
    location = location or scratch_location(spark, "summaries")
    sketches.daily_summaries(raw_table(spark, root)).write.parquet(location)
    return sketches.calendar_quantiles(spark.read.parquet(location))
