"""The scheduled run over all sources: station files, airport reports and buoy text into one hourly table in SI units.

Storage layout below ``warehouse`` (plain Parquet):

* ``pws``, ``airports`` and ``buoys`` hold each source's own rows, with what
  is needed to tell which of two versions counts.
* ``observations`` is the unified table and ``hourly`` its hourly figures, both
  partitioned by ``source`` and UTC ``day``.
* ``runs`` logs every run.

A run takes what landed since the last complete one, however old its times,
and rewrites the days of each source that it touches.  After a failed run the
next one takes the same input again, which changes nothing that is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.times import utc_date
from stratus.operators.unified import hourly_observations, unified_observations
from stratus.plans.refresh import days_in, insert_by_date, read_raw
from stratus.schemas import BUOY_LINES, METAR_REPORTS, PWS_FILES, RAW_KEY
from stratus.session import cut_lineage, scratch_location
from stratus.sources import buoy, metar, pws
from stratus.sources.tables import append_table, overwrite_partitions, read_location, read_table
from stratus.streaming.jobs import ingest_buoy_batch, ingest_metar_batch

LANDED = {"pws_files": "landed_at", "metar_reports": "fetched_at", "buoy_lines": "landed_at"}
RUNS = ("run long, started_at timestamp, finished_at timestamp, landed_until timestamp, observations long, "
        "unreadable_files long, status string, error string")
Days = dict[str, list[dt.date]]


def read_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The log: times, rows written, unreadable files, status and error of every run."""
    stored = read_location(spark, f"{warehouse}/runs")
    return spark.createDataFrame([], RUNS) if stored is None else stored


def read_hourly(spark: SparkSession, warehouse: str) -> DataFrame:
    """The hourly table of all sources."""
    return spark.read.parquet(f"{warehouse}/hourly").drop("day")


def take_in(spark: SparkSession, landed: dict[str, DataFrame], run: int, warehouse: str) -> tuple[Days, int]:
    """Merge new input into each source's own table; returns the UTC days touched and how many files were unreadable."""
    files = cut_lineage(pws.files_and_observations(pws.with_few_bodies_a_file(landed["pws_files"])))
    counts = pws.count_statuses(files)
    local_days = days_in(files.select(F.to_date("local_time").alias("day")), "day")
    insert_by_date(spark, pws.observations_of(files), f"{warehouse}/pws", RAW_KEY, local_days)
    days = {"PWS": days_in(files.select(utc_date(F.col("utc_time")).alias("day")), "day"), "METAR": [], "BUOY": []}
    if not landed["metar_reports"].isEmpty():
        days["METAR"] = ingest_metar_batch(spark, landed["metar_reports"], run, f"{warehouse}/airports")
    if not landed["buoy_lines"].isEmpty():
        days["BUOY"] = ingest_buoy_batch(spark, landed["buoy_lines"], run, f"{warehouse}/buoys")
    return days, counts["unparseable"] + counts["error_body"]


def observations_on(spark: SparkSession, days: Days, registry: DataFrame, warehouse: str) -> DataFrame:
    """The unified observations of each source's ``days``, from the sources' own tables."""
    def stored(location: str, dates: list[dt.date], empty: DataFrame) -> DataFrame:
        found = read_location(spark, location)
        return empty if found is None else found.filter(F.col("obs_date").cast("date").isin(dates))

    no_files, no_reports, no_lines = (spark.createDataFrame([], s) for s in (PWS_FILES, METAR_REPORTS, BUOY_LINES))
    # A UTC day has readings of the local dates before and after it.
    around = sorted({d + dt.timedelta(days=k) for d in days["PWS"] for k in (-1, 0, 1)})
    raw = read_raw(spark, f"{warehouse}/pws")
    raw = pws.raw_observations(no_files) if raw is None else raw.filter(F.col("obs_date").isin(around))
    reports = stored(f"{warehouse}/airports", days["METAR"], metar.normalize_metar(no_reports))
    lines = stored(f"{warehouse}/buoys/mode_rows", days["BUOY"], buoy.typed_lines(no_lines, buoy.file_headers(no_lines)))
    rows = unified_observations(raw, reports, buoy.combine_modes(lines), registry).withColumn("day", utc_date(F.col("time_utc")))
    return rows.filter((F.col("source") != "PWS") | F.col("day").isin(days["PWS"]))


def refresh_sources(spark: SparkSession, landed: dict[str, DataFrame], registry: DataFrame, warehouse: str,
                    until: dt.datetime | None = None) -> None:
    """One run over the landing tables ``pws_files``, ``metar_reports`` and ``buoy_lines``.

    It takes what landed after the last complete run's ``until``, up to its
    own, which is the newest landing unless given.  Give an instant a little in
    the past where rows can appear some time after they say they landed.
    Stations keep the canonical keys that the registry had when their day was
    last written.
    """
    runs, started = read_runs(spark, warehouse), dt.datetime.now(dt.timezone.utc)
    as_text = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")  # exact, and free of the client's time zone
    number, since = runs.agg(F.count(F.lit(1)), as_text(F.max(F.when(F.col("status") == "complete", F.col("landed_until"))))).first()
    newest = [df.agg(F.max(c).alias("t")) for c, df in ((LANDED[n], landed[n]) for n in LANDED)]
    last = F.lit(until) if until else F.lit(
        newest[0].union(newest[1]).union(newest[2]).agg(as_text(F.max("t"))).first()[0])
    last, after = last.cast("timestamp"), F.lit(since).cast("timestamp")

    def new(column: str) -> Column:
        return (F.col(column) <= last) & (F.col(column) > after if since else F.lit(True))

    def log(observations: int, unreadable: int, status: str, error: str | None) -> None:
        row = (number, started, dt.datetime.now(dt.timezone.utc), None, observations, unreadable, status, error)
        append_table(spark.createDataFrame([row], RUNS).withColumn("landed_until", F.greatest(last, after)), f"{warehouse}/runs")

    try:
        days, unreadable = take_in(spark, {n: landed[n].filter(new(c)) for n, c in LANDED.items()}, number, warehouse)
        count = 0
        if any(days.values()):
            rows = cut_lineage(observations_on(spark, days, registry, warehouse))
            count = rows.count()
            overwrite_partitions(rows, f"{warehouse}/observations", ["source", "day"])
            overwrite_partitions(hourly_observations(rows).withColumn("day", utc_date(F.col("hour_utc"))),
                                 f"{warehouse}/hourly", ["source", "day"])
    except Exception as failure:
        log(0, 0, "failed", str(failure)[:1000])
        raise
    log(count, unreadable, "complete", None)


def refresh_all_sources(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring the hourly table of all sources up to date with what landed below ``root``, and return it."""
    warehouse = warehouse or scratch_location(spark, "all-sources")
    refresh_sources(spark, {n: read_table(spark, root, n) for n in LANDED}, read_table(spark, root, "station_registry"), warehouse)
    return read_hourly(spark, warehouse).select(
        "source", "station_id", "hour_utc", "canonical_key", "observations", "temp_avg_c", "temp_min_c", "temp_max_c",
        "dewpoint_avg_c", "humidity_avg", "wind_avg_mps", "gust_max_mps", "pressure_avg_hpa")
