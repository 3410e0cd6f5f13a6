"""Loaders for the older raw layouts: one-day files and flat per-station day files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.refresh import days_in, insert_by_date
from stratus.schemas import DAY_FILE_FIELDS
from stratus.session import cut_lineage, scratch_location
from stratus.sources import pws
from stratus.sources.tables import read_table

DAY_KEY = ["station_id", "local_time"]


def load_day_files_into(spark: SparkSession, files: DataFrame, location: str) -> int:
    """Project landed history files to the day layout and insert new keys only; returns how many."""
    batch = cut_lineage(pws.day_file_rows(files))
    days = days_in(batch.select(F.to_date("local_time").alias("day")), "day")
    return insert_by_date(spark, batch, location, DAY_KEY, days).count()


def load_day_files(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load every landed file into a fresh day table (twice: the rerun adds nothing)."""
    location = location or scratch_location(spark, "day-table")
    files = pws.with_few_bodies_a_file(read_table(spark, root, "pws_files"))
    load_day_files_into(spark, files, location)
    load_day_files_into(spark, files, location)
    cols = [n for _, n, _ in DAY_FILE_FIELDS]
    return spark.read.parquet(location).select(*cols)
