"""Jobs that change stored tables: what the tables hold afterwards, by values written out here."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from stratus.plans import maintenance, refresh, sales, weather
from stratus.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, RAW_COLUMNS
from stratus.session import executor_count
from stratus.sources import pws

NOON, DAY = dt.datetime(2024, 5, 1, 12), dt.date(2024, 5, 1)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def with_columns(spark, rows, schema, columns, like):
    """Rows with null in all columns that they lack, typed as in ``like``."""
    df = spark.createDataFrame(rows, schema)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(like.schema[c].dataType).alias(c) for c in columns])


def small_warehouse(spark, root, folder):
    """Two stations with one row each in hourly and daily; the second one's time columns have other values.  No raw table."""
    at = refresh.table_locations(folder)
    hours = [("A", NOON, None, DAY), ("B", NOON, NOON + dt.timedelta(minutes=5), DAY)]
    with_columns(spark, hours, "station_id string, hour timestamp_ntz, local_time timestamp_ntz, day date", HOURLY_COLUMNS,
                 weather.hourly_table(spark, root)).write.partitionBy("day").parquet(at["hourly"])
    days = [("A", DAY, None, None), ("B", DAY, NOON, DAY)]
    with_columns(spark, days, "station_id string, date date, local_time timestamp_ntz, day date", DAILY_COLUMNS,
                 weather.daily_table(spark, root)).write.partitionBy("day").parquet(at["daily"])


def test_backfill_fills_only_nulls(spark, root, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    small_warehouse(spark, root, old)
    maintenance.backfill_times_of(spark, old, new)
    tables = maintenance.stored_tables(spark, new)
    assert tables["raw"] is None
    assert {(r.station_id, r.local_time, r.day) for r in tables["hourly"].collect()} == {
        ("A", NOON, DAY), ("B", NOON + dt.timedelta(minutes=5), DAY)}
    assert {(r.station_id, r.local_time, r.day) for r in tables["daily"].collect()} == {
        ("A", dt.datetime(2024, 5, 1), DAY), ("B", NOON, DAY)}


def test_delete_reaches_every_table_that_exists(spark, root, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    small_warehouse(spark, root, old)
    maintenance.delete_stations_from(spark, old, new, ["A", "not there"])
    tables = maintenance.stored_tables(spark, new)
    assert tables["raw"] is None
    assert [[r.station_id for r in tables[name].collect()] for name in ("hourly", "daily")] == [["B"], ["B"]]


def test_clean_and_quarantine_hold_all_rows(spark, root, tmp_path):
    bad = weather.validate_raw_observations(spark, root, str(tmp_path / "out"))
    clean = spark.read.parquet(str(tmp_path / "out" / "clean"))
    assert clean.columns == RAW_COLUMNS and bad.count() > 0
    assert clean.count() + bad.count() == weather.raw_table(spark, root).count()


def test_appended_sales_join_the_stored_ones(spark, root, tmp_path):
    location = str(tmp_path / "sales")
    stored = sales.sales_table(spark, root).limit(3).withColumn("order_id", F.lit(7).cast("long"))
    stored.write.parquet(location)
    files = {f.name for f in (tmp_path / "sales").glob("part*")}
    got = sales.append_to_sales(spark, sales.sales_table(spark, root).limit(4), location)
    assert sorted(r.order_id for r in got.collect()) == [8, 9, 10, 11]
    assert sorted(r.order_id for r in spark.read.parquet(location).collect()) == [7, 7, 7, 8, 9, 10, 11]
    assert files < {f.name for f in (tmp_path / "sales").glob("part*")}


def test_storing_files_copies_their_rows_once(spark, root, tmp_path, monkeypatch):
    """The rows are at a checkpoint already; only those that are new are kept once more."""
    cut, copied = refresh.cut_lineage, []
    monkeypatch.setattr(refresh, "cut_lineage", lambda df: copied.append(df) or cut(df))
    monkeypatch.setattr(refresh, "refresh_rollups", lambda *args: None)
    weather.store_files(spark, weather.landed_files(spark, root), str(tmp_path))
    assert len(copied) == 1
    assert refresh.read_raw(spark, refresh.table_locations(str(tmp_path))["raw"]).count() == copied[0].count()


def test_many_bodies_are_stored_anew_by_one_task_an_executor(spark):
    """A row group's bodies can fill much of an executor's memory, so its tasks mustn't read several at once."""
    files = spark.range(0, 300, 1, 12).select(F.col("id").alias("file_id"), F.concat(F.lit("body "), "id").alias("body"))
    stored = pws.with_few_bodies_a_file(files)
    tasks = {re.search(r"part-(\d+)-", path)[1] for path in stored.inputFiles()}
    assert len(tasks) <= executor_count(spark) < 12
    assert sorted(map(tuple, stored.collect())) == [(i, f"body {i}") for i in range(300)]


def test_storing_many_bodies_reads_them_twice_at_most(spark):
    """Each pass decompresses all bodies, whichever of them it keeps, and has files of its own."""
    files = spark.range(300).select(F.col("id").alias("file_id"), F.concat(F.lit("body "), "id").alias("body"))
    passes = {re.search(r"part-\d+-(.{36})", path)[1] for path in pws.with_few_bodies_a_file(files).inputFiles()}
    assert len(passes) <= 2
