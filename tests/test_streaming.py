"""Streaming jobs: final tables equal batch results, replays and restarts change nothing."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.operators import rollups
from stratus.plans import refresh, weather

UTC = dt.timezone.utc


def fresh(name):
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def land(df, folder, order, pieces):
    """Append ``df`` to ``folder`` as ``pieces`` files in ``order``."""
    rows = df.orderBy(*order).withColumn("_i", F.monotonically_increasing_id())
    ranked = rows.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("_i")))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_i", "_piece").coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _file(file_id, landed, station, local, temp):
    # Made-up landed history file for the test.
    body = json.dumps({"observations": [{"stationID": station, "obsTimeLocal": local, "imperial": {"tempAvg": temp}}]})
    return (file_id, f"landing/r{file_id}/a/{station}_{file_id}.json", "a", dt.date(2024, 1, 1), dt.date(2024, 1, 1),
            landed, body)


def test_refresh_job_twice_changes_nothing(spark, root):
    warehouse = fresh("wh")
    landing = os.path.join(root, "pws_files.parquet")
    first = refresh.refresh_tables(spark, landing, warehouse)
    loc = refresh.table_locations(warehouse)
    snap = [rows_of(refresh.read_raw(spark, loc["raw"])), rows_of(refresh.read_hourly(spark, loc["hourly"])),
            rows_of(refresh.read_daily(spark, loc["daily"]))]
    second = refresh.refresh_tables(spark, landing, warehouse)
    assert first.new_raw_rows > 0 and second.new_raw_rows == 0 and second.files == 0
    assert snap == [rows_of(refresh.read_raw(spark, loc["raw"])), rows_of(refresh.read_hourly(spark, loc["hourly"])),
                    rows_of(refresh.read_daily(spark, loc["daily"]))]
    assert rows_of(refresh.read_hourly(spark, loc["hourly"])) == rows_of(rollups.rollup_hourly(weather.raw_table(spark, root)))
