"""Jobs that stop halfway: after another run the stored tables equal a full recompute.  Also alerts and odd bodies."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratus.functions.times import parse_instant_text
from stratus.operators import quality, serving
from stratus.plans import refresh, weather
from stratus.sources import pws


@pytest.mark.parametrize("step", [0, 1])
def test_refresh_completes_after_a_crash(spark, data_dir, tmp_path, monkeypatch, step):
    """Stops after the raw append (0), or between the hourly and the daily table (1)."""
    root, warehouse, done = os.path.join(data_dir, "sf0.001"), str(tmp_path), []
    write = refresh.overwrite_partitions

    def fail(*args):
        if len(done) == step:
            raise RuntimeError("stopped for the test")
        done.append(write(*args))

    monkeypatch.setattr(refresh, "overwrite_partitions", fail)
    with pytest.raises(RuntimeError):
        refresh.refresh_tables(spark, f"{root}/pws_files.parquet", warehouse)
    monkeypatch.setattr(refresh, "overwrite_partitions", write)
    refresh.refresh_tables(spark, f"{root}/pws_files.parquet", warehouse)
    where = refresh.table_locations(warehouse)
    for stored, whole in ((refresh.read_hourly(spark, where["hourly"]), weather.hourly_table(spark, root)),
                          (refresh.read_daily(spark, where["daily"]), weather.daily_table(spark, root))):
        whole = whole.select(*stored.columns)
        assert stored.count() == whole.count() > 0
        keys = stored.columns[:2]
        assert stored.select(keys).exceptAll(whole.select(keys)).isEmpty()


def test_a_rollup_reads_only_touched_days(spark, tmp_path):
    rows = spark.range(40).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("obs_date"))
    rows.withColumn("x", F.lit(1)).write.partitionBy("obs_date").parquet(str(tmp_path / "days"))
    table = spark.read.parquet(str(tmp_path / "days"))
    days = refresh.days_in(rows.limit(1), "obs_date")
    plan = table.filter(F.col("obs_date").isin(days))._jdf.queryExecution().executedPlan().toString()
    assert days == [dt.date(2024, 1, 1)] and "PartitionFilters: [isnotnull(obs_date" in plan


def test_text_after_a_document_makes_a_file_unreadable(spark):
    good = '{"observations":[]}'
    bodies = [good, good + "\n ", good + " x", good + good, good + "," + good, good[:-1], "", '{"error": 1}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r.status for r in pws.parse_landed_files(rows).orderBy("i").collect()]
    assert got == ["empty", "empty"] + ["unparseable"] * 5 + ["error_body"]


def test_long_digit_strings_are_seconds(spark):
    rows = spark.createDataFrame([("0001719792000",), ("9" * 30,), ("9223372036855",)], "t string")
    got = [r[0] for r in rows.select(F.unix_seconds(parse_instant_text(F.col("t")))).collect()]
    assert got == [1719792000, None, None]


def test_stale_stations(spark):
    rows = spark.sql("""SELECT s AS station_id, CAST(t AS timestamp) AS utc_time FROM VALUES
        ('on time', '2024-06-30 20:00:00Z'), ('late', '2024-06-30 19:59:30Z'), ('late', '2024-06-01 00:00:00Z'),
        ('later seen', '2024-06-29 00:00:00Z'), ('later seen', '2024-07-01 00:00:01Z'), ('never', NULL),
        ('future', '2024-08-01 00:00:00Z') AS v(s, t)""")
    got = {r.station_id: r.age_minutes for r in quality.stale_stations(rows, "2024-07-01 00:00:00Z", 240).collect()}
    assert got == {"late": 240, "later seen": 2880}


def test_display_columns_keep_their_order_and_may_be_missing(spark):
    df = spark.sql("SELECT 1 AS pressure_avg, 2 AS uv_max, 3 AS temp_avg, 'a' AS station_id, 5 AS heatindex_avg")
    assert serving.select_display_columns(df).columns == ["station_id", "temp_avg", "heatindex_avg", "pressure_avg"]
