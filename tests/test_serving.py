"""Serving queries and the older day-file path on rows made up for the tests, with the expected values written out."""

import os

from pyspark.sql import functions as F

from stratus.operators import quality, rollups, serving
from stratus.plans import loaders
from tests.test_reports import at, raw_rows
from tests.test_upkeep import landed, reading


def test_series_are_aligned_by_time(spark):
    rows = [("A", "10-14 09:10", 50.0), ("A", "10-14 09:40", 60.0), ("B", "10-14 09:00", 1.0), ("B", "10-15 11:00", 2.0),
            ("C", "10-14 09:00", 9.0), ("A", "10-13 08:00", 7.0)]
    raw = raw_rows(spark, [dict(station_id=s, local_time=at(f"2024-{t}"), avg_temp=v) for s, t, v in rows])
    hourly, daily = rollups.rollup_hourly(raw), rollups.rollup_daily(raw)
    got = serving.series_by_station(hourly, daily, ["B", "A", "B", "none"], "1d", "temp_avg", "2024-10-15 08:30:00")
    assert got.columns == ["ts", "B", "A", "none"]
    assert [tuple(r)[1:] for r in got.filter("ts < '2024-10-15 09'").collect()] == [(1.0, 55.0, None)]
    days = serving.series_by_station(hourly, daily, ["A", "B"], "30d", "temp_high",
                                     "2024-10-15 12:00:00").collect()
    assert [tuple(r)[1:] for r in days] == [(7.0, None), (60.0, 1.0), (None, 2.0)]


def test_profile_names_the_first_example_in_key_order(spark):
    df = spark.createDataFrame([(2, "b", None), (1, None, None), (3, "a", None)], "k int, v string, empty double")
    got = [tuple(r) for r in quality.profile_columns(df, ["k"]).collect()]
    assert got == [("k", "int", 3, "1"), ("v", "string", 2, "b"), ("empty", "double", 0, None)]


def test_basic_rollup_values(spark):
    rows = [("A", "10:05", 1.0, 10.0, None, 0.5), ("A", "10:55", 3.0, None, None, 0.25), ("A", "11:00", 8.0, 1.0, 2.0, None)]
    obs = spark.createDataFrame([(s, at(f"2024-05-01 {t}"), *v) for s, t, *v in rows],
                                "station_id string, local_time timestamp_ntz, temp double, humidity double, wind_speed double, precipRate double")
    got = [tuple(r) for r in rollups.rollup_basic(obs).orderBy("hour").collect()]
    assert got == [("A", at("2024-05-01 10:00"), 2.0, 1.0, 3.0, 10.0, 10.0, 10.0, None, None, None, 0.75),
                   ("A", at("2024-05-01 11:00"), 8.0, 8.0, 8.0, 1.0, 1.0, 1.0, 2.0, 2.0, 2.0, 0.0)]
    assert rollups.rollup_basic(obs, "daily").first().temp_mean == 4.0


def test_a_later_batch_reads_only_its_own_days(spark, tmp_path, monkeypatch):
    table, seen = str(tmp_path / "days"), []
    first = landed(spark, ("2024-06-01", [reading(f"05-{d:02} 10:00", float(d)) for d in range(1, 25)]))
    assert loaders.load_day_files_into(spark, first, table) == 24
    join = type(first).join

    def watched(self, other, *args):
        if "obs_date" in other.columns:
            seen.append(other.select(F.input_file_name()).distinct().count())
        return join(self, other, *args)

    monkeypatch.setattr(type(first), "join", watched)
    again = landed(spark, ("2024-06-02", [reading("05-03 10:00", 9.0), reading("05-03 11:00", 8.0)]))
    assert loaders.load_day_files_into(spark, again, table) == 1
    assert seen == [1] and len(os.listdir(table)) >= 24
