"""Correcting, cleaning and publishing stored tables, and comparing stations, on rows made up for the tests."""

import datetime as dt
import json
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from stratus.operators import revisions, rollups, series, sketches
from stratus.plans import refresh, upkeep, weather
from stratus.schemas import PWS_FILES, RAW_COLUMNS
from stratus.sources.catalog import publish_table, read_published
from stratus.sources.versions import read_set, write_set
from tests.test_reports import at, frame, raw_rows


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def reading(local, temp, utc_time=None, station="A"):
    return {"stationID": station, "obsTimeLocal": f"2024-{local}:00", "obsTimeUtc": f"2024-{utc_time or local}:00Z".replace(" ", "T"),
            "imperial": {"tempAvg": temp}}


def landed(spark, *files):
    rows = [dict(file_id=i, file_path=f"landing/r/{i}.json", station_alias="a", chunk_start=dt.date(2024, 1, 1),
                 chunk_end=dt.date(2024, 1, 31), landed_at=utc(when), body=json.dumps({"observations": found}))
            for i, (when, found) in enumerate(files)]
    return frame(spark, PWS_FILES, rows)


def test_revised_values_reach_all_tables_once(spark, tmp_path):
    files = landed(
        spark, ("2024-06-01", [reading("05-01 10:00", 50.0), reading("05-01 10:30", 60.0), reading("05-02 10:00", 70.0),
                               reading("05-03 09:00", 10.0)]),
        ("2024-06-02", [reading("05-01 10:00", 55.0), reading("05-02 10:00", 71.0), reading("05-03 09:00", None)]),
        ("2024-06-03", [reading("05-02 10:00", 70.0),  # revised back
                        reading("05-01 10:30", 99.0, "05-01 11:30")]))  # the repeated hour in autumn is no revision
    warehouse = str(tmp_path)
    weather.store_files(spark, files, warehouse)
    got = {(r.local_time, *r.changed, r.revised_at.day) for r in upkeep.revise_tables(spark, files, warehouse).collect()}
    assert got == {(at("2024-05-01 10:00"), "avg_temp", 2), (at("2024-05-03 09:00"), "avg_temp", 2)}
    where = refresh.table_locations(warehouse)
    raw = refresh.read_raw(spark, where["raw"])
    assert {r.local_time: r.avg_temp for r in raw.collect()} == {
        at("2024-05-01 10:00"): 55.0, at("2024-05-01 10:30"): 60.0, at("2024-05-02 10:00"): 70.0, at("2024-05-03 09:00"): None}
    for table, read, rollup in (("hourly", refresh.read_hourly, rollups.rollup_hourly), ("daily", refresh.read_daily, rollups.rollup_daily)):
        stored = read(spark, where[table])
        whole = rollup(raw).select(*stored.columns)
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    assert upkeep.revise_tables(spark, files, warehouse).isEmpty()


def test_columns_are_compared_one_by_one(spark):
    stored = raw_rows(spark, [dict(station_id="A", local_time=at("2024-05-01 10:00"), avg_temp=1.0, uv_max=None, tz="x")])
    newest = raw_rows(spark, [dict(station_id="A", local_time=at("2024-05-01 10:00"), avg_temp=None, uv_max=2.0, tz="x")]) \
        .select("station_id", "local_time", "utc_time", F.struct(*RAW_COLUMNS).alias("newest"))
    assert revisions.find_revisions(stored, newest).first().changed == ["avg_temp", "uv_max"]


def test_rain_goes_on_across_midnight_and_dips_count_once(spark):
    rows = [("A", "05-01 23:00", 0.2), ("A", "05-01 23:30", 0.3), ("A", "05-02 00:30", 0.1), ("A", "05-02 01:00", -9.0),
            ("A", "05-02 02:00", 0.05), ("A", "05-02 03:00", 0.1), ("A", "05-02 06:30", 0.3), ("B", "05-01 00:00", 0.0), ("B", "05-01 01:00", None)]
    raw = raw_rows(spark, [dict(station_id=s, local_time=at(f"2024-{t}"), utc_time=utc(f"2024-{t}"), total_precip=p) for s, t, p in rows])
    got = [(r.started_at.strftime("%d %H:%M"), r.ended_at.strftime("%d %H:%M"), round(r.amount, 6))
           for r in series.rain_events(raw).orderBy("started_at").collect()]
    assert got == [("01 23:00", "02 00:30", 0.4), ("02 06:30", "02 06:30", 0.2)]  # exactly six hours are a new spell


def test_grid_lies_between_readings_and_ignores_daylight_saving(spark):
    # Local time jumps from 02:00 to 03:00 on this day.
    rows = [("A", "08:00", "03-10 00:50", 50.0), ("A", "08:30", "03-10 01:20", 56.0), ("A", "11:00", "03-10 04:00", 60.0),
            ("A", "11:05", "03-10 05:00", 62.0), ("B", "01:00", "03-10 02:00", 7.0), ("B", "02:00", "03-10 02:00", 9.0)]
    raw = raw_rows(spark, [dict(station_id=s, local_time=at(f"2024-03-10 {t}"), utc_time=utc(f"2024-{u}"), avg_temp=v) for s, t, u, v in rows])
    got = [(r.station_id, r.time_utc.hour, r.value) for r in series.interpolated_series(raw).orderBy("station_id", "time_utc").collect()]
    assert got == [("A", 1, 52.0), ("A", 2, None), ("A", 3, None), ("A", 4, 60.0), ("A", 5, 62.0), ("B", 2, 7.0)]


def test_quantiles_from_summaries_keep_their_error(spark):
    rng = random.Random(9)
    rows = [dict(station_id="A", local_time=at("2024-01-01") + dt.timedelta(minutes=20 * i), avg_temp=rng.gauss(50, 15)) for i in range(9000)]
    summaries = sketches.daily_summaries(raw_rows(spark, rows)).cache()
    got = sketches.calendar_quantiles(summaries).collect()
    assert sum(r.readings for r in got if r.period == "month") == sum(r.readings for r in got if r.period == "year") == 9000
    fortnight = sketches.combined_quantiles(summaries.filter("date < '2024-01-15'")).first()
    for r, days in [*((r, None) for r in got if r.period == "year"), (fortnight, 14)]:
        values = [x["avg_temp"] for x in rows if days is None or x["local_time"] < at("2024-01-15")]
        assert r.readings == len(values)
        for name, q in sketches.QUANTILES.items():
            below, upto = statistics.mean(v < r[name] for v in values), statistics.mean(v <= r[name] for v in values)
            assert below <= q + 0.02 and upto >= q - 0.02


def test_clean_tables_leave_out_invalid_and_stuck_readings(spark):
    def row(day, hour, **values):
        return dict(station_id="A", local_time=at(f"2024-05-0{day} {hour:02}:00"), utc_time=utc(f"2024-05-0{day} {hour:02}:00"), **values)

    stuck = [row(1, h, avg_temp=50.0, avg_humidity=44.0) for h in range(12)]
    rest = [row(1, 12, avg_temp=60.0, avg_humidity=45.0), row(1, 13, avg_temp=99.0, avg_humidity=46.0),
            row(1, 14, avg_temp=62.0, avg_humidity=45.0), row(2, 1, avg_temp=-70.0, avg_humidity=50.0), row(3, 1, avg_temp=1.0)]
    tables = upkeep.clean_tables(raw_rows(spark, stuck + rest))
    daily = {r.date.day: r for r in tables["daily"].collect()}
    assert [(daily[d].rows_kept, daily[d].rows_excluded, daily[d].spikes, daily[d].temp_high, daily[d].precip_total) for d in (1, 2, 3)] == [
        (3, 12, 1, 99.0, 0.0), (0, 1, 0, None, None), (1, 0, 0, 1.0, 0.0)]
    reasons = {r.local_time.day: r.reasons for r in tables["excluded"].collect()}
    assert reasons == {1: ["stuck_humidity"], 2: ["temp_range"]} and tables["raw"].count() == 4
    assert tables["shares"].first().excluded_share == 13 / 17 and tables["gaps"].count() == 2


def test_readers_see_a_set_of_tables_change_together(spark, tmp_path):
    def fail(row):
        raise RuntimeError("stopped for the test")

    one, two = spark.range(1), spark.range(2)
    assert read_set(spark, str(tmp_path)) == {}
    write_set(spark, {"a": one, "b": one}, str(tmp_path))
    with pytest.raises(Exception):
        write_set(spark, {"a": two, "b": two.select(F.udf(fail, "long")("id").alias("id"))}, str(tmp_path))
    assert {n: df.count() for n, df in read_set(spark, str(tmp_path)).items()} == {"a": 1, "b": 1}
    write_set(spark, {"a": two, "b": two}, str(tmp_path))
    assert {n: df.count() for n, df in read_set(spark, str(tmp_path)).items()} == {"a": 2, "b": 2}


def test_publishing_again_replaces_rows_and_columns(spark, tmp_path):
    name = "published_for_the_test"
    for df in (spark.range(3), spark.range(5), spark.range(2).withColumn("local", F.lit("2024-01-01").cast("timestamp_ntz"))):
        publish_table(df, name, str(tmp_path))
        got = read_published(spark, name)
        assert got.dtypes == df.dtypes and sorted(got.collect()) == sorted(df.collect())
    assert read_published(spark, name, ["id"]).columns == ["id"]
    spark.sql(f"DROP TABLE {name}")


def test_published_tables_equal_what_was_built(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        got = {r.table_name: (r.column_count, r.row_count) for r in upkeep.publish_catalog_tables(spark, root, str(tmp_path)).collect()}
        tables = {"weather_raw": weather.raw_table, "weather_hourly": weather.hourly_table, "weather_daily": weather.daily_table}
        whole = {n: f(spark, root) for n, f in tables.items()} | {"transformer_sales": spark.read.parquet(f"{root}/transformer_sales.parquet")}
        assert got == {n: (len(df.columns), df.count()) for n, df in whole.items()}
