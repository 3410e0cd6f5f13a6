"""Hourly wind directions, and hours that live readings cover before their history lands, on rows made up for the tests."""

import pytest

from stratus.operators import climate, conditions
from stratus.plans.conditions import store_hours
from tests.test_reports import at, raw_rows


@pytest.mark.parametrize("winds, direction", [
    ([(5.0, 350.0), (5.0, 10.0)], 0.0), ([(3.0, 0.0), (1.0, 90.0)], 18.4), ([(3.0, 360.0), (1.0, 450.0)], 18.4),
    ([(4.0, 90.0), (4.0, 270.0)], None), ([(0.0, 90.0)], None), ([(4.0, None), (None, 90.0)], None),
    ([(2.0, 359.99)], 0.0), ([(2.0, 200.0), (None, 10.0)], 200.0)])
def test_mean_direction_follows_the_vector_sum(spark, winds, direction):
    raw = raw_rows(spark, [dict(station_id="A", local_time=at(f"2024-05-01 10:{i:02}"), avg_wnd_spd=s, avg_wnd_dir=d, avg_wnd_gust=9.0 + i)
                           for i, (s, d) in enumerate(winds)])
    row = climate.hourly_wind(raw).first()
    assert (row.hour, row.wind_dir_deg, row.wind_gust_max) == (at("2024-05-01 10:00"), direction, 8.0 + len(winds))


def live(spark, *rows):
    return spark.createDataFrame(
        [(i, s, asked and at(asked), read and at(read), temp, None, 1.0, None, None, expired) for i, (s, asked, read, temp, expired) in enumerate(rows)],
        "request_id long, station_id string, requested_at timestamp, timestamp_local timestamp_ntz, temp double, humidity double, "
        "wind_speed double, wind_gust double, dew_point double, expired boolean")


def test_a_live_reading_counts_once_as_last_given(spark):
    got = conditions.live_hours(live(
        spark, ("A", "2024-05-01 10:05", "2024-05-01 10:00", 50.0, False), ("A", "2024-05-01 10:10", "2024-05-01 10:00", 52.0, False),
        ("A", "2024-05-01 10:35", "2024-05-01 10:30", 60.0, False), ("A", "2024-05-01 10:40", None, 99.0, False),
        ("A", "2024-05-01 10:45", "2024-05-01 10:40", 99.0, True), ("a", "2024-05-01 10:45", "2024-05-01 10:40", 1.0, False))).collect()
    assert sorted((r.station_id, r.temp_min, r.temp_avg, r.temp_max, r.humidity_avg, r.provisional) for r in got) == [
        ("A", 52.0, 56.0, 60.0, None, True), ("a", 1.0, 1.0, 1.0, None, True)]


def hours(spark, provisional, *rows):
    return spark.createDataFrame([(s, at(h), t, None, None, None, None, None, None, provisional) for s, h, t in rows],
                                 "station_id string, hour timestamp_ntz, temp_avg double, temp_min double, temp_max double, humidity_avg double, "
                                 "wind_speed_avg double, wind_gust_max double, dew_point_avg double, provisional boolean")


def test_history_replaces_provisional_hours_for_good(spark, tmp_path):
    table = str(tmp_path / "hours")
    store_hours(spark, hours(spark, True, ("A", "2024-05-01 10:00", 1.0), ("A", "2024-05-01 11:00", 2.0), ("A", "2024-06-01 10:00", 3.0)), table)
    store_hours(spark, hours(spark, False, ("A", "2024-05-01 10:00", None), ("A", "2024-05-01 09:00", 5.0)), table)
    store_hours(spark, hours(spark, True, ("A", "2024-05-01 10:00", 7.0), ("A", "2024-05-01 11:00", 8.0)), table)
    got = {r.hour: (r.temp_avg, r.provisional) for r in spark.read.parquet(table).collect()}
    assert got == {at("2024-05-01 09:00"): (5.0, False), at("2024-05-01 10:00"): (None, False),
                   at("2024-05-01 11:00"): (8.0, True), at("2024-06-01 10:00"): (3.0, True)}
