"""Reports and loaders on rows written out here, with the expected figures.  All values are made up for the tests."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import climate, conditions, quality, rollups, sales
from stratus.plans import marine
from stratus.schemas import METAR_REPORTS, PWS_FILES, RAW_COLUMNS, RAW_TYPES, TRANSFORMER_SALES
from stratus.sources import current, flat_days, pws

at = dt.datetime.fromisoformat


def raw_rows(spark, rows):
    schema = T.StructType([T.StructField(c, RAW_TYPES[c]) for c in RAW_COLUMNS])
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], schema)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_values_on_a_bound_are_inside(spark):
    rows = [dict(station_id="A", local_time=at(f"2024-05-01 0{i}:00"), avg_humidity=h, avg_wnd_spd=w, avg_temp=70.0)
            for i, (h, w) in enumerate([(0.0, -1.0), (100.0, 0.0), (101.0, 900.0), (None, None)])]
    got = {tuple(r) for r in quality.range_checks(raw_rows(spark, rows)).collect()}
    day = dt.date(2024, 5, 1)
    assert got == {("A", day, "avg_humidity", 3, 0, 1), ("A", day, "avg_wnd_spd", 3, 1, 0)}


def test_daily_means_of_hours_differ_when_hours_are_uneven(spark):
    rows = [dict(station_id="A", local_time=at(f"2024-05-01 01:{m}0"), avg_temp=10.0, avg_humidity=5.0) for m in range(3)]
    rows.append(dict(station_id="A", local_time=at("2024-05-01 02:00"), avg_temp=30.0, avg_humidity=5.0))
    raw = raw_rows(spark, rows)
    got = rollups.compare_daily(rollups.daily_from_hourly(rollups.rollup_hourly(raw)), rollups.rollup_daily(raw)).collect()
    assert [(r.temp_avg, r.temp_low, r.temp_high, r.humidity_avg, r.differs) for r in got] == [(20.0, 10.0, 30.0, 5.0, ["temp_avg"])]


def test_month_takes_rain_from_running_totals_and_first_dates_of_extremes(spark):
    rows = [("2024-05-01 01:00", 50.0, 0.0), ("2024-05-01 02:00", 60.0, 0.1), ("2024-05-01 03:00", 55.0, 0.3),
            ("2024-05-02 01:00", 60.0, 0.0), ("2024-05-02 02:00", 50.0, 0.2), ("2024-06-01 00:00", None, None)]
    may, june = climate.monthly_summary(raw_rows(spark, [
        dict(station_id="A", local_time=at(t), avg_temp=temp, total_precip=rain) for t, temp, rain in rows])).orderBy("month").collect()
    first = dt.date(2024, 5, 1)
    assert (may.month, may.days, may.temp_mean, may.temp_mean_high) == (first, 2, 55.0, 60.0)
    assert (may.temp_max, may.temp_max_date, may.temp_min, may.temp_min_date) == (60.0, first, 50.0, first)
    assert (may.rainfall, may.rain_days) == (0.5, 2)
    assert (june.days, june.temp_max, june.temp_max_date, june.rainfall, june.rain_days) == (1, None, None, None, 0)


def test_audit_counts_each_observation_once(spark):
    def body(*times):
        return json.dumps({"observations": [{"stationID": "A", "obsTimeLocal": t} for t in times]})

    noon, one = "2024-05-01 12:00:00", "2024-05-01 13:00:00"
    files = [("landing/r1/a/x.json", body(noon, one, None)), ("landing/r2/a/x.json", body(one, noon)),
             ("landing/r2/a/y.json", '{"observations": []}'), ("landing/r2/a/z.json", "{"), ("stray.json", '{"error": 1}')]
    table = frame(spark, PWS_FILES, [dict(file_id=i, file_path=p, station_alias="a", landed_at=at(f"2024-05-02 0{i}:00"), body=b)
                                     for i, (p, b) in enumerate(files)])
    got = {r.run: tuple(r)[1:7] for r in pws.run_audit(table).collect()}
    # files, failed files, observations, inserted, repeated, without key
    assert got == {"r1": (1, 0, 3, 2, 0, 1), "r2": (3, 1, 2, 0, 2, 0), None: (1, 1, 0, 0, 0, 0)}


def test_sales_inserted_twice_count_once_and_a_gap_is_zero(spark):
    def sale(order, day, total, kind="X"):
        return dict(order_id=order, sale_timestamp=at(f"{day} 10:00"), sale_date=dt.date.fromisoformat(day), sales_rep="r",
                    region="N", product_type=kind, units_sold=2, unit_price=Decimal(1), total_sale=Decimal(total))

    rows = [sale(1, "2024-01-05", 100), sale(1, "2024-01-05", 100), sale(2, "2024-03-05", 60), sale(2, "2024-03-06", 20, "Y")]
    got = {(r.month.month, r.product_type): (r.orders, r.units, r.revenue, r.revenue_change, r.share_of_month)
           for r in sales.monthly_report(frame(spark, TRANSFORMER_SALES, rows)).collect()}
    assert got == {(1, "X"): (1, 2, 100, 100, 1.0), (3, "X"): (1, 2, 60, 60, 0.75), (3, "Y"): (1, 2, 20, 20, 0.25)}


def test_expired_request_shows_the_latest_earlier_observation(spark):
    raw = raw_rows(spark, [
        dict(station_id="KA1", local_time=at("2024-05-01 01:00"), utc_time=at("2024-05-01 08:00"), avg_temp=50.0),
        dict(station_id="KA1", local_time=at("2024-05-03 01:00"), utc_time=at("2024-05-03 08:00"), avg_temp=60.0),
        dict(station_id="KB2", local_time=at("2024-05-01 01:00"), utc_time=at("2024-05-01 08:00"), avg_temp=70.0)])
    live = json.dumps({"observations": [{"stationID": "KB2", "imperial": {"temp": 71.0}}]})
    asked = spark.createDataFrame(
        [(1, " ka1\t", at("2024-05-03 07:59"), ""), (2, "KA1", at("2024-05-03 08:00"), ""), (3, "KB2", at("2024-05-09 08:00"), live),
         (4, "KA1", at("2024-04-30 00:00"), ""), (5, "nowhere", at("2024-05-09 08:00"), "")],
        "request_id long, station_id string, requested_at timestamp, body string")
    got = {r.request_id: (r.station_id, r.temp, r.expired, r.fallback)
           for r in conditions.with_stored_fallback(current.current_conditions(asked), raw).collect()}
    assert got == {1: ("KA1", 50.0, True, True), 2: ("KA1", 60.0, True, True), 3: ("KB2", 71.0, False, False),
                   4: ("KA1", None, True, False), 5: ("nowhere", None, True, False)}


def test_airport_load_replaces_matched_rows_and_repeats_without_effect(spark, tmp_path):
    def reports(*rows):
        return frame(spark, METAR_REPORTS, [dict(report_id=i, fetched_at=at("2024-05-01 00:00"), icaoId="KSEA", dateTime=t, tempC=c)
                                            for i, (t, c) in enumerate(rows)])

    location = str(tmp_path / "airports")
    marine.load_airport_reports_into(spark, reports(("2024-05-01T00:00:00Z", 5.0), ("2024-05-02T00:00:00Z", 6.0)), location, "2024-06-01")
    for _ in range(2):
        marine.load_airport_reports_into(spark, reports(("2024-05-02T00:00:00Z", None), ("2024-05-02T01:00:00Z", 7.0)),
                                         location, "2024-07-01")
        marine.load_airport_reports_into(spark, reports(), location, "2024-08-01")
        stored = spark.read.parquet(location).orderBy("time_utc").select("temp_c", F.month("ingested_at")).collect()
        assert [tuple(r) for r in stored] == [(5.0, 6), (None, 7), (7.0, 7)]


def test_buoy_status_counts_every_stored_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = marine.buoy_air_table_freshness(spark, root).collect()
    air = [r for r in got if r.table_name == "pacific_ocean_air"]
    assert sum(r.row_count for r in air) == marine.load_buoy_tables(spark, root).count()
    assert {r.table_name for r in got} == {"pacific_ocean_air", "pacific_ocean_water"}


def test_day_files_need_their_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        flat_days.read_station_days(spark, str(tmp_path / "none"), ["A"], "2024-05-01")
    assert flat_days.read_station_days(spark, str(tmp_path), ["A"], "2024-05-01").count() == 0
