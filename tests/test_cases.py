"""Hand-checked cases on small rows built here (all values are made up for the tests)."""

import datetime as dt
import decimal
import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.moisture import dew_point, relative_humidity
from stratus.functions.times import full_year, parse_instant_text, utc_timestamp_from_parts
from stratus.operators import chunks, conditions, keyed, marine, registry, rollups, sales, serving
from stratus.schemas import (BUOY_LINES, PWS_CURRENT, PWS_FILES, RAW_COLUMNS, RAW_TYPES,
                             STATION_REGISTRY, TRANSFORMER_SALES)
from stratus.sources import buoy, current, pws

RAW_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c]) for c in RAW_COLUMNS])
UTC = dt.timezone.utc


def raw_rows(spark, rows):
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_hourly_rollup_skips_nulls_and_sums_precip_to_zero(spark):
    rows = [dict(station_id="S1", local_time=ts("2024-05-01 10:05:00"), avg_temp=50.0, pressure_trend=0.25),
            dict(station_id="S1", local_time=ts("2024-05-01 10:25:00"), avg_temp=54.0, pressure_trend=0.75),
            dict(station_id="S1", local_time=ts("2024-05-01 10:45:00"), avg_temp=None)]
    out = rollups.rollup_hourly(raw_rows(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.temp_avg, r.temp_min, r.temp_max) == (52.0, 50.0, 54.0)
    assert r.precip_total == 0.0 and r.pressure_avg == 0.5 and r.pressure_trend == 0.5
    assert r.hour == ts("2024-05-01 10:00:00") and r.local_time == r.hour and r.day == dt.date(2024, 5, 1)


def test_daily_mean_is_from_raw_rows_and_summary_mean_is_of_hourly_means(spark):
    rows = [dict(station_id="S1", local_time=ts(f"2024-05-01 01:{m:02d}:00"), avg_temp=10.0) for m in (0, 20, 40)]
    rows.append(dict(station_id="S1", local_time=ts("2024-05-01 02:00:00"), avg_temp=30.0))
    raw = raw_rows(spark, rows)
    assert rollups.rollup_daily(raw).first().temp_avg == 15.0
    summary = serving.period_summary(spark, rollups.rollup_hourly(raw), ["S1"], "all", "2024-05-02 00:00:00")
    assert summary.first().temp_avg == 20.0


def test_summary_rounds_half_to_even_and_fills_silent_station(spark):
    hourly_schema = rollups.rollup_hourly(raw_rows(spark, [])).schema
    row = {c: None for c in hourly_schema.fieldNames()}
    row.update(station_id="S1", hour=ts("2024-05-01 10:00:00"), temp_avg=0.125, precip_total=0.0)
    hourly = spark.createDataFrame([tuple(row[c] for c in hourly_schema.fieldNames())], hourly_schema)
    out = {r.station_id: r for r in serving.period_summary(spark, hourly, ["S1", "S9"], "all",
                                                             "2024-05-02 00:00:00").collect()}
    assert out["S1"].temp_avg == 0.12
    silent = out["S9"]
    assert silent.temp_avg is None and silent.precip_total == 0.0 and silent.precipRate == 0.0


def test_ytd_is_calendar_year_in_summary_and_365_days_in_series(spark):
    raw = raw_rows(spark, [dict(station_id="S1", local_time=ts("2023-12-31 12:00:00"), avg_temp=40.0),
                           dict(station_id="S1", local_time=ts("2024-01-15 12:00:00"), avg_temp=42.0)])
    hourly, daily = rollups.rollup_hourly(raw), rollups.rollup_daily(raw)
    summary = serving.period_summary(spark, hourly, ["S1"], "ytd", "2024-02-01 00:00:00").first()
    assert summary.temp_avg == 42.0
    series = serving.graph_series(hourly, daily, "S1", "ytd", "temp_avg", "2024-02-01 00:00:00").collect()
    assert [r.ts for r in series] == ["2023-12-31 00:00", "2024-01-15 00:00"]
    with pytest.raises(ValueError):
        serving.graph_series(hourly, daily, "S1", "2w", "temp_avg", "2024-02-01 00:00:00")
    with pytest.raises(ValueError):
        serving.graph_series(hourly, daily, "S1", "1d", "no_such_column", "2024-02-01 00:00:00")


def test_minute_window_is_inclusive_and_stays_in_its_hour(spark):
    base = dt.datetime(2024, 5, 1, 7, 0, tzinfo=UTC)
    offsets = {"06:59": (6, 59), "07:00": (7, 0), "13:00": (13, 0), "13:01": (13, 1), "58:00": (58, 0)}
    rows = [(k, base + dt.timedelta(minutes=m, seconds=s)) for k, (m, s) in offsets.items()]
    df = spark.createDataFrame(rows, "k string, time_utc timestamp")
    near10 = {r.k for r in marine.near_minute(df, 10, 3).collect()}
    assert near10 == {"07:00", "13:00"}
    assert {r.k for r in marine.near_minute(df, 0, 3).collect()} == set()


def test_insert_keeps_stored_row_and_upsert_takes_batch_nulls(spark):
    target = spark.createDataFrame([("S1", 1, 1.0), ("S2", 1, 2.0)], "station_id string, k int, v double")
    batch = spark.createDataFrame([("S1", 1, None), ("S3", 1, 3.0)], "station_id string, k int, v double")
    inserted = {(r.station_id, r.v) for r in keyed.insert_new_keys(target, batch, ["station_id", "k"]).collect()}
    assert inserted == {("S1", 1.0), ("S2", 2.0), ("S3", 3.0)}
    upserted = {(r.station_id, r.v) for r in keyed.upsert(target, batch, ["station_id", "k"]).collect()}
    assert upserted == {("S1", None), ("S2", 2.0), ("S3", 3.0)}


def test_merge_rejects_repeated_batch_keys(spark):
    target = spark.createDataFrame([], "station_id string, k int, v double")
    batch = spark.createDataFrame([("S1", 1, 1.0), ("S1", 1, 2.0)], "station_id string, k int, v double")
    with pytest.raises(keyed.DuplicateKeyError):
        keyed.merge_into(target, batch, ["station_id", "k"])


def test_instant_text_forms(spark):
    texts = ["1723906380", "2024-08-18 15:53", "2024-08-18T17:53:00-07:00", "2024-08-18 15:53+0200", "nonsense",
             "2024-02-30 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_instant_text(F.col("t")).alias("p")).collect()]
    want = [dt.datetime(2024, 8, 17, 14, 53), dt.datetime(2024, 8, 18, 15, 53), dt.datetime(2024, 8, 19, 0, 53),
            dt.datetime(2024, 8, 18, 13, 53), None, None]
    assert got == want


def test_humidity_and_dew_point_examples(spark):
    df = spark.createDataFrame([(20.0, 10.0, 50.0), (10.0, 20.0, 0.0), (None, 10.0, None)],
                               "t double, td double, rh double")
    rows = df.select(relative_humidity(F.col("t"), F.col("td")).alias("h"),
                     dew_point(F.col("t"), F.col("rh")).alias("d")).collect()
    assert round(rows[0].h, 4) == 52.5413 and rows[1].h == 100.0 and rows[2].h is None
    assert round(rows[0].d, 4) == 9.2611 and rows[1].d is None


def test_dew_point_and_humidity_invert_each_other(spark):
    rows = [(t, rh) for t in (-10.0, 0.0, 15.5, 30.0) for rh in (5.0, 37.5, 80.0, 100.0)]
    df = spark.createDataFrame(rows, "t double, rh double")
    back = df.select("rh", relative_humidity(F.col("t"), dew_point(F.col("t"), F.col("rh"))).alias("h")).collect()
    assert all(math.isclose(r.rh, r.h, rel_tol=1e-9) for r in back)


def test_two_digit_years_and_impossible_dates(spark):
    df = spark.createDataFrame([(69, 2), (70, 2), (2014, 2), (2024, 30)], "y int, d int")
    rows = df.select(full_year(F.col("y")).alias("y"),
                     utc_timestamp_from_parts(full_year(F.col("y")), F.lit(2), F.col("d"), F.lit(0), F.lit(0))
                     .alias("t")).collect()
    assert [r.y for r in rows] == [2069, 1970, 2014, 2024]
    assert rows[3].t is None and rows[0].t is not None


def test_populated_rows_need_ceil_of_30_percent_of_reported_columns(spark):
    cols = [f"c{i}" for i in range(8)]
    schema = "station_id string, " + ", ".join(f"{c} double" for c in cols)
    rows = [("B1", 1.0, None, None, None, None, None, None, None),
            ("B1", 1.0, 1.0, None, None, None, None, None, None),
            ("B1", 1.0, 1.0, 1.0, 1.0, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    stations = spark.createDataFrame([("B1",), ("B2",)], "station_id string")
    out = {r.station_id: r.populated for r in marine.populated_row_counts(df, stations, cols).collect()}
    assert out == {"B1": 2, "B2": 0}


def test_combined_now_counts_silent_stations_as_zero(spark):
    schema = "request_id long, station_id string, requested_at timestamp, expired boolean, fallback boolean, " \
             "temp double, humidity double, wind_speed double, precip double, timestamp_local timestamp_ntz"
    cur = spark.createDataFrame([(1, "S1", dt.datetime(2024, 5, 1, tzinfo=UTC), False, False, 60.0, 50.0, 4.0, 0.1,
                                  ts("2024-05-01 05:00:00"))], schema)
    row = conditions.combined_now(spark, cur, ["s1", "S2"]).first()
    assert row.temp == 30.0 and row.humidity == 25.0 and row.stations_reporting == 1
    assert conditions.combined_now(spark, cur, []).count() == 0


def test_chunk_plan_example(spark):
    st = spark.createDataFrame([("QST1", "alias_one")], "station_id string, alias string")
    none = spark.createDataFrame([], "file_path string")
    out = chunks.missing_chunks(st, none, "2024-06-23", "2025-06-23").orderBy("chunk_start").collect()
    assert len(out) == 12
    assert out[0].chunk_end == dt.date(2024, 7, 23)
    assert (out[-1].chunk_start, out[-1].chunk_end) == (dt.date(2025, 5, 30), dt.date(2025, 6, 23))
    landed = spark.createDataFrame([(f"landing/r1/alias_one/{out[0].chunk_id}.json",)], "file_path string")
    assert chunks.missing_chunks(st, landed, "2024-06-23", "2025-06-23").count() == 11


def test_station_update_with_one_coordinate_keeps_location(spark):
    reg = spark.createDataFrame([("pws:QS1", "pws", {"twc": "QS1"}, {}, (1.0, 2.0), {}, ["twc"])], STATION_REGISTRY)
    upd_schema = ("update_id long, kind string, code string, name_by_provider map<string,string>, "
                  "ids_by_provider map<string,string>, lat double, lon double, meta map<string,string>, "
                  "preferred_name_order array<string>, requested_at timestamp")
    upd = spark.createDataFrame([(1, "PWS", "qs1", {"TWC": "Roof"}, {"Awc": "qx"}, 5.0, None, None, [],
                                  dt.datetime(2024, 1, 1, tzinfo=UTC))], upd_schema)
    r = registry.upsert_stations(reg, upd).first()
    assert (r.location.lat, r.location.lon) == (1.0, 2.0)
    assert r.names == {"twc": "Roof"} and r.ids == {"twc": "QS1", "awc": "QX"} and r.preferred_name_order == ["twc"]


def test_sales_window_with_no_sales_today(spark):
    rows = [(1, dt.datetime(2024, 6, 3, 10, tzinfo=UTC), dt.date(2024, 6, 3), "A", "R", "P", 2, 10.005, 20.01)]
    df = spark.createDataFrame(rows, "order_id long, sale_timestamp timestamp, sale_date date, sales_rep string, "
                                     "region string, product_type string, units_sold long, unit_price double, "
                                     "total_sale double")
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in TRANSFORMER_SALES.fields])
    r = sales.sales_window_summary(df, "2024-06-15").first()
    assert (r.today_revenue, r.today_avg_price, r.today_count) == (None, None, 0)
    assert r.month_count == 1


def test_landed_file_statuses(spark):
    good = json.dumps({"observations": [{"stationID": "QS1", "obsTimeLocal": "2024-05-01 10:00:00",
                                         "qcStatus": 1, "imperial": {"tempAvg": 50}}]})
    bodies = [good, "", json.dumps({"observations": []}), json.dumps({"errors": [{"code": "x"}]}), good[:40]]
    now = dt.datetime(2024, 5, 2, tzinfo=UTC)
    rows = [(i, f"landing/r/a/f{i}.json", "a", dt.date(2024, 5, 1), dt.date(2024, 5, 1), now, b)
            for i, b in enumerate(bodies)]
    files = spark.createDataFrame(rows, PWS_FILES)
    h = pws.landed_file_health(files).first()
    assert (h.files, h.with_observations, h.empty, h.error_body, h.unparseable, h.observations) == (5, 1, 1, 1, 2, 1)
    flat = pws.flatten_observations(files).collect()
    assert len(flat) == 1 and flat[0].qcStatus == "1" and flat[0].avg_temp == 50.0 and flat[0].pos == 0


def test_expired_responses_keep_the_requested_id(spark):
    now = dt.datetime(2024, 5, 2, tzinfo=UTC)
    ok = json.dumps({"observations": [{"stationID": "QS1", "obsTimeLocal": "2024-05-01 10:00:00",
                                       "imperial": {"temp": 50, "precipRate": 0.1}}]})
    rows = [(1, "qs1 ", now, 200, ok), (2, "qs2", now, 204, ""), (3, "qs3", now, 200, '{"observations":[]}')]
    out = {r.request_id: r for r in current.current_conditions(spark.createDataFrame(rows, PWS_CURRENT)).collect()}
    assert out[1].station_id == "QS1" and out[1].precip == 0.1 and not out[1].expired
    assert out[2].station_id == "qs2" and out[2].expired and out[3].expired and out[3].temp is None


def test_buoy_lines_by_header_position_with_markers(spark):
    landed = dt.datetime(2024, 5, 2, tzinfo=UTC)
    std = "ndbc/stdmet/41000/a/41000.txt"
    cw = "ndbc/cwind/41000/b/41000.cwind"
    old = "ndbc/stdmet/41000/41000h1996.txt"
    lines = [
        (1, std, 1, "#YY  MM DD hh mm WDIR WSPD GST  WVHT   DPD   APD MWD   PRES  ATMP  WTMP  DEWP  VIS PTDY  TIDE", landed),
        (2, std, 2, "#yr  mo dy hr mn degT m/s  m/s     m   sec   sec degT   hPa  degC  degC  degC  nmi  hPa    ft", landed),
        (3, std, 3, "2024 05 01 10 10 999  5.0 99.0 1.20 MM MM MM 999.0 29.3 30.5 24.4 99.0 MM MM", landed),
        (4, cw, 1, "#YY  MM DD hh mm WDIR WSPD GDR GST GTIME", landed),
        (5, cw, 2, "2024 05 01 10 10 120 6.0 130 8.0 1005", landed),
        (6, old, 1, "YYYY MM DD hh WD   WSPD GST  WVHT  DPD   APD  MWD  BAR    ATMP  WTMP  DEWP  VIS  TIDE", landed),
        (7, old, 2, "96 02 30 10 100 1.0 2.0 0.5 5.0 4.0 100 1010.0 10.0 11.0 5.0 99.0 99.0", landed),
        (8, old, 3, "96 03 01 10 100 1.0 2.0 0.5 5.0 4.0 100 1010.0 10.0 11.0 5.0 99.0 99.0", landed),
    ]
    recs = {r.time_utc: r for r in buoy.parse_buoy_lines(spark.createDataFrame(lines, BUOY_LINES)).collect()}
    assert len(recs) == 2
    r = recs[dt.datetime(2024, 5, 1, 10, 10)]
    assert r.WDIR == 120.0 and r.WSPD == 5.0 and r.GST == 8.0 and r.PRES == 999.0 and r.VIS is None
    assert r.ATMP == 29.3 and r.GDR == 130.0 and r.GTIME == "1005" and r.DPD is None
    o = recs[dt.datetime(1996, 3, 1, 10, 0)]
    assert o.WDIR == 100.0 and o.PRES == 1010.0 and o.TIDE is None and o.PTDY is None


def test_marine_summary_in_us_units(spark):
    rec_schema = "station_id string, time_utc timestamp, " + ", ".join(
        f"{c} double" for c in buoy.BUOY_MEASURES) + ", GTIME string"
    vals = {c: None for c in buoy.BUOY_MEASURES}
    vals.update(ATMP=29.3, DEWP=24.4, WTMP=30.5, WSPD=5.0, GST=6.0, PRES=1016.5)
    row = ("41000", dt.datetime(2024, 5, 1, 10, tzinfo=UTC), *[vals[c] for c in buoy.BUOY_MEASURES], None)
    records = spark.createDataFrame([row], rec_schema)
    metar_rows = spark.createDataFrame([], "source string, station_id string, time_utc timestamp, temp_c double, "
                                           "dewpoint_c double, wind_mps double, gust_mps double, pressure_hpa double")
    out = {r.station_id: r for r in marine.marine_airport_summary(
        spark, records, metar_rows, ["41000", "41999"], ["QAPT"], 24, "2024-05-01T12:00:00Z", "us").collect()}
    r = out["41000"]
    assert math.isclose(r.temp_avg, 84.74) and math.isclose(r.dew_point_avg, 75.92)
    assert math.isclose(r.sea_temp_avg, 86.9) and math.isclose(r.wind_speed_avg, 11.18468)
    assert math.isclose(r.wind_gust_max, 13.421616) and math.isclose(r.pressure_avg, 1016.5 / 33.8639)
    assert out["41999"]["count"] == 0 and out["41999"].temp_avg is None and out["QAPT"]["count"] == 0


def test_appended_orders_are_consecutive_with_copies_and_missing_times(spark):
    cols = ", ".join(["order_id long", "sale_timestamp timestamp", "sales_rep string", "region string",
                      "product_type string", "units_sold long", "unit_price decimal(18,2)"])
    d = decimal.Decimal
    target = spark.createDataFrame([(41, dt.datetime(2024, 1, 1, tzinfo=UTC), "Ann", "N", "Pole", 1, d(5))], cols)
    hot = (dt.datetime(2024, 3, 1, 9, 15, tzinfo=UTC), "Bo", "S", "Pad", 2, d(10))
    rows = [hot] * 40 + [(None, "Cy", "E", "Pole", 1, d(3)),
                         (dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC), None, "W", "Pad", 3, d(7))]
    batch = spark.createDataFrame(rows, ", ".join(cols.split(", ")[1:]))
    out = sales.append_orders(target, batch, ranges=16).orderBy("order_id").collect()
    assert [r.order_id for r in out] == list(range(42, 42 + len(rows)))
    # Sale order puts the missing time first, then the earlier hour, then every copy.
    assert out[0].sale_timestamp is None and out[1].sales_rep is None
    assert all((r.sales_rep, r.units_sold) == ("Bo", 2) for r in out[2:])
    assert out[0].total_sale == 3 and out[2].total_sale == 20
