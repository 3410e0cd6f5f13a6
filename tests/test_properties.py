"""Laws the queries must keep: bounds of approximate answers, forecast skill, idempotence."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratus.operators import climate, rollups
from stratus.plans import analytics, marine, weather
from stratus.sources import pws


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_percentiles_are_actual_values_within_the_rank_bound(spark, root):
    got = analytics.temperature_percentiles_approx(spark, root).toPandas()
    raw = weather.raw_table(spark, root).filter(F.col("avg_temp").isNotNull()).select(
        "station_id", F.trunc(F.to_date("local_time"), "month").alias("month"), "avg_temp").toPandas()
    for _, g in got.iterrows():
        vals = np.sort(raw[(raw.station_id == g.station_id) & (raw.month == g.month)].avg_temp.values)
        n = len(vals)
        assert n == g.n
        assert g.p05 <= g.p50 <= g.p95
        for q, v in ((0.05, g.p05), (0.5, g.p50), (0.95, g.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "the value must come from the group"
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_reporting_station_counts_are_close_and_exact_when_small(spark, root):
    got = {r.date: r.stations for r in analytics.approx_distinct_reporting_stations(spark, root).collect()}
    exact = {r.date: r.n for r in analytics.reporting_ids(spark, root).filter(F.col("date").isNotNull())
             .groupBy("date").agg(F.count_distinct("id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert got[d] == n if n < 20 else abs(got[d] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_persistence_on_held_out_rows(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    cutoff = pd.Timestamp("2024-07-01")
    pred = analytics.forecast_buoy_air_temp(spark, root, "2024-07-01T00:00:00Z").toPandas()
    rec = (marine.buoy_records(spark, root).filter(F.col("ATMP").isNotNull())
           .select("station_id", "time_utc", "ATMP").toPandas().sort_values(["station_id", "time_utc"]))
    rows = []
    for sid, g in rec.groupby("station_id"):
        times, vals = g.time_utc.values, g.ATMP.values
        for t, y in zip(g.time_utc, g.ATMP):
            if t < cutoff:
                continue
            i = times.searchsorted((t - pd.Timedelta(minutes=60)).to_datetime64(), side="right") - 1
            if i >= 0:
                rows.append((sid, t, y, vals[i]))
    test = pd.DataFrame(rows, columns=["station_id", "time_utc", "y", "persistence"])
    merged = test.merge(pred, on=["station_id", "time_utc"], how="left")
    assert len(pred) == len(test) and merged.predicted_atmp.notna().all()
    rmse = lambda a: float(np.sqrt(((merged.y - a) ** 2).mean()))
    assert rmse(merged.predicted_atmp) <= rmse(merged.persistence)


def test_rollups_do_not_depend_on_partitioning(spark, root):
    raw = weather.raw_table(spark, root)
    one = rollups.rollup_hourly(raw.coalesce(1)).orderBy("station_id", "hour").collect()
    many = rollups.rollup_hourly(raw.repartition(7, "lat")).orderBy("station_id", "hour").collect()
    assert len(one) == len(many)
    for a, b in zip(one, many):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-12))


def test_raw_table_does_not_depend_on_how_files_are_batched(spark, root):
    files = weather.landed_files(spark, root)
    whole = {tuple(r) for r in pws.raw_observations(files).collect()}
    cut = files.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = files.filter(F.unix_micros("landed_at") <= cut)
    late = files.filter(F.unix_micros("landed_at") > cut)
    from stratus.operators import keyed
    stepwise = keyed.insert_new_keys(pws.raw_observations(early), pws.raw_observations(late), ["station_id", "local_time"])
    again = keyed.insert_new_keys(stepwise, pws.raw_observations(late), ["station_id", "local_time"])
    assert {tuple(r) for r in stepwise.collect()} == whole
    assert {tuple(r) for r in again.collect()} == whole


def test_wind_rose_frequencies_sum_to_one(spark, root):
    rose = analytics.wind_rose_hourly(spark, root)
    sums = rose.groupBy("station_id", "hour_of_day").agg(F.sum("frequency").alias("f")).collect()
    assert all(math.isclose(r.f, 1.0) for r in sums)


def test_validation_splits_rows_disjointly(spark, root):
    from stratus.operators import quality
    raw = weather.raw_table(spark, root)
    clean, bad = quality.split_valid(raw)
    assert clean.count() + bad.count() == raw.count()
    assert clean.join(bad, ["station_id", "local_time"]).count() == 0


def test_approx_distinct_counts_small_days_exactly(spark):
    rows = [("2024-01-01", f"id{i % 7}") for i in range(50)] + [("2024-01-02", f"x{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "date string, id string").withColumn("date", F.to_date("date"))
    out = {str(r.date): r.stations for r in climate.distinct_per_day(df).collect()}
    assert out["2024-01-01"] == 7 and abs(out["2024-01-02"] - 500) <= 25
