"""The run over all sources: several runs end as one does, on the landed tables and on rows made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from stratus.plans import all_sources, analytics
from stratus.schemas import BUOY_LINES, METAR_REPORTS
from stratus.sources.tables import read_table
from tests.test_reports import frame
from tests.test_upkeep import landed, reading, utc

KEY = ["source", "station_id", "hour_utc"]


def by_key(df):
    return {tuple(r[k] for k in KEY): tuple(v for c, v in r.asDict().items() if c not in KEY) for r in df.collect()}


def alike(a, b):
    return a.keys() == b.keys() and all(
        x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        for k in a for x, y in zip(a[k], b[k], strict=True))


def test_several_runs_end_as_one(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    tables = {n: read_table(spark, root, n).filter(F.col(c) < "2024-04-20") for n, c in all_sources.LANDED.items()}
    registry, store = read_table(spark, root, "station_registry"), str(tmp_path)
    early = {n: df.filter(F.col(all_sources.LANDED[n]) < "2024-03-20") for n, df in tables.items()}
    for now in (early, tables, tables):
        all_sources.refresh_sources(spark, now, registry, store)
    runs = all_sources.read_runs(spark, store).orderBy("run").collect()
    assert [r.status for r in runs] == ["complete"] * 3 and runs[0].observations and runs[1].observations
    assert runs[2].observations == 0 and runs[2].landed_until == runs[1].landed_until
    for name, df in tables.items():
        df.write.parquet(f"{store}/landed/{name}.parquet")
    registry.write.parquet(f"{store}/landed/station_registry.parquet")
    whole = analytics.unified_station_observations(spark, f"{store}/landed")
    want = by_key(all_sources.hourly_observations(whole))
    columns = all_sources.hourly_observations(whole).columns
    got = by_key(all_sources.read_hourly(spark, store).select(*columns))
    assert len({k[0] for k in want}) == 3 and alike(got, want)
    assert spark.read.parquet(f"{store}/observations").count() == whole.count()


def test_failed_run_is_logged_and_made_up_for(spark, data_dir, tmp_path, monkeypatch):
    registry, store = read_table(spark, f"{data_dir}/sf0.001", "station_registry"), str(tmp_path)
    report = dict(report_id=1, fetched_at=utc("2024-06-02"), icaoId="kabc", obsTime="1717236000", tempC=10.0)  # 10:00 UTC
    tables = {
        "pws_files": landed(spark, ("2024-06-01", [reading("06-01 10:10", 50.0), reading("06-01 10:40", 68.0), reading("06-01 11:00", None)])),
        "metar_reports": frame(spark, METAR_REPORTS, [report, report | dict(report_id=2, fetched_at=utc("2024-06-03"), tempC=12.0)]),
        "buoy_lines": spark.createDataFrame([], BUOY_LINES)}

    def fail(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as patched:
        patched.setattr(all_sources, "overwrite_partitions", fail)
        with pytest.raises(OSError):
            all_sources.refresh_sources(spark, tables, registry, store, until=utc("2024-06-02"))
    all_sources.refresh_sources(spark, tables, registry, store, until=utc("2024-06-02"))
    hours = lambda: {(r.source, r.station_id, r.hour): (r.observations, r.temp_avg_c, r.temp_max_c) for r in all_sources.read_hourly(
        spark, store).withColumn("hour", F.date_format("hour_utc", "HH")).collect()}
    stations = {("PWS", "A", "10"): (2, pytest.approx(15), pytest.approx(20)), ("PWS", "A", "11"): (1, None, None)}
    assert hours() == stations | {("METAR", "KABC", "10"): (1, 10.0, 10.0)}
    all_sources.refresh_sources(spark, tables, registry, store)  # a later fetch replaces the report
    assert hours() == stations | {("METAR", "KABC", "10"): (1, 12.0, 12.0)}
    runs = all_sources.read_runs(spark, store).orderBy("run").collect()
    assert [(r.run, r.status, r.observations, r.error) for r in runs] == [
        (0, "failed", 0, "disk lost"), (1, "complete", 4, None), (2, "complete", 1, None)]
