"""Physical plans: filters reach the scan, no Python evaluation, no single-partition windows on facts."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stratus.plans import analytics, marine, sales, weather
from stratus.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_sales_filters_and_columns_reach_the_scan(spark, root):
    text = plan_text(sales.top_reps(spark, root))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date," in text
    assert "ReadSchema: struct<sale_date:date,sales_rep:string,units_sold:bigint,total_sale:decimal(18,2)>" in text


def test_station_scans_prune_columns(spark, root):
    text = plan_text(read_table(spark, root, "pws_files").select("file_path"))
    assert "ReadSchema: struct<file_path:string>" in text


def test_each_body_is_parsed_once(spark, root):
    plan = weather.dedup_raw_observations(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_many_bodies_are_read_from_small_files(spark, tmp_path):
    """The file ids, of which some repeat or are null, are made up for the test."""
    rows = spark.range(300).selectExpr("nullif(id % 290, 7) AS file_id", "concat('text ', id) AS body")
    rows.coalesce(1).write.parquet(str(tmp_path / "pws_files.parquet"))
    files = weather.landed_files(spark, str(tmp_path))
    sizes = [r["count"] for r in files.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 300 and max(sizes) <= 32
    assert files.exceptAll(rows).isEmpty()


def test_bodies_are_read_in_short_batches(spark, tmp_path, monkeypatch):
    """With Spark's 4,096 rows a batch of long bodies takes gigabytes.  The rows are made up for the test."""
    spark.range(300).selectExpr("id AS file_id", "concat('text ', id) AS body").write.parquet(str(tmp_path / "pws_files.parquet"))
    key, write, used = "spark.sql.parquet.columnarReaderBatchSize", DataFrameWriter.parquet, []
    before = spark.conf.get(key)

    def noted(writer, path, *args, **options):
        used.append(int(spark.conf.get(key)))
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    weather.landed_files(spark, str(tmp_path))
    assert used and max(used) <= 32
    assert spark.conf.get(key) == before


def test_daily_comparison_parses_each_body_once(spark, root):
    plan = weather.daily_from_hourly_rollup(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") <= 1


@pytest.mark.parametrize("query", [weather.rollup_hourly, weather.period_summary, marine.parse_buoy_text,
                                   marine.marine_airport_summary, analytics.stuck_sensor_runs,
                                   analytics.forecast_buoy_air_temp, sales.append_sales_orders])
def test_no_python_evaluation_in_plans(spark, root, query):
    text = plan_text(query(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("query", [weather.dedup_raw_observations, weather.latest_observation,
                                   analytics.stuck_sensor_runs, analytics.temperature_spikes,
                                   analytics.observation_gaps, analytics.forecast_buoy_air_temp,
                                   marine.parse_buoy_text])
def test_ordered_work_is_never_gathered_into_one_partition(spark, root, query):
    assert "Exchange SinglePartition" not in plan_text(query(spark, root))
