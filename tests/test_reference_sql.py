"""Every query with reference SQL agrees with DuckDB over the same tables."""

import os

import pytest

from stratus.plans import (analytics, analytics_sql, conditions, conditions_sql, loaders, loaders_sql, marine,
                           marine_sql, refresh, registry, registry_sql, sales, sales_sql, weather, weather_sql)
from tests import oracle

CASES = [
    (weather.pws_observations_flat, weather_sql.PWS_OBSERVATIONS_FLAT_SQL),
    (weather.dedup_raw_observations, weather_sql.DEDUP_RAW_OBSERVATIONS_SQL),
    (weather.rollup_hourly, weather_sql.ROLLUP_HOURLY_SQL),
    (weather.rollup_daily, weather_sql.ROLLUP_DAILY_SQL),
    (weather.landed_file_health, weather_sql.LANDED_FILE_HEALTH_SQL),
    (weather.period_summary, weather_sql.PERIOD_SUMMARY_SQL),
    (weather.graph_series, weather_sql.GRAPH_SERIES_SQL),
    (weather.graph_series_mean, weather_sql.GRAPH_SERIES_MEAN_SQL),
    (weather.recent_rows_by_hours, weather_sql.RECENT_ROWS_BY_HOURS_SQL),
    (weather.recent_rows_by_limit, weather_sql.RECENT_ROWS_BY_LIMIT_SQL),
    (weather.latest_observation, weather_sql.LATEST_OBSERVATION_SQL),
    (weather.table_freshness, weather_sql.TABLE_FRESHNESS_SQL),
    (weather.distinct_stations, weather_sql.DISTINCT_STATIONS_SQL),
    (weather.derive_dewpoint, weather_sql.DERIVE_DEWPOINT_SQL),
    (weather.validate_raw_observations, weather_sql.VALIDATE_RAW_OBSERVATIONS_SQL),
    (weather.insert_new_observations, weather_sql.INSERT_NEW_OBSERVATIONS_SQL),
    (weather.upsert_hourly_rollup, weather_sql.UPSERT_HOURLY_ROLLUP_SQL),
    (weather.delete_stations, weather_sql.DELETE_STATIONS_SQL),
    (weather.backfill_time_columns, weather_sql.BACKFILL_TIME_COLUMNS_SQL),
    (weather.drop_hourly_solar_uv, weather_sql.DROP_HOURLY_SOLAR_UV_SQL),
    (sales.sales_summary, sales_sql.SALES_SUMMARY_SQL),
    (sales.sales_by_region, sales_sql.SALES_BY_REGION_SQL),
    (sales.sales_window_summary, sales_sql.SALES_WINDOW_SUMMARY_SQL),
    (sales.top_reps, sales_sql.TOP_REPS_SQL),
    (sales.export_top_reps_csv, sales_sql.EXPORT_TOP_REPS_CSV_SQL),
    (sales.append_sales_orders, sales_sql.APPEND_SALES_ORDERS_SQL),
    (marine.parse_buoy_text, marine_sql.PARSE_BUOY_TEXT_SQL),
    (marine.normalize_metar_reports, marine_sql.NORMALIZE_METAR_REPORTS_SQL),
    (marine.normalize_buoy, marine_sql.NORMALIZE_BUOY_SQL),
    (marine.derive_humidity, marine_sql.DERIVE_HUMIDITY_SQL),
    (marine.marine_airport_summary, marine_sql.MARINE_AIRPORT_SUMMARY_SQL),
    (marine.buoy_coverage_report, marine_sql.BUOY_COVERAGE_REPORT_SQL),
    (marine.load_buoy_tables, marine_sql.LOAD_BUOY_TABLES_SQL),
    (conditions.current_conditions, conditions_sql.CURRENT_CONDITIONS_SQL),
    (conditions.combined_now, conditions_sql.COMBINED_NOW_SQL),
    (conditions.load_rapid_observations, conditions_sql.LOAD_RAPID_OBSERVATIONS_SQL),
    (registry.station_display_names, registry_sql.STATION_DISPLAY_NAMES_SQL),
    (registry.resolve_stations, registry_sql.RESOLVE_STATIONS_SQL),
    (analytics.stuck_sensor_runs, analytics_sql.STUCK_SENSOR_RUNS_SQL),
    (analytics.observation_gaps, analytics_sql.OBSERVATION_GAPS_SQL),
    (analytics.temperature_spikes, analytics_sql.TEMPERATURE_SPIKES_SQL),
    (analytics.wind_rose_hourly, analytics_sql.WIND_ROSE_HOURLY_SQL),
    (analytics.daily_temperature_trend, analytics_sql.DAILY_TEMPERATURE_TREND_SQL),
    (analytics.plan_missing_chunks, analytics_sql.PLAN_MISSING_CHUNKS_SQL),
    (analytics.unified_station_observations, analytics_sql.UNIFIED_STATION_OBSERVATIONS_SQL),
    (refresh.refresh_weather_tables, weather_sql.ROLLUP_HOURLY_SQL),
    (loaders.load_day_files, loaders_sql.LOAD_DAY_FILES_SQL),
]
ORDERED = {weather.graph_series, weather.graph_series_mean, weather.recent_rows_by_hours,
           weather.recent_rows_by_limit, sales.sales_by_region, sales.top_reps, sales.export_top_reps_csv}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    problems = oracle.compare(query(spark, root), oracle.duck(root), sql, ordered=query in ORDERED)
    assert not problems, "\n".join(problems)
