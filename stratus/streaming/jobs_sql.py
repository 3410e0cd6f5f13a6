"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

A stream's final table equals a batch computation over everything that
landed, so most of these reuse the batch reference SQL.
"""

from __future__ import annotations

from stratus.plans.conditions_sql import RESPONSES_CTE
from stratus.plans.marine_sql import NORMALIZE_METAR_REPORTS_SQL, PARSE_BUOY_TEXT_SQL
from stratus.plans.weather_sql import DEDUP_RAW_OBSERVATIONS_SQL, ROLLUP_DAILY_SQL

STREAM_INGEST_RAW_SQL = DEDUP_RAW_OBSERVATIONS_SQL
STREAM_ROLLUPS_SQL = ROLLUP_DAILY_SQL
STREAM_METAR_INGEST_SQL = NORMALIZE_METAR_REPORTS_SQL
STREAM_BUOY_INGEST_SQL = PARSE_BUOY_TEXT_SQL

STREAM_CURRENT_CONDITIONS_SQL = "WITH " + RESPONSES_CTE + """
SELECT station_id, requested_at, timestamp_local, timestamp_utc, temp, humidity, dew_point, wind_speed, wind_gust,
  pressure, precip, precip_total
FROM cc WHERE NOT expired AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, request_id DESC) = 1"""

STREAM_DAILY_SALES_TOTALS_SQL = """
SELECT sale_date, CAST(sum(total_sale) AS DECIMAL(38,2)) AS revenue, count(*) AS orders,
  CAST(sum(units_sold) AS BIGINT) AS units
FROM transformer_sales GROUP BY sale_date"""
