"""Reference SQL (DuckDB dialect) for the exactly stated analytics queries at their defaults."""

from __future__ import annotations

from stratus.plans.analytics import CHUNK_END, CHUNK_START, TREND_END, TREND_START
from stratus.plans.marine_sql import BUOY_RECORDS_CTE, METAR_CTE, _rh
from stratus.plans.registry_sql import RESOLVE_STATIONS_SQL
from stratus.plans.weather_sql import DAILY_SELECT, RAW_CTE

STUCK_SENSOR_RUNS_SQL = "WITH " + RAW_CTE + """,
r AS (SELECT station_id, local_time, avg_humidity AS value FROM raw WHERE avg_humidity IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(value) OVER w IS NULL OR lag(value) OVER w <> value THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY station_id ORDER BY local_time)),
g AS (SELECT *, sum(st) OVER (PARTITION BY station_id ORDER BY local_time ROWS UNBOUNDED PRECEDING) AS grp FROM s)
SELECT station_id, min(value) AS value, min(local_time) AS run_start, max(local_time) AS run_end,
  CAST(count(*) AS BIGINT) AS run_length
FROM g GROUP BY station_id, grp HAVING count(*) >= 12"""

OBSERVATION_GAPS_SQL = "WITH " + RAW_CTE + """,
d AS (SELECT DISTINCT station_id, utc_time FROM raw WHERE utc_time IS NOT NULL),
n AS (SELECT station_id, utc_time AS gap_start,
        lead(utc_time) OVER (PARTITION BY station_id ORDER BY utc_time) AS gap_end FROM d)
SELECT station_id, gap_start, gap_end,
  CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_minutes
FROM n WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > CAST(120 AS BIGINT) * 60000000"""

TEMPERATURE_SPIKES_SQL = "WITH " + RAW_CTE + """,
t AS (SELECT station_id, local_time, avg_temp,
        lag(avg_temp) OVER w AS prev_temp, lead(avg_temp) OVER w AS next_temp
      FROM raw WHERE avg_temp IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY local_time))
SELECT * FROM t WHERE prev_temp IS NOT NULL AND next_temp IS NOT NULL
  AND ((avg_temp - prev_temp > 25 AND avg_temp - next_temp > 25)
       OR (prev_temp - avg_temp > 25 AND next_temp - avg_temp > 25))"""

WIND_ROSE_HOURLY_SQL = "WITH " + RAW_CTE + """,
b AS (
  SELECT station_id, CAST(hour(local_time) AS INTEGER) AS hour_of_day,
    CASE WHEN avg_wnd_spd < 1 OR avg_wnd_dir IS NULL THEN -1
         ELSE CAST(floor((((avg_wnd_dir % 360) + 360) % 360) / 10) AS INTEGER) END AS sector, avg_wnd_spd
  FROM raw WHERE avg_wnd_spd IS NOT NULL
),
a AS (SELECT station_id, hour_of_day, sector, count(*) AS n, quantile_cont(avg_wnd_spd, 0.5) AS median_speed
      FROM b GROUP BY ALL)
SELECT station_id, hour_of_day, sector, CAST(n AS BIGINT) AS n,
  n / sum(n) OVER (PARTITION BY station_id, hour_of_day) AS frequency, median_speed
FROM a"""

DAILY_TEMPERATURE_TREND_SQL = "WITH " + RAW_CTE + f""",
daily AS ({DAILY_SELECT}),
r AS (SELECT station_id, temp_avg AS y, CAST(date_diff('day', DATE '{TREND_START}', date) AS DOUBLE) AS x
      FROM daily WHERE date BETWEEN DATE '{TREND_START}' AND DATE '{TREND_END}' AND temp_avg IS NOT NULL)
SELECT station_id, CAST(count(*) AS BIGINT) AS n_days,
  CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope_per_day,
  CASE WHEN count(*) >= 2 AND regr_slope(y, x) IS NOT NULL THEN regr_intercept(y, x) END AS intercept
FROM r GROUP BY station_id"""

PLAN_MISSING_CHUNKS_SQL = f"""
WITH st AS (
  SELECT DISTINCT ids['twc'] AS station_id, meta['alias'] AS alias FROM station_registry
  WHERE kind = 'pws' AND ids['twc'] <> '' AND meta['alias'] <> ''
),
c AS (
  SELECT station_id, alias, CAST(s AS DATE) AS chunk_start,
    least(CAST(s AS DATE) + 30, DATE '{CHUNK_END}') AS chunk_end
  FROM st, unnest(range(DATE '{CHUNK_START}', DATE '{CHUNK_END}', INTERVAL 31 DAY)) AS u(s)
),
ids AS (SELECT *, station_id || '_' || strftime(chunk_start, '%Y%m%d') || '_' || strftime(chunk_end, '%Y%m%d')
          AS chunk_id FROM c)
SELECT station_id, alias, chunk_start, chunk_end, chunk_id FROM ids
WHERE NOT EXISTS (SELECT 1 FROM pws_files f WHERE ends_with(f.file_path, '/' || ids.alias || '/' || ids.chunk_id || '.json'))"""

_RESOLVE_BODY = RESOLVE_STATIONS_SQL.split("WITH ", 1)[1]

UNIFIED_STATION_OBSERVATIONS_SQL = "WITH " + _RESOLVE_BODY.replace(
    "\nSELECT c.provider, c.code, coalesce(idx.by_id, alias.by_alias) AS canonical_key",
    ",\nresolved AS (SELECT c.provider, c.code, coalesce(idx.by_id, alias.by_alias) AS canonical_key", 1) + f"""),
pws AS (
  SELECT 'PWS' AS source, station_id, utc_time AS time_utc, (avg_temp - 32) * 5 / 9 AS temp_c,
    (avg_dewpt - 32) * 5 / 9 AS dewpoint_c, avg_humidity AS humidity, avg_wnd_spd / 2.236936 AS wind_mps,
    avg_wnd_gust / 2.236936 AS gust_mps, pressure_max * 33.8639 AS pressure_hpa, 'twc' AS provider
  FROM raw WHERE utc_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, utc_time ORDER BY local_time) = 1
),
allrows AS (
  SELECT * FROM pws
  UNION ALL
  SELECT source, station_id, time_utc, temp_c, dewpoint_c, {_rh('temp_c', 'dewpoint_c')}, wind_mps, gust_mps,
    pressure_hpa, 'awc' FROM metar
  UNION ALL
  SELECT 'BUOY', station_id, time_utc, ATMP, DEWP, {_rh('ATMP', 'DEWP')}, WSPD, GST, PRES, 'ndbc' FROM records
)
SELECT a.source, a.station_id, r.canonical_key, a.time_utc, a.temp_c, a.dewpoint_c, a.humidity, a.wind_mps,
  a.gust_mps, a.pressure_hpa
FROM allrows a LEFT JOIN resolved r ON r.provider = a.provider AND r.code = a.station_id"""
