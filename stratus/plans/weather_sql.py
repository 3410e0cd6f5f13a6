"""Reference SQL (DuckDB dialect) for the station-history queries.

Each constant states, over the landed tables registered as views under
their names, what the matching function in :mod:`stratus.plans.weather`
returns with its default parameters.  The tests run both and compare.
"""

from __future__ import annotations

from stratus.schemas import RAW_FIELDS
from stratus.plans.weather import AS_OF, LANDING_CUTOFF


def _duck_type(dtype) -> str:
    name = dtype.simpleString()
    return {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}.get(name, "VARCHAR")


def _element_schema() -> str:
    top, nested = [], []
    for path, _, dtype in RAW_FIELDS:
        if path.startswith("imperial."):
            nested.append(f'"{path.split(".", 1)[1]}":"{_duck_type(dtype)}"')
        else:
            top.append(f'"{path}":"{_duck_type(dtype)}"')
    return '{"observations":[{' + ",".join(top) + ',"imperial":{' + ",".join(nested) + "}}]}"


def _raw_select() -> str:
    cols = []
    for path, name, dtype in RAW_FIELDS:
        ref = "o." + path
        kind = dtype.simpleString()
        if kind == "timestamp_ntz":
            cols.append(f"try_strptime({ref}, '%Y-%m-%d %H:%M:%S') AS {name}")
        elif kind == "timestamp":
            cols.append(f"TRY_CAST({ref} AS TIMESTAMPTZ) AS {name}")
        else:
            cols.append(f"{ref} AS {name}")
    return ",\n    ".join(cols)


RAW_COLUMN_LIST = ", ".join(name for _, name, _ in RAW_FIELDS)

# Every observation element of every parseable body, with file and position.
FLAT_OBSERVATIONS_CTE = f"""
parsed AS (
  SELECT file_id, file_path, landed_at, from_json(body, '{_element_schema()}') AS j
  FROM pws_files
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
elements AS (
  SELECT p.file_id, p.file_path, p.landed_at, CAST(u.pos AS INTEGER) AS pos, p.j.observations[u.pos + 1] AS o
  FROM parsed p, unnest(range(len(p.j.observations))) AS u(pos)
  WHERE p.j.observations IS NOT NULL
),
flat AS (
  SELECT file_id, file_path, landed_at, pos,
    {_raw_select()}
  FROM elements
)"""

# The raw table: first-landed copy per (station_id, local_time).
RAW_CTE = FLAT_OBSERVATIONS_CTE + f""",
raw AS (
  SELECT {RAW_COLUMN_LIST} FROM flat
  WHERE station_id IS NOT NULL AND local_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, local_time
                             ORDER BY landed_at, file_path, file_id, pos) = 1
)"""

HOURLY_SELECT = """
  SELECT station_id, date_trunc('hour', local_time) AS hour, date_trunc('hour', local_time) AS local_time,
    CAST(date_trunc('hour', local_time) AS DATE) AS day,
    avg(avg_temp) AS temp_avg, min(avg_temp) AS temp_min, max(avg_temp) AS temp_max,
    avg(avg_humidity) AS humidity_avg, min(avg_humidity) AS humidity_min, max(avg_humidity) AS humidity_max,
    avg(avg_wnd_spd) AS wind_speed_avg, min(avg_wnd_spd) AS wind_speed_min, max(avg_wnd_spd) AS wind_speed_max,
    max(avg_wnd_gust) AS wind_gust_max, avg(avg_dewpt) AS dew_point_avg, avg(avg_wnd_chill) AS windchill_avg,
    avg(avg_heat_indx) AS heatindex_avg, max(pressure_max) AS pressure_max, min(pressure_min) AS pressure_min,
    avg(pressure_trend) AS pressure_avg, avg(pressure_trend) AS pressure_trend,
    coalesce(sum(total_precip), 0) AS precip_total, max(solar_rad_max) AS solar_rad_max, max(uv_max) AS uv_max
  FROM raw GROUP BY station_id, date_trunc('hour', local_time)"""

DAILY_SELECT = """
  SELECT station_id, CAST(local_time AS DATE) AS date, CAST(CAST(local_time AS DATE) AS TIMESTAMP) AS local_time,
    CAST(local_time AS DATE) AS day,
    avg(avg_temp) AS temp_avg, min(avg_temp) AS temp_low, max(avg_temp) AS temp_high,
    avg(avg_humidity) AS humidity_avg, min(avg_humidity) AS humidity_min, max(avg_humidity) AS humidity_max,
    avg(avg_wnd_spd) AS wind_speed_avg, min(avg_wnd_spd) AS wind_speed_low, max(avg_wnd_spd) AS wind_speed_high,
    max(avg_wnd_gust) AS wind_gust_max, avg(avg_dewpt) AS dew_point_avg, avg(avg_wnd_chill) AS windchill_avg,
    avg(avg_heat_indx) AS heatindex_avg, max(pressure_max) AS pressure_max, min(pressure_min) AS pressure_min,
    avg(pressure_trend) AS pressure_trend,
    coalesce(sum(total_precip), 0) AS precip_total, max(solar_rad_max) AS solar_rad_max, max(uv_max) AS uv_max
  FROM raw GROUP BY station_id, CAST(local_time AS DATE)"""

ROLLUPS_CTE = RAW_CTE + f""",
hourly AS ({HOURLY_SELECT}),
daily AS ({DAILY_SELECT}),
stations AS (
  SELECT DISTINCT ids['twc'] AS station_id FROM station_registry
  WHERE kind = 'pws' AND ids['twc'] IS NOT NULL AND ids['twc'] <> ''
)"""

PWS_OBSERVATIONS_FLAT_SQL = "WITH " + FLAT_OBSERVATIONS_CTE + f"""
SELECT file_id, file_path, pos, {RAW_COLUMN_LIST} FROM flat"""

DEDUP_RAW_OBSERVATIONS_SQL = "WITH " + RAW_CTE + "\nSELECT * FROM raw"

ROLLUP_HOURLY_SQL = "WITH " + RAW_CTE + HOURLY_SELECT

ROLLUP_DAILY_SQL = "WITH " + RAW_CTE + DAILY_SELECT

LANDED_FILE_HEALTH_SQL = """
WITH f AS (
  SELECT station_alias, landed_at,
    CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
         WHEN json_type(body) <> 'OBJECT' OR json_type(json_extract(body, '$.observations')) IS DISTINCT FROM 'ARRAY'
           THEN 'error_body'
         WHEN json_array_length(json_extract(body, '$.observations')) = 0 THEN 'empty'
         ELSE 'with_observations' END AS status,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(json_extract(body, '$.observations')) = 'ARRAY'
         THEN json_array_length(json_extract(body, '$.observations')) END AS n
  FROM pws_files
)
SELECT station_alias, count(*) AS files,
  count(*) FILTER (WHERE status = 'with_observations') AS with_observations,
  count(*) FILTER (WHERE status = 'empty') AS empty,
  count(*) FILTER (WHERE status = 'error_body') AS error_body,
  count(*) FILTER (WHERE status = 'unparseable') AS unparseable,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS observations,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM f GROUP BY station_alias"""

_AS_OF = f"TIMESTAMP '{AS_OF}'"


def _exact(col: str) -> str:
    """The value as an exact decimal with ten places."""
    return f"CAST({col} AS DECIMAL(38,10))"


def _cents(expr: str) -> str:
    """A value rounded to two places, ties to even, on its exact decimal."""
    return f"CAST(round_even({_exact(expr)}, 2) AS DOUBLE)"


def _mean_cents(col: str) -> str:
    """Mean of ``col`` rounded to two places, ties to even, in exact integer arithmetic.

    The decimal sum scaled to an integer is divided by the count (times the
    scale left over), and the remainder decides the rounding, so a mean that
    falls on a tie stays on it.
    """
    n = f"CAST(sum({_exact(col)}) * 10000000000 AS HUGEINT)"
    d = f"(count({col}) * CAST(100000000 AS HUGEINT))"
    q, r = f"(abs({n}) // {d})", f"(abs({n}) % {d})"
    return (f"(sign({n}) * ({q} + CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} THEN {q} % 2 ELSE 0 END)"
            f" / 100.0)")


PERIOD_SUMMARY_SQL = "WITH " + ROLLUPS_CTE + f""",
rows AS (SELECT * FROM hourly WHERE station_id IN (SELECT station_id FROM stations)
         AND hour >= {_AS_OF} - INTERVAL 30 DAY),
agg AS (
  SELECT station_id, {_mean_cents('temp_avg')} a1, min(temp_avg) a2, max(temp_avg) a3,
    {_mean_cents('humidity_avg')} a4, {_mean_cents('wind_speed_avg')} a5, min(wind_speed_avg) a6,
    max(wind_speed_avg) a7, max(wind_gust_max) a8, {_mean_cents('dew_point_avg')} a9,
    {_mean_cents('windchill_avg')} a10, {_mean_cents('heatindex_avg')} a11, {_mean_cents('pressure_avg')} a12,
    sum({_exact('precip_total')}) a13, max(solar_rad_max) a14, max(uv_max) a15
  FROM rows GROUP BY station_id
)
SELECT s.station_id, a1 AS temp_avg, {_cents('a2')} AS temp_low, {_cents('a3')} AS temp_high,
  a4 AS humidity_avg, a5 AS wind_speed_avg, {_cents('a6')} AS wind_speed_low,
  {_cents('a7')} AS wind_speed_high, {_cents('a8')} AS wind_gust_max, a9 AS dew_point_avg,
  a10 AS windchillAvg, a11 AS heatindexAvg, a12 AS pressureTrend,
  {_cents('coalesce(a13, 0)')} AS precip_total, {_cents('a14')} AS solar_rad_max, {_cents('a15')} AS uv_max,
  0.0 AS precipRate
FROM stations s LEFT JOIN agg USING (station_id)"""

GRAPH_SERIES_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT strftime(CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M') AS ts, CAST(temp_avg AS DOUBLE) AS value
FROM daily
WHERE station_id = (SELECT min(station_id) FROM stations)
  AND CAST(date AS TIMESTAMP) >= {_AS_OF} - INTERVAL 365 DAY
ORDER BY ts"""

GRAPH_SERIES_MEAN_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT strftime(hour, '%Y-%m-%d %H:%M') AS ts, avg(temp_avg) AS value
FROM hourly
WHERE station_id IN (SELECT station_id FROM stations) AND hour >= {_AS_OF} - INTERVAL 7 DAY
GROUP BY hour ORDER BY ts"""

RECENT_ROWS_BY_HOURS_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT * FROM hourly
WHERE station_id IN (SELECT station_id FROM stations) AND hour >= {_AS_OF} - INTERVAL 48 HOUR
ORDER BY hour DESC, station_id"""

RECENT_ROWS_BY_LIMIT_SQL = "WITH " + ROLLUPS_CTE + """
SELECT * FROM hourly WHERE station_id IN (SELECT station_id FROM stations)
ORDER BY hour DESC, station_id LIMIT 100"""

LATEST_OBSERVATION_SQL = "WITH " + ROLLUPS_CTE + """
SELECT * FROM raw WHERE station_id IN (SELECT station_id FROM stations)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY local_time DESC) = 1"""

TABLE_FRESHNESS_SQL = "WITH " + ROLLUPS_CTE + """
SELECT 'weather_raw' AS table_name, station_id, max(local_time) AS latest, count(*) AS row_count
FROM raw GROUP BY station_id
UNION ALL
SELECT 'weather_hourly', station_id, max(hour), count(*) FROM hourly GROUP BY station_id
UNION ALL
SELECT 'weather_daily', station_id, CAST(max(date) AS TIMESTAMP), count(*) FROM daily GROUP BY station_id"""

DISTINCT_STATIONS_SQL = "WITH " + RAW_CTE + """
SELECT DISTINCT station_id FROM raw WHERE station_id IS NOT NULL"""

DERIVE_DEWPOINT_SQL = "WITH " + RAW_CTE + """,
t AS (SELECT station_id, local_time, (avg_temp - 32) * 5 / 9 AS tc, avg_humidity AS rh FROM raw),
g AS (SELECT *, 17.625 * tc / (243.04 + tc) + ln(rh / 100) AS gamma FROM t WHERE rh > 0)
SELECT t.station_id, t.local_time,
  CASE WHEN t.tc IS NOT NULL AND t.rh > 0 THEN 243.04 * g.gamma / (17.625 - g.gamma) END AS dewpoint_c
FROM t LEFT JOIN g USING (station_id, local_time)"""

VALIDATE_RAW_OBSERVATIONS_SQL = "WITH " + RAW_CTE + """,
flags AS (
  SELECT station_id, local_time, list_filter([
    CASE WHEN avg_humidity < 0 OR avg_humidity > 100 THEN 'humidity_range' END,
    CASE WHEN total_precip < 0 OR precip_rate < 0 THEN 'precip_negative' END,
    CASE WHEN qcStatus = '-1' THEN 'qc_failed' END,
    CASE WHEN avg_temp < -60 OR avg_temp > 135 THEN 'temp_range' END,
    CASE WHEN avg_wnd_spd < 0 OR avg_wnd_gust < 0 OR wnd_spd_max < 0 THEN 'wind_negative' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM raw
)
SELECT * FROM flags WHERE len(reasons) > 0"""

# By its law, inserting the later files' new keys gives the raw table of all files.
INSERT_NEW_OBSERVATIONS_SQL = DEDUP_RAW_OBSERVATIONS_SQL

# By its law, upserting the touched buckets gives the hourly rollup of all files.
UPSERT_HOURLY_ROLLUP_SQL = ROLLUP_HOURLY_SQL

DELETE_STATIONS_SQL = "WITH " + ROLLUPS_CTE + """
SELECT * FROM raw WHERE station_id IS NULL OR station_id <> (SELECT min(station_id) FROM stations)"""

BACKFILL_TIME_COLUMNS_SQL = "WITH " + RAW_CTE + """
SELECT *, date_trunc('hour', local_time) AS hour, CAST(local_time AS DATE) AS day FROM raw"""

DROP_HOURLY_SOLAR_UV_SQL = "WITH " + RAW_CTE + f"""
SELECT * EXCLUDE (solar_rad_max, uv_max) FROM ({HOURLY_SELECT})"""

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["LANDING_CUTOFF"]
