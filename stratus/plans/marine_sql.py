"""Reference SQL (DuckDB dialect) for the buoy and airport queries at their default parameters."""

from __future__ import annotations

from stratus.plans.marine import AS_OF_UTC, INGESTED_AT, WINDOW_HOURS
from stratus.sources.buoy import HEADER_RENAMES, MISSING_MARKERS
from stratus.schemas import BUOY_MEASURES

_rename = "CASE n " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in HEADER_RENAMES.items()) + " ELSE n END"


def _pick(name: str) -> str:
    return f"vals[list_position(names, '{name}')]"


def _measure(name: str) -> str:
    v = f"TRY_CAST({_pick(name)} AS DOUBLE)"
    marker = MISSING_MARKERS.get(name)
    return f"CASE WHEN {v} <> {marker} THEN {v} END AS {name}" if marker is not None else f"{v} AS {name}"


_SHARED = ["WDIR", "WSPD", "GST"]


def _combine(m: str) -> str:
    std = f"max(CASE WHEN mode = 'stdmet' THEN {m} END)"
    cw = f"max(CASE WHEN mode = 'cwind' THEN {m} END)"
    if m in _SHARED:
        return f"coalesce({std}, {cw}) AS {m}"
    return f"{cw} AS {m}" if m == "GDR" else f"{std} AS {m}"


BUOY_RECORDS_CTE = f"""
heads AS (
  SELECT file_path, arg_max(line, (landed_at, line_id)) AS header FROM buoy_lines WHERE line_no = 1
  GROUP BY file_path
),
names AS (
  SELECT file_path,
    list_transform(string_split_regex(trim(regexp_replace(header, '^\\s*#', '')), '\\s+'), lambda n: {_rename})
      AS names
  FROM heads
),
lines AS (
  SELECT b.landed_at, b.file_path, b.line_no, n.names, string_split_regex(trim(b.line), '\\s+') AS vals,
    regexp_extract(b.file_path, '^ndbc/([^/]+)/([^/]+)/', 1) AS mode,
    regexp_extract(b.file_path, '^ndbc/([^/]+)/([^/]+)/', 2) AS station_id
  FROM buoy_lines b JOIN names n USING (file_path)
  WHERE b.line_no <> 1 AND NOT starts_with(b.line, '#') AND trim(b.line) <> ''
),
parts AS (
  SELECT *, TRY_CAST({_pick('year')} AS INTEGER) AS y0, TRY_CAST({_pick('month')} AS INTEGER) AS mo,
    TRY_CAST({_pick('day')} AS INTEGER) AS d, coalesce(TRY_CAST({_pick('hour')} AS INTEGER), 0) AS h,
    coalesce(TRY_CAST({_pick('minute')} AS INTEGER), 0) AS mi
  FROM lines
),
typed AS (
  SELECT mode, station_id, landed_at, file_path, line_no,
    CAST(TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
      CASE WHEN y0 < 70 THEN y0 + 2000 WHEN y0 < 100 THEN y0 + 1900 ELSE y0 END, mo, d, h, mi) AS TIMESTAMP)
      AS TIMESTAMPTZ) AS time_utc,
    {", ".join(_measure(m) for m in BUOY_MEASURES)},
    CASE WHEN TRY_CAST({_pick('GTIME')} AS DOUBLE) <> 9999 THEN {_pick('GTIME')} END AS GTIME
  FROM parts
  WHERE y0 IS NOT NULL AND mo IS NOT NULL AND d IS NOT NULL
),
best AS (
  SELECT * FROM typed WHERE time_utc IS NOT NULL AND station_id <> ''
  QUALIFY row_number() OVER (PARTITION BY station_id, mode, time_utc
                             ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
),
records AS (
  SELECT station_id, time_utc, {", ".join(_combine(m) for m in BUOY_MEASURES)},
    max(CASE WHEN mode = 'cwind' THEN GTIME END) AS GTIME
  FROM best GROUP BY station_id, time_utc
)"""

_T = """coalesce(nullif(obsTime, ''), nullif(dateTime, ''), nullif(valid, ''))"""

METAR_CTE = f"""
m0 AS (
  SELECT upper(coalesce(nullif(icaoId, ''), nullif(station, ''), nullif(siteId, ''))) AS station_id,
    trim({_T}) AS t, tempC AS temp_c, dewpointC AS dewpoint_c,
    coalesce(nullif(windSpeedKt, 0), windSpeed) * 0.514444 AS wind_mps,
    coalesce(nullif(windGustKt, 0), windGust) * 0.514444 AS gust_mps,
    coalesce(nullif(altimInHg, 0), altimeter) * 33.8639 AS pressure_hpa, fetched_at, report_id
  FROM metar_reports
),
m1 AS (
  SELECT *, CASE
      WHEN regexp_full_match(t, '\\d{{1,12}}') THEN to_timestamp(CAST(t AS BIGINT))
      WHEN regexp_matches(t, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{1,2}}:\\d{{2}}') THEN
        TRY_CAST(CASE WHEN regexp_matches(t, '(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN t ELSE t || 'Z' END
                 AS TIMESTAMPTZ)
    END AS time_utc
  FROM m0
),
metar AS (
  SELECT 'METAR' AS source, station_id, time_utc, temp_c, dewpoint_c, wind_mps, gust_mps, pressure_hpa
  FROM m1 WHERE station_id IS NOT NULL AND time_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, time_utc
                             ORDER BY fetched_at DESC NULLS LAST, report_id DESC NULLS LAST) = 1
)"""

PARSE_BUOY_TEXT_SQL = "WITH " + BUOY_RECORDS_CTE + "\nSELECT * FROM records"

NORMALIZE_METAR_REPORTS_SQL = "WITH " + METAR_CTE + "\nSELECT * FROM metar"

_SINCE = f"(TIMESTAMPTZ '{AS_OF_UTC}' - INTERVAL {WINDOW_HOURS} HOUR)"

NORMALIZE_BUOY_SQL = "WITH " + BUOY_RECORDS_CTE + f"""
SELECT 'BUOY' AS source, station_id, time_utc, ATMP AS temp_c, DEWP AS dewpoint_c, WSPD AS wind_mps,
  GST AS gust_mps, PRES AS pressure_hpa, WTMP AS sea_temp_c
FROM records WHERE time_utc >= {_SINCE}"""


def _magnus(x: str) -> str:
    return f"(17.625 * ({x}) / (243.04 + ({x})))"


def _rh(t: str, td: str) -> str:
    return (f"CASE WHEN ({t}) IS NOT NULL AND ({td}) IS NOT NULL THEN "
            f"least(100.0, greatest(0.0, 100.0 * exp({_magnus(td)}) / exp({_magnus(t)}))) END")


DERIVE_HUMIDITY_SQL = "WITH " + BUOY_RECORDS_CTE + "," + METAR_CTE + f"""
SELECT source, station_id, time_utc, {_rh('temp_c', 'dewpoint_c')} AS humidity FROM metar
UNION ALL
SELECT 'BUOY', station_id, time_utc, {_rh('ATMP', 'DEWP')} FROM records"""

MARINE_AIRPORT_SUMMARY_SQL = "WITH " + BUOY_RECORDS_CTE + "," + METAR_CTE + f""",
obs AS (
  SELECT 'BUOY' AS source, station_id, time_utc, ATMP AS temp_c, DEWP AS dewpoint_c, WSPD AS wind_mps,
    GST AS gust_mps, PRES AS pressure_hpa, WTMP AS sea_temp_c
  FROM records WHERE time_utc >= {_SINCE}
    AND station_id IN (SELECT ids['ndbc'] FROM station_registry WHERE kind = 'ndbc')
  UNION ALL
  SELECT source, station_id, time_utc, temp_c, dewpoint_c, wind_mps, gust_mps, pressure_hpa, NULL
  FROM metar WHERE time_utc >= {_SINCE}
    AND station_id IN (SELECT upper(ids['awc']) FROM station_registry WHERE kind = 'icao')
),
conv AS (
  SELECT source, station_id, time_utc, {_rh('temp_c', 'dewpoint_c')} AS humidity,
    temp_c * 9 / 5 + 32 AS t, dewpoint_c * 9 / 5 + 32 AS td, wind_mps * 2.236936 AS w,
    gust_mps * 2.236936 AS g, pressure_hpa / 33.8639 AS p, sea_temp_c * 9 / 5 + 32 AS s
  FROM obs
),
agg AS (
  SELECT source, station_id, count(*) AS n, min(time_utc) AS t0, max(time_utc) AS t1, avg(t) AS temp_avg,
    min(t) AS temp_low, max(t) AS temp_high, avg(humidity) AS humidity_avg, avg(td) AS dew_point_avg,
    avg(w) AS wind_speed_avg, min(w) AS wind_speed_low, max(w) AS wind_speed_high, max(g) AS wind_gust_max,
    avg(p) AS pressure_avg, avg(s) AS sea_temp_avg
  FROM conv GROUP BY source, station_id
),
listed AS (
  SELECT DISTINCT 'BUOY' AS source, ids['ndbc'] AS station_id FROM station_registry
  WHERE kind = 'ndbc' AND ids['ndbc'] IS NOT NULL AND ids['ndbc'] <> ''
  UNION
  SELECT DISTINCT 'METAR', upper(ids['awc']) FROM station_registry
  WHERE kind = 'icao' AND ids['awc'] IS NOT NULL AND ids['awc'] <> ''
)
SELECT l.source, l.station_id, CAST({WINDOW_HOURS} AS INTEGER) AS period_hours,
  CAST(coalesce(n, 0) AS BIGINT) AS count, t0 AS time_start_utc, t1 AS time_end_utc, temp_avg, temp_low,
  temp_high, humidity_avg, dew_point_avg, wind_speed_avg, wind_speed_low, wind_speed_high, wind_gust_max,
  pressure_avg, CAST(sea_temp_avg AS DOUBLE) AS sea_temp_avg, 'us' AS units
FROM listed l LEFT JOIN agg USING (source, station_id)"""


def _populated(cols: list[str], where: str) -> str:
    mask = " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN {1 << i} ELSE 0 END)" for i, c in enumerate(cols))
    return f"""(
  SELECT station_id, sum(n) AS populated FROM (
    SELECT station_id, mask, n, bit_count(bit_or(mask) OVER (PARTITION BY station_id)) AS k FROM (
      SELECT station_id, {mask} AS mask, count(*) AS n FROM records WHERE {where} GROUP BY station_id, mask
    )
  ) WHERE k > 0 AND bit_count(mask) >= (3 * k + 9) // 10 GROUP BY station_id
)"""


BUOY_COVERAGE_REPORT_SQL = "WITH " + BUOY_RECORDS_CTE + f""",
listed AS (SELECT DISTINCT ids['ndbc'] AS station_id FROM station_registry
           WHERE kind = 'ndbc' AND ids['ndbc'] IS NOT NULL AND ids['ndbc'] <> ''),
air AS {_populated(["WDIR", "WSPD", "GST", "PRES", "ATMP", "DEWP"], "TRUE")},
ocean AS {_populated(["WVHT", "DPD", "APD", "MWD", "WTMP", "VIS", "PTDY", "TIDE"],
                     "(epoch(time_utc) % 3600) BETWEEN 420 AND 780")}
SELECT l.station_id, CAST(coalesce(air.populated, 0) AS BIGINT) AS air_populated,
  CAST(coalesce(ocean.populated, 0) AS BIGINT) AS ocean_10_populated
FROM listed l LEFT JOIN air USING (station_id) LEFT JOIN ocean USING (station_id)"""

LOAD_BUOY_TABLES_SQL = "WITH " + BUOY_RECORDS_CTE + f"""
SELECT station_id, time_utc, WDIR, WSPD, GST, PRES, ATMP, DEWP, TIMESTAMPTZ '{INGESTED_AT}' AS ingested_at
FROM records"""
