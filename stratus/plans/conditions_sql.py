"""Reference SQL (DuckDB dialect) for the live-condition queries."""

from __future__ import annotations

from stratus.schemas import CURRENT_FIELDS, RAPID_FIELDS

_DUCK = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}


def _schema(*mappings) -> str:
    top, nested = {}, {}
    for mapping in mappings:
        for path, _, dtype in mapping:
            t = _DUCK.get(dtype.simpleString(), "VARCHAR")
            if path.startswith("imperial."):
                nested.setdefault(path.split(".", 1)[1], t)
            else:
                top.setdefault(path, t)
    parts = [f'"{k}":"{v}"' for k, v in top.items()]
    inner = ",".join(f'"{k}":"{v}"' for k, v in nested.items())
    return '{"observations":[{' + ",".join(parts) + ',"imperial":{' + inner + "}}]}"


def _field(path: str, dtype, name: str, ok: str) -> str:
    ref = "f." + path
    kind = dtype.simpleString()
    if kind == "timestamp_ntz":
        ref = f"try_strptime({ref}, '%Y-%m-%d %H:%M:%S')"
    elif kind == "timestamp":
        ref = f"TRY_CAST({ref} AS TIMESTAMPTZ)"
    return f"CASE WHEN {ok} THEN {ref} END AS {name}"


RESPONSES_CTE = f"""
r0 AS (
  SELECT request_id, station_id AS requested_id, requested_at,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
         THEN from_json(body, '{_schema(CURRENT_FIELDS, RAPID_FIELDS)}') END AS j
  FROM pws_current
),
r1 AS (
  SELECT *, coalesce(len(j.observations) > 0, FALSE) AS ok, j.observations[1] AS f FROM r0
),
cc AS (
  SELECT request_id, CASE WHEN ok THEN f.stationID ELSE requested_id END AS station_id,
    {", ".join(_field(p, d, n, "ok") for p, n, d in CURRENT_FIELDS[1:])},
    NOT ok AS expired, FALSE AS fallback, requested_at
  FROM r1
)"""

CURRENT_CONDITIONS_SQL = "WITH " + RESPONSES_CTE + f"""
SELECT request_id, station_id, {", ".join(n for _, n, _ in CURRENT_FIELDS[1:])}, expired, fallback FROM cc"""

COMBINED_NOW_SQL = "WITH " + RESPONSES_CTE + """,
sel AS (SELECT DISTINCT upper(ids['twc']) AS sid FROM station_registry
        WHERE kind = 'pws' AND ids['twc'] IS NOT NULL AND ids['twc'] <> ''),
live AS (
  SELECT upper(station_id) AS sid, * FROM cc WHERE NOT expired AND station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(station_id) ORDER BY requested_at DESC NULLS LAST,
                                                             request_id DESC NULLS LAST) = 1
),
j AS (SELECT sel.sid, live.* EXCLUDE (sid) FROM sel LEFT JOIN live USING (sid))
SELECT round(sum(coalesce(temp, 0)) / count(*), 1) AS temp, round(sum(coalesce(humidity, 0)) / count(*), 1)
    AS humidity,
  round(sum(coalesce(wind_speed, 0)) / count(*), 1) AS wind_speed, round(sum(coalesce(precip, 0)), 2) AS precip,
  coalesce(bool_or(fallback) FILTER (WHERE request_id IS NOT NULL), FALSE) AS fallback,
  arg_max(timestamp_local, (requested_at, request_id)) FILTER (WHERE request_id IS NOT NULL) AS timestamp_local,
  count(request_id) AS stations_reporting
FROM j HAVING count(*) > 0"""

LOAD_RAPID_OBSERVATIONS_SQL = "WITH " + RESPONSES_CTE + f""",
rapid AS (
  SELECT request_id, requested_at, {", ".join(_field(p, d, n, "TRUE") for p, n, d in RAPID_FIELDS)}
  FROM r1 WHERE ok
),
idx AS (
  SELECT upper(ids['twc']) AS twc, arg_min(meta['alias'], key) AS alias FROM station_registry
  WHERE kind = 'pws' AND ids['twc'] IS NOT NULL AND meta['alias'] IS NOT NULL GROUP BY upper(ids['twc'])
),
named AS (
  SELECT coalesce(idx.alias, rapid.station_id) AS sid, rapid.* FROM rapid LEFT JOIN idx
    ON upper(rapid.station_id) = idx.twc
)
SELECT sid AS station_id, {", ".join(n for _, n, _ in RAPID_FIELDS[1:])}
FROM named WHERE sid IS NOT NULL AND local_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sid, local_time ORDER BY requested_at NULLS LAST,
                                                         request_id NULLS LAST) = 1"""
