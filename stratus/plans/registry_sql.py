"""Reference SQL (DuckDB dialect) for the registry queries."""

from __future__ import annotations

from stratus.plans.marine_sql import BUOY_RECORDS_CTE, METAR_CTE
from stratus.plans.weather_sql import RAW_CTE

STATION_DISPLAY_NAMES_SQL = """
SELECT key, coalesce(
    list_filter(list_transform(coalesce(preferred_name_order, []), lambda p: names[p]),
                lambda x: x IS NOT NULL AND x <> '')[1],
    CASE WHEN cardinality(names) > 0 THEN names[list_min(map_keys(names))] END) AS display_name
FROM station_registry"""

RESOLVE_STATIONS_SQL = "WITH " + RAW_CTE + "," + BUOY_RECORDS_CTE + "," + METAR_CTE + """,
codes AS (
  SELECT DISTINCT 'twc' AS provider, station_id AS code FROM raw WHERE station_id IS NOT NULL
  UNION SELECT DISTINCT 'awc', station_id FROM metar
  UNION SELECT DISTINCT 'ndbc', station_id FROM records
),
idx AS (
  SELECT e.provider, upper(e.id) AS uid, min(key) AS by_id
  FROM (SELECT key, unnest(map_keys(ids)) AS provider, unnest(map_values(ids)) AS id FROM station_registry) e
  WHERE e.id IS NOT NULL GROUP BY e.provider, upper(e.id)
),
alias AS (
  SELECT meta['alias'] AS alias, min(key) AS by_alias FROM station_registry
  WHERE kind = 'pws' AND meta['alias'] IS NOT NULL GROUP BY meta['alias']
)
SELECT c.provider, c.code, coalesce(idx.by_id, alias.by_alias) AS canonical_key
FROM codes c
LEFT JOIN idx ON idx.provider = c.provider AND idx.uid = upper(c.code)
LEFT JOIN alias ON c.provider = 'twc' AND alias.alias = c.code"""
