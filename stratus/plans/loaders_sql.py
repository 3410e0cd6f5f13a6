"""Reference SQL (DuckDB dialect) for the day-file loader."""

from __future__ import annotations

from stratus.schemas import DAY_FILE_FIELDS

_DUCK = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}


def _schema() -> str:
    top = [f'"{p}":"{_DUCK.get(d.simpleString(), "VARCHAR")}"' for p, _, d in DAY_FILE_FIELDS
           if not p.startswith("imperial.")]
    nested = [f'"{p.split(".", 1)[1]}":"{_DUCK.get(d.simpleString(), "VARCHAR")}"' for p, _, d in DAY_FILE_FIELDS
              if p.startswith("imperial.")]
    return '{"observations":[{' + ",".join(top) + ',"imperial":{' + ",".join(nested) + "}}]}"


def _col(path: str, name: str, dtype) -> str:
    ref = "o." + path
    if dtype.simpleString() == "timestamp_ntz":
        return f"try_strptime({ref}, '%Y-%m-%d %H:%M:%S') AS {name}"
    return f"{ref} AS {name}"


LOAD_DAY_FILES_SQL = f"""
WITH parsed AS (
  SELECT file_id, file_path, landed_at, from_json(body, '{_schema()}') AS j FROM pws_files
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
el AS (
  SELECT p.file_id, p.file_path, p.landed_at, u.pos, p.j.observations[u.pos + 1] AS o
  FROM parsed p, unnest(range(len(p.j.observations))) AS u(pos) WHERE p.j.observations IS NOT NULL
),
rows AS (
  SELECT file_id, file_path, landed_at, pos, {", ".join(_col(p, n, d) for p, n, d in DAY_FILE_FIELDS)}
  FROM el WHERE o.imperial IS NOT NULL
)
SELECT {", ".join(n for _, n, _ in DAY_FILE_FIELDS)} FROM rows
WHERE station_id IS NOT NULL AND local_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, local_time ORDER BY landed_at, file_path, file_id, pos) = 1"""
