"""Backfill planning: fixed-length fetch chunks per station, minus those already landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_STEP_DAYS = 31
CHUNK_SPAN_DAYS = 30


def chunk_ids(stations: DataFrame, start: str, end: str, step_days: int = CHUNK_STEP_DAYS,
              span_days: int = CHUNK_SPAN_DAYS) -> DataFrame:
    """Every (station, chunk) in ``[start, end)``: starts every ``step_days``, ends ``span_days`` later or at ``end``."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if s >= e:
        return stations.select("station_id", "alias").limit(0).withColumns(
            {"chunk_start": F.lit(None).cast("date"), "chunk_end": F.lit(None).cast("date"),
             "chunk_id": F.lit(None).cast("string")})
    starts = F.sequence(F.lit(s), F.lit(e), F.expr(f"INTERVAL {step_days} DAYS"))
    rows = stations.select("station_id", "alias", F.explode(starts).alias("chunk_start"))
    rows = rows.filter(F.col("chunk_start") < F.lit(e))
    rows = rows.withColumn("chunk_end", F.least(F.date_add("chunk_start", span_days), F.lit(e)))
    return rows.withColumn("chunk_id", F.concat_ws("_", F.col("station_id"),
                                                   F.date_format("chunk_start", "yyyyMMdd"),
                                                   F.date_format("chunk_end", "yyyyMMdd")))


LANDED_PATTERN = r"/([^/]+)/([^/]+)\.json$"


def missing_chunks(stations: DataFrame, landed: DataFrame, start: str, end: str) -> DataFrame:
    """Chunks of ``stations`` (station_id, alias) whose ``<alias>/<chunk_id>.json`` has not landed."""
    have = landed.select(F.regexp_extract("file_path", LANDED_PATTERN, 1).alias("alias"),
                         F.regexp_extract("file_path", LANDED_PATTERN, 2).alias("chunk_id")).distinct()
    return chunk_ids(stations, start, end).join(have, ["alias", "chunk_id"], "left_anti") \
        .select("station_id", "alias", "chunk_start", "chunk_end", "chunk_id")
