"""Live-condition responses: one request, one (possibly empty) response body."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import CURRENT_FIELDS, CURRENT_PAYLOAD, RAPID_FIELDS
from stratus.sources.pws import WITH_OBSERVATIONS, project_mapping, with_payload


def parse_responses(requests: DataFrame) -> DataFrame:
    """Requests with ``_first`` (first observation, or null) and ``ok``."""
    parsed = with_payload(requests, CURRENT_PAYLOAD)
    ok = F.col("status") == WITH_OBSERVATIONS
    return (parsed.withColumn("ok", ok)
                  .withColumn("_first", F.when(F.col("ok"), F.get(F.col("_payload.observations"), 0)))
                  .drop("_payload", "status", "body"))


def current_conditions(requests: DataFrame) -> DataFrame:
    """One row per request: the first observation's 17 fields and an expiry flag.

    An empty, invalid or error body (or an empty array) gives the requested
    station id as given, null measures and ``expired = true``.  ``fallback``
    is always false: stored data is never substituted.
    """
    parsed = parse_responses(requests.select("request_id", "station_id", "requested_at", "body"))
    fields = project_mapping("_first", CURRENT_FIELDS)
    station = F.when(F.col("ok"), fields[0]).otherwise(F.col("station_id")).alias("station_id")
    return parsed.select("request_id", station, *fields[1:],
                         (~F.col("ok")).alias("expired"), F.lit(False).alias("fallback"),
                         "requested_at")


CURRENT_COLUMNS = ["request_id", "station_id"] + [name for _, name, _ in CURRENT_FIELDS[1:]] + ["expired", "fallback"]


def rapid_rows(requests: DataFrame) -> DataFrame:
    """Five-minute feed rows (18 columns) from responses that carry an observation.

    ``station_id`` is still the provider id here; :func:`stratus.operators.registry`
    maps it to the local alias.
    """
    parsed = parse_responses(requests.select("request_id", "requested_at", "body"))
    return parsed.filter("ok").select("request_id", "requested_at", *project_mapping("_first", RAPID_FIELDS))
