"""The older daily run over flat per-station day files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.rollups import rollup_basic
from stratus.sources.flat_days import normalize_flat_obs, read_station_days
from stratus.sources.tables import append_table


def legacy_day_run(spark: SparkSession, day_root: str, stations: list[str], as_of: str, warehouse: str,
                   days: int = 3) -> dict[str, DataFrame]:
    """Read the last ``days`` day files per station, normalise, roll up hourly and daily, append all three.

    Returns the three stored tables.
    """
    obs = normalize_flat_obs(read_station_days(spark, day_root, stations, as_of, days))
    obs = obs.filter(obs.station_id.isNotNull() & obs.local_time.isNotNull())
    out = {"observations": obs, "hourly": rollup_basic(obs, "hourly"), "daily": rollup_basic(obs, "daily")}
    w = warehouse.rstrip("/")
    for name, df in out.items():
        append_table(df, f"{w}/legacy_{name}")
    return {name: spark.read.parquet(f"{w}/legacy_{name}") for name in out}
