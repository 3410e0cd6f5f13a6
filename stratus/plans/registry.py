"""Registry queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import quality, registry
from stratus.plans import marine, weather
from stratus.sources.tables import read_table


def registry_table(spark: SparkSession, root: str) -> DataFrame:
    """The station registry."""
    return read_table(spark, root, "station_registry")


def upsert_stations(spark: SparkSession, root: str) -> DataFrame:
    """The registry after applying every station update request in order."""
    return registry.upsert_stations(registry_table(spark, root), read_table(spark, root, "station_updates"))


def link_provider_ids(spark: SparkSession, root: str) -> DataFrame:
    """The registry with provider ids attached; unknown keys get stub entries."""
    return registry.link_provider_ids(registry_table(spark, root), read_table(spark, root, "provider_links"))


def station_display_names(spark: SparkSession, root: str) -> DataFrame:
    """A display name per registry entry, from its preferred provider order."""
    return registry.display_names(registry_table(spark, root))


def observed_codes(spark: SparkSession, root: str) -> DataFrame:
    """(provider, code) for every station seen in the observation tables."""
    pws = quality.distinct_stations(weather.raw_table(spark, root)).select(
        F.lit("twc").alias("provider"), F.col("station_id").alias("code"))
    awc = marine.metar_rows(spark, root).select(F.lit("awc").alias("provider"), F.col("station_id").alias("code"))
    ndbc = marine.buoy_records(spark, root).select(F.lit("ndbc").alias("provider"),
                                                   F.col("station_id").alias("code"))
    return pws.unionByName(awc).unionByName(ndbc).distinct()


def resolve_stations(spark: SparkSession, root: str) -> DataFrame:
    """Each provider station code seen in the observation tables mapped to its canonical registry key."""
    return registry.resolve_codes(observed_codes(spark, root), registry_table(spark, root))


def station_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Registry entries grouped transitively by shared provider ids."""
    linked = registry.link_provider_ids(registry_table(spark, root), read_table(spark, root, "provider_links"))
    return registry.identity_groups(linked)
