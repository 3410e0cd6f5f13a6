"""The station registry as a dimension table.

Entries are keyed ``kind:CODE`` and carry provider ids, display names by
provider, a location, free-form metadata and a name preference order.
Change requests are applied in sequence order; since each field's final
value is "the last non-empty write", the fold is computed per
(key, provider) or (key, meta key) with ``max_by`` rather than by
collecting a key's whole history in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import LOCATION, STRING_MAP
from stratus.operators.graph import connected_components

DEFAULT_NAME_ORDER = ["twc", "awc", "ndbc"]
REGISTRY_COLUMNS = ["key", "kind", "ids", "names", "location", "meta", "preferred_name_order"]


def station_key(kind: Column, code: Column) -> Column:
    return F.concat(F.lower(kind), F.lit(":"), F.upper(code))


def _empty_map() -> Column:
    return F.create_map().cast(STRING_MAP)


def _default_order() -> Column:
    return F.array(*[F.lit(p) for p in DEFAULT_NAME_ORDER])


def _last_entries(updates: DataFrame, map_col: str, key_fn, value_fn, seq: list[str]) -> DataFrame:
    """Per (key, map key) the value of the latest non-empty write, as a map per key."""
    entries = updates.select("key", *seq, F.explode(F.col(map_col)).alias("k", "v"))
    entries = entries.filter(F.col("v").isNotNull() & (F.col("v") != "") & F.col("k").isNotNull())
    entries = entries.select("key", *seq, key_fn(F.col("k")).alias("k"), value_fn(F.col("v")).alias("v"))
    last = entries.groupBy("key", "k").agg(F.max_by("v", F.struct(*seq)).alias("v"))
    return last.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias(map_col))


def _overlay(old: Column, new: Column) -> Column:
    """``old`` with ``new``'s entries written over it (either may be null)."""
    base = F.coalesce(old, _empty_map())
    return F.when(new.isNull(), base).otherwise(
        F.map_zip_with(base, new, lambda k, v1, v2: F.coalesce(v2, v1)))


def upsert_stations(registry: DataFrame, updates: DataFrame, seq: str = "update_id") -> DataFrame:
    """The registry after applying ``updates`` in ``seq`` order.

    ids are set as ``ids[lower(provider)] = upper(value)`` and names as
    ``names[lower(provider)] = value``; empty values are skipped.  Metadata
    entries overwrite by key.  The location changes only when both
    coordinates are given; a non-empty preference list replaces the old one,
    lower-cased.  A new key starts from defaults.
    """
    u = updates.withColumn("key", station_key(F.col("kind"), F.col("code"))).filter(F.col("code").isNotNull())
    ids = _last_entries(u, "ids_by_provider", F.lower, F.upper, [seq]).withColumnRenamed("ids_by_provider", "u_ids")
    names = _last_entries(u, "name_by_provider", F.lower, lambda v: v, [seq]) \
        .withColumnRenamed("name_by_provider", "u_names")
    meta = _last_entries(u, "meta", lambda k: k, lambda v: v, [seq]).withColumnRenamed("meta", "u_meta")
    has_loc = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    has_order = F.col("preferred_name_order").isNotNull() & (F.size("preferred_name_order") > 0)
    scalars = u.groupBy("key").agg(
        F.first(F.lower("kind")).alias("u_kind"),
        F.max_by(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")),
                 F.when(has_loc, F.col(seq))).alias("u_location"),
        F.max_by(F.transform("preferred_name_order", F.lower), F.when(has_order, F.col(seq))).alias("u_order"),
    )
    changes = scalars.join(ids, "key", "left").join(names, "key", "left").join(meta, "key", "left")
    return _apply(registry, changes)


def _apply(registry: DataFrame, changes: DataFrame) -> DataFrame:
    for c in ("u_kind", "u_location", "u_order", "u_ids", "u_names", "u_meta"):
        if c not in changes.columns:
            dtype = {"u_kind": "string", "u_location": LOCATION, "u_order": T.ArrayType(T.StringType())}.get(c, STRING_MAP)
            changes = changes.withColumn(c, F.lit(None).cast(dtype))
    old = registry.select(*REGISTRY_COLUMNS).withColumn("_old", F.lit(True))
    j = old.join(changes, "key", "full_outer")
    existing = F.col("_old").isNotNull()
    return j.select(
        "key",
        F.when(existing, F.col("kind")).otherwise(F.col("u_kind")).alias("kind"),
        _overlay(F.when(existing, F.col("ids")), F.col("u_ids")).alias("ids"),
        _overlay(F.when(existing, F.col("names")), F.col("u_names")).alias("names"),
        F.coalesce(F.col("u_location").cast(LOCATION), F.when(existing, F.col("location"))).alias("location"),
        _overlay(F.when(existing, F.col("meta")), F.col("u_meta")).alias("meta"),
        F.coalesce(F.col("u_order"), F.when(existing, F.col("preferred_name_order")), _default_order())
         .alias("preferred_name_order"),
    )


def link_provider_ids(registry: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``ids[lower(provider)] = upper(provider_id)`` per link, latest link winning.

    An unknown key gets a stub entry whose kind is the text before its first ``:``.
    """
    l = links.filter(F.col("canonical_key").isNotNull() & F.col("provider").isNotNull())
    last = (l.groupBy(F.col("canonical_key").alias("key"), F.lower("provider").alias("k"))
             .agg(F.max_by(F.upper("provider_id"), F.struct("linked_at", "link_id")).alias("v")))
    ids = last.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("u_ids"))
    changes = ids.withColumn("u_kind", F.substring_index(F.col("key"), ":", 1))
    return _apply(registry, changes)


def display_names(registry: DataFrame) -> DataFrame:
    """First non-empty name in preference order, else the smallest provider's name, else null."""
    names = F.col("names")
    preferred = F.filter(F.transform(F.coalesce(F.col("preferred_name_order"), F.array().cast("array<string>")),
                                     lambda p: F.try_element_at(names, p)),
                         lambda x: x.isNotNull() & (x != ""))
    fallback = F.when(F.size(F.map_keys(names)) > 0, F.try_element_at(names, F.array_min(F.map_keys(names))))
    return registry.select("key", F.coalesce(F.get(preferred, 0), fallback).alias("display_name"))


def id_index(registry: DataFrame) -> DataFrame:
    """(provider, upper(id)) -> smallest key carrying that id."""
    e = registry.select("key", F.explode("ids").alias("provider", "id"))
    return (e.filter(F.col("id").isNotNull())
             .groupBy("provider", F.upper("id").alias("uid")).agg(F.min("key").alias("by_id")))


def resolve_rows(rows: DataFrame, registry: DataFrame, code: str = "code") -> DataFrame:
    """``rows`` (with ``provider`` and ``code`` columns) plus ``canonical_key``.

    A code resolves to the smallest key carrying it as that provider's id
    (case-insensitive); a personal-station code not found that way resolves
    through the station alias.  Both lookups are joins with tables derived
    from the registry alone, so rows of any volume resolve in one pass.
    """
    idx = id_index(registry).withColumnRenamed("provider", "_idx_provider")
    alias = (registry.filter(F.col("kind") == "pws")
                     .select("key", F.col("meta").getItem("alias").alias("_alias"))
                     .filter(F.col("_alias").isNotNull())
                     .groupBy("_alias").agg(F.min("key").alias("by_alias")))
    j = rows.join(idx, (F.col("provider") == F.col("_idx_provider")) & (F.upper(F.col(code)) == F.col("uid")), "left")
    j = j.join(alias, (F.col("provider") == "twc") & (F.col(code) == F.col("_alias")), "left")
    return (j.withColumn("canonical_key", F.coalesce("by_id", "by_alias"))
             .drop("_idx_provider", "uid", "by_id", "_alias", "by_alias"))


def resolve_codes(codes: DataFrame, registry: DataFrame) -> DataFrame:
    """Canonical key for each distinct (provider, code); aliases resolve personal stations."""
    return resolve_rows(codes.select("provider", "code").distinct(), registry).select(
        "provider", "code", "canonical_key")


def identity_groups(registry: DataFrame) -> DataFrame:
    """Keys linked by a shared (lower provider, upper non-empty id), transitively.

    Each key is joined to an id node (a star per id, never all pairs), and
    components of that bipartite graph give the groups.
    """
    e = registry.select("key", F.explode("ids").alias("p", "id"))
    e = e.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    edges = e.select(F.col("key").alias("src"),
                     F.concat(F.lit("\u0000"), F.lower("p"), F.lit("\u0000"), F.upper("id")).alias("dst"))
    comp = connected_components(edges)
    keys = registry.select("key").distinct()
    labelled = keys.join(comp.withColumnRenamed("node", "key"), "key", "left") \
                   .withColumn("component", F.coalesce("component", "key"))
    # Id nodes start with a NUL byte, so they sort before keys; label groups by their smallest key instead.
    group = labelled.groupBy("component").agg(F.min("key").alias("group_key"), F.count(F.lit(1)).alias("group_size"))
    return labelled.join(group, "component").select("key", "group_key", F.col("group_size").cast("long"))
