"""Registry operators agree with a brute-force replay of the change requests."""

import os

import pytest

from stratus.plans import registry
from tests import brute


def _entry(r):
    return {"kind": r.kind, "ids": dict(r.ids or {}), "names": dict(r.names or {}),
            "location": None if r.location is None else (r.location.lat, r.location.lon),
            "meta": dict(r.meta or {}), "order": list(r.preferred_name_order or [])}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_upsert_stations_matches_sequential_replay(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.key: _entry(r) for r in registry.upsert_stations(spark, root).collect()}
    assert got == brute.upsert_stations(root)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_link_provider_ids_matches_sequential_replay(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.key: _entry(r) for r in registry.link_provider_ids(spark, root).collect()}
    assert got == brute.link_provider_ids(root)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_display_names_match(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.key: r.display_name for r in registry.station_display_names(spark, root).collect()}
    assert got == brute.display_names(root)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_identity_groups_match_union_find(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.key: (r.group_key, r.group_size) for r in registry.station_identity_groups(spark, root).collect()}
    assert got == brute.identity_groups(root)


def test_identity_groups_join_chains_transitively(spark):
    from stratus.operators.registry import identity_groups
    from stratus.schemas import STATION_REGISTRY
    # Made-up entries: a-b share a wmo id, b-c share a madis id, d stands alone.
    rows = [("k:a", "k", {"wmo": "1"}, {}, None, {}, []), ("k:b", "k", {"wmo": "1", "madis": "X"}, {}, None, {}, []),
            ("k:c", "k", {"MADIS": "x"}, {}, None, {}, []), ("k:d", "k", {"wmo": ""}, {}, None, {}, [])]
    out = {r.key: (r.group_key, r.group_size) for r in identity_groups(spark.createDataFrame(rows, STATION_REGISTRY)).collect()}
    assert out == {"k:a": ("k:a", 3), "k:b": ("k:a", 3), "k:c": ("k:a", 3), "k:d": ("k:d", 1)}
