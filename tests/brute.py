"""Brute-force, single-process versions of registry operators for tests."""

from __future__ import annotations

import duckdb

DEFAULT_ORDER = ["twc", "awc", "ndbc"]


def _rows(path: str, order_by: str | None = None) -> list[dict]:
    q = f"SELECT * FROM read_parquet('{path}')" + (f" ORDER BY {order_by}" if order_by else "")
    cur = duckdb.connect().execute(q)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def registry(root: str) -> dict[str, dict]:
    out = {}
    for r in _rows(f"{root}/station_registry.parquet"):
        out[r["key"]] = {
            "kind": r["kind"], "ids": dict(r["ids"] or {}), "names": dict(r["names"] or {}),
            "location": None if r["location"] is None else (r["location"]["lat"], r["location"]["lon"]),
            "meta": dict(r["meta"] or {}), "order": list(r["preferred_name_order"] or []),
        }
    return out


def _new_entry(kind: str) -> dict:
    return {"kind": kind, "ids": {}, "names": {}, "location": None, "meta": {}, "order": list(DEFAULT_ORDER)}


def upsert_stations(root: str) -> dict[str, dict]:
    reg = registry(root)
    for u in _rows(f"{root}/station_updates.parquet", "update_id"):
        if u["code"] is None:
            continue
        key = u["kind"].lower() + ":" + u["code"].upper()
        e = reg.setdefault(key, _new_entry(u["kind"].lower()))
        for p, v in (u["ids_by_provider"] or {}).items():
            if v:
                e["ids"][p.lower()] = v.upper()
        for p, v in (u["name_by_provider"] or {}).items():
            if v:
                e["names"][p.lower()] = v
        if u["lat"] is not None and u["lon"] is not None:
            e["location"] = (u["lat"], u["lon"])
        for k, v in (u["meta"] or {}).items():
            if v:
                e["meta"][k] = v
        if u["preferred_name_order"]:
            e["order"] = [p.lower() for p in u["preferred_name_order"]]
    return reg


def link_provider_ids(root: str) -> dict[str, dict]:
    reg = registry(root)
    for l in _rows(f"{root}/provider_links.parquet", "linked_at, link_id"):
        key = l["canonical_key"]
        e = reg.setdefault(key, _new_entry(key.split(":", 1)[0]))
        e["ids"][l["provider"].lower()] = l["provider_id"].upper()
    return reg


def display_names(root: str) -> dict[str, str | None]:
    out = {}
    for key, e in registry(root).items():
        name = next((e["names"][p] for p in e["order"] if e["names"].get(p)), None)
        if name is None and e["names"]:
            name = e["names"][min(e["names"])]
        out[key] = name
    return out


def identity_groups(root: str) -> dict[str, tuple[str, int]]:
    reg = link_provider_ids(root)
    parent = {k: k for k in reg}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for key, e in reg.items():
        for p, v in e["ids"].items():
            if not v:
                continue
            tag = (p.lower(), v.upper())
            if tag in owner:
                a, b = find(owner[tag]), find(key)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[tag] = key
    members = {}
    for k in reg:
        members.setdefault(find(k), []).append(k)
    return {k: (min(m), len(m)) for m in members.values() for k in m}
