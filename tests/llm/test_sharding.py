"""Sharding: known jump hash values, even shards, few moves, gapless slots."""

import zlib

import numpy as np

from stratus.llm.sharding import assign_shards, jump_hash


def plain_jump(key, shards):
    at, nxt = -1, 0
    while nxt < shards:
        at = nxt
        key = (key * 2862933555777941757 + 1) % 2**64
        nxt = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_hash_matches_the_plain_loop():
    keys = np.array([0, 1, 42, 2**63, 2**64 - 1, *range(10**9, 10**9 + 500)], dtype=np.uint64)
    for shards in (1, 2, 40, 41, 1000):
        assert jump_hash(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]


def test_rows_slots_and_growth(spark):
    rows = [(i, "é" * (i % 7)) for i in range(4000)] + [(None, None), (None, "x"), (5, "again")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 10, blocks=8).collect()
    assert len(got) == len(rows)
    for shard in range(10):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine))) and 300 < len(mine) < 500
    moved = [r for r in got if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {10} and 250 < len(moved) < 480
    by_text = {(r.doc_id, r.size, r.text_crc32) for r in got}
    assert (3, 22, zlib.crc32("ééé".encode())) in by_text and (None, 16, 0) in by_text
    assert len({r.shard for r in got if r.doc_id is None}) == 1 and len({r.shard for r in got if r.doc_id == 5}) == 1


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
