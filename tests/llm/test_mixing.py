"""Mixing: targets, sums kept exactly, expected copies kept, odd rows."""

import numpy as np

from stratus.llm.mixing import mix, settle, settle_equal, source_targets, take_mix


def shared(sizes, weights, most=3):
    """Shares by repeated resharing of what is over the limit."""
    target, open_, left = {}, list(range(len(sizes))), sum(sizes)
    while True:
        unit = left / sum(weights[i % 3] for i in open_)
        over = [i for i in open_ if weights[i % 3] * unit > most * sizes[i]]
        if not over:
            return [target.get(i, weights[i % 3] * unit) for i in range(len(sizes))]
        for i in over:
            target[i] = most * sizes[i]
            left -= target[i]
            open_.remove(i)


def test_targets_equal_repeated_resharing(spark):
    sizes = [3, 400, 900, 20, 1, 5000, 70]
    names = ["B", "a", "b", "ba", "é", "\U0001F600", None]
    got = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, size long")).collect()
    got = {r.source: r.target for r in got}
    assert np.allclose([got[n] for n in names], shared(sizes, (5, 2, 1)))


def test_rounding_keeps_sums_and_chances():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(1, 900, 40).astype(float))[::-1]
    total = np.zeros(40)
    for _ in range(3000):
        got = settle_equal(sizes, 0.3, rng.random(40))
        open_ = [v for v in got if 0 < v < 1]
        assert len(open_) <= 1 and abs((got * sizes).sum() - 0.3 * sizes.sum()) < 1e-6
        total += got
    assert np.abs(total / 3000 - 0.3).max() < 0.05
    share = rng.random(40)
    got = np.mean([settle(sizes, share, rng.random(40)) for _ in range(3000)], axis=0)
    assert np.abs(got - share).max() < 0.05


def test_sources_meet_targets_in_small_groups(spark):
    rng = np.random.default_rng(2)
    rows = [(i, ["a", "b", None, "d"][i % 4], "w " * int(rng.integers(0, 300))) for i in range(3000)] + [(9999, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first = {r.doc_id: r for r in mix(docs, group_rows=50).collect()}
    assert len(first) == len(rows)
    for source in ("a", "b", None, "d"):
        mine = [r for r in first.values() if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 150  # half of the longest document
        assert sum(r.size for r in mine) == mine[0].source_size and max(r.copies for r in mine) <= 3
    again = {r.doc_id: r for r in mix(docs.repartition(7), group_rows=50).collect()}
    assert first == again


def test_empty_and_wordless_tables(spark):
    kind = "doc_id long, source string, text string"
    assert mix(spark.createDataFrame([], kind)).count() == 0
    got = mix(spark.createDataFrame([(1, "a", None), (2, None, " \n")], kind)).collect()
    assert sorted((r.doc_id, r.taken, r.target) for r in got) == [(1, 0, 0.0), (2, 0, 0.0)]


def test_taking_repeats_and_drops_rows(spark):
    kind = "doc_id long, source string, text string, copies int"
    rows = [(i, "ab"[i % 2], "w " * (1 + i % 2 * 9), i) for i in range(200)] + [(None, "a", "w", None)]
    docs = spark.createDataFrame(rows, kind)
    taken, plan = take_mix(docs), {r.doc_id: r.copies for r in mix(docs).collect()}
    found = [r.copies for r in taken.collect()]
    assert taken.columns == docs.columns and all(found.count(i) == plan[i] for i in range(200))
    assert max(plan.values()) == 3 and min(plan.values()) == 0
