"""Neighbours: exact scores and order, recall against brute force over several blocks, vectors that take no part."""

import numpy as np
import pytest

from stratus.llm.neighbours import nearest

KIND = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("scale", [False, True])
def test_recall_against_brute_force(spark, scale):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 24)).astype(np.float32)
    x = x if scale else x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], KIND)
    got = nearest(rows, rows.filter("vec_id % 30 = 0"), 20, block_rows=1100, block_queries=40).collect()
    assert len(got) == 100 * 20
    wide, hits = x.astype(float), 0
    for q in range(0, 3000, 30):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        score = wide @ wide[q]
        assert [r[0] for r in mine] == list(range(1, 21)) and all(abs(score[v] - s) < 1e-12 for _, v, s in mine)
        assert [(-s, v) for _, v, s in mine] == sorted((-s, v) for _, v, s in mine)
        score[q] = -np.inf
        hits += len({v for _, v, _ in mine} & set(np.argsort(-score)[:20].tolist()))
    assert hits >= 0.9 * 2000


@pytest.mark.parametrize("count, equal", [(2, 1), (30, 1), (500, 11)])
def test_every_query_gets_all_its_neighbours(spark, count, equal):
    x = np.random.default_rng(2).standard_normal((count, 16))
    x[:equal] = x[0]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], KIND)
    got = nearest(rows, rows, 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(count), min(20, count - 1))


def test_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [
        (50, None), (51, [0.0, 0.0]), (52, [float("nan"), 1.0]), (53, [None, 1.0]), (54, [float("inf"), 0.0]), (55, [1.0]),
        (56, []), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, KIND)
    got = nearest(table, table, 5).collect()
    assert {r.query_id for r in got} == set(range(40))
    assert sorted(r.vec_id for r in got if r.query_id == 2) == [0, 1, 3, 4, 5]
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0
