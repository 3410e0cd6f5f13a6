"""Hard negatives against a comparison of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm.hard_negatives import Index, hard_negatives


def brute(rows, anchors, positives=5, negatives=5, percent=80):
    out = []
    for a, va, la in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(va @ v), i, label) for i, v, label in rows if i != a and len(v) == len(va))
        for ps, p, _ in [x for x in scored if x[2] == la][:positives]:
            fits = [x for x in scored if x[2] != la and percent * -ps <= 100 * -x[0] <= 100 * -ps]
            out += [(a, p, k, n, -ps, -ns) for k, (ns, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_all_pairs(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(600):
        v = centres[i % 6] + spread * rng.normal(size=12)
        rows.append((i, (v / np.linalg.norm(v)).tolist(), i % 6 if i % 5 else (i + 1) % 6))
    rows += [(600 + i, rows[7][1], i % 2) for i in range(40)]  # ties
    rows += [(700 + i, rows[i][1][:5], i % 2) for i in range(30)]  # shorter vectors
    odd = [(800, None, 1), (801, [1.0, None], 1), (802, [float("nan")] * 12, 1), (803, [float("inf")] * 12, 1),
           (804, rows[0][1], None), (None, rows[0][1], 1), (805, [], 1), (806, [0.0] * 12, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    anchor = F.col("vec_id") % 9 == 0
    whole = [(i, np.floor(np.array(v) * 256), label) for i, v, label in rows + odd[-1:]]
    want = brute(whole, {i for i, _, _ in whole if i % 9 == 0})
    assert len(want) > 500
    for block_rows in (100, 8192):
        got = hard_negatives(table, anchor, block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives(table.limit(0), anchor).isEmpty()


def test_join_finds_every_pair_above_its_threshold():
    rng = np.random.default_rng(2)
    vectors, queries = rng.integers(-50, 50, (300, 21)).astype(float), rng.integers(-50, 50, (20, 21)).astype(float)
    scores = queries @ vectors.T
    index = Index(np.arange(300), np.zeros(300), vectors)
    for least in (8000.0, 3000.0, 0.0, -np.inf):
        query, vector, score = index.join(queries, np.full(20, least))
        assert set(zip(query, vector)) == set(zip(*np.nonzero(scores >= least)))
        assert (score == scores[query, vector]).all()
