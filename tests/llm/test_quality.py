"""Quality on made-up texts: the density ratio against a direct formula, held-out junk, odd rows."""

import random

import numpy as np

from stratus.llm.quality import WIDTH, discriminant, quality, statistics


def test_log_odds_match_the_normal_density():
    rng = np.random.default_rng(1)
    rows = [rng.normal(k, 1 + k, (4000, WIDTH)) for k in (0, 1)]
    found = discriminant(np.array([4000.0, 4000.0]), np.stack([r.sum(0) for r in rows]), np.stack([r.T @ r for r in rows]))
    x = rng.normal(0.5, 1, (5, WIDTH))
    covs = [np.linalg.inv(f) @ np.linalg.inv(f).T for f in found.factor]
    logs = [-0.5 * np.linalg.slogdet(c)[1] - 0.5 * np.einsum("ij,jk,ik->i", x - m, np.linalg.inv(c), x - m)
            for c, m in zip(covs, found.mean)]
    assert np.allclose(found.log_odds(x), logs[1] - logs[0])


def test_finds_held_out_junk(spark):
    rng = random.Random(3)
    def text(good):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300))]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words[:9] * 12)
    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    odd = [(-1, None), (-2, ""), (-3, "😀".encode("utf-16", "surrogatepass").decode("utf-16")), (-4, "word " * 200_000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows] + [(3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality(docs, labels).collect()}
    held = [(i, k) for i, _, k in rows if got[i].held_out]
    assert 150 < len(held) < 250 and all(got[i].predicted == k for i, k in held)
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got.values())
    none = quality(docs.limit(3), labels.limit(0)).collect()
    assert len(none) == 3 and quality(docs.limit(0), labels).count() == 0


def test_statistics_are_finite():
    assert np.isfinite([statistics(t) for t in (None, "", " \n", "\0", "é" * 9, "A1!\n" * 50_000)]).all()
