"""Near duplicates against a comparison of all pairs, on made-up texts with copies, passages and odd rows."""

import random
import re

import numpy as np
import pytest

from stratus.llm import near_duplicates as nd


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets}


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=5))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 8, 30, 90, 300]))]
        texts.append(base)
        for _ in range(rng.choice([1, 3, 30])):  # copies with a few changes; some end up just below the limit
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 50)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy + passage * (rng.random() < 0.1))
    texts += [passage + [word() for _ in range(rng.randint(0, 60))] for _ in range(60)]
    base = texts[0] * 40
    chain = [base[k:k + 100] for k in range(0, 30, 3)]
    texts += chain
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "One", "one", "a b c", "A\tB\nC", "É b", "é b", "w " * 90_000]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("seed,block", [(1, 1000), (2, 7), (3, 3)])
def test_equals_all_pairs(spark, monkeypatch, seed, block):
    rows = corpus(seed)
    monkeypatch.setattr(nd, "TOKENS_PER_BUCKET", 2000)
    monkeypatch.setattr(nd.region_links, "__defaults__", (nd.PERCENT, block))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()}
    want = by_all_pairs(rows)
    assert len({c for _, c in want.values()}) < len(rows)
    assert got == want


def test_dropping_keeps_one_of_each_group(spark):
    docs = spark.createDataFrame([(3, "a b c", 1), (2, "A b c", 2), (5, None, 3), (4, "", 4), (None, "a b c", 5), (9, "x", 6)],
                                 "doc_id long, text string, component_id int")
    out = nd.drop_near_duplicates(docs)
    assert out.columns == docs.columns and sorted(r.component_id for r in out.collect()) == [2, 3, 4, 5, 6]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_dropping_tells_texts_with_one_id_apart(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (2, "d e f"), (3, "x y z"), (3, "X y z")], "doc_id long, text string")
    left = sorted((r.doc_id, r.text.lower()) for r in nd.drop_near_duplicates(docs).collect())
    assert left == [(1, "a b c"), (2, "d e f"), (3, "x y z")]


def test_counts_are_spread_over_all_buckets():
    rng = np.random.default_rng(1)
    sets, times = rng.integers(-2**63, 2**63 - 1, 5_000), rng.integers(1, 9, 5_000)
    rows = nd.with_counts([(b, b"h", b"n") for b in range(100)], sets, times)
    assert max(len(r[3]) for r in rows) < 8 * 100 and all(len(r[3]) == len(r[4]) for r in rows)
    sent = {s: t for r in rows for s, t in zip(np.frombuffer(r[3], np.int64), np.frombuffer(r[4], np.int64))}
    assert sent == dict(zip(sets, times))
    assert nd.with_counts([(7, b"h", b"n")], sets[:0], times[:0]) == [(7, b"h", b"n", b"", b"")]
