"""Toxicity on made-up texts: held-out insults are found, common words and odd rows are not."""

import random
import zlib
from collections import Counter

import numpy as np

from stratus.llm.toxicity import LEAST_PAIR, LEAST_WORD, drop_toxic, fit_models, log_odds, split_words, toxicity

INSULTS = ["grobnik", "zunkel", "parvox"]  # invented words stand for insults


def texts(n):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(600)]
    for i in range(n):
        toxic = i % 5 == 0
        text = [rng.choice(INSULTS) if toxic and rng.random() < 0.08 else rng.choice(words) for _ in range(120)]
        yield i, " ".join(text + [INSULTS[i % 3]] * toxic), int(toxic)


def test_finds_held_out_toxic_texts(spark):
    rows = list(texts(900))
    odd = [(-1, None), (-2, ""), (-3, "..."), (-4, "Grobnik! zunkel " * 20_000), (-5, "parvox"), (None, "abcd")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows] + [(-1, None), (None, 1), (1, 0)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity(docs, labels).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _, _ in rows)
    assert [got[i].predicted for i, _, _ in rows] == [k for _, _, k in rows]
    assert [got[i].predicted for i in (-1, -2, -3, -4, -5, None)] == [0, 0, 0, 1, 1, 0]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = {r.doc_id for r in drop_toxic(docs, labels).collect()}
    assert kept == {i for i, r in got.items() if not r.predicted}


def test_equal_texts_get_equal_scores(spark):
    rows = list(texts(400))
    text = rows[0][1]
    same = [(1000 + i, text, i % 2) for i in range(30)]  # labelled both ways, some of them held out
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows + same], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows + same], "doc_id long, toxic int")
    got = [r for r in toxicity(docs, labels).collect() if r.doc_id >= 1000]
    assert len({r.held_out for r in got}) == 2 and len({r.score for r in got}) == 1


def brute_ratio(learnt, corpus, text):
    """The mean difference of log-likelihoods, from its definition, one word at a time."""
    cut, pairs = 0.75, [Counter(), Counter()]
    for t, label in learnt:
        pairs[label].update(set(zip(split_words(t), split_words(t)[1:])))
    seen = [Counter(), Counter()]
    after = [Counter(), Counter()]
    for label in (0, 1):
        for (a, b), n in pairs[label].items():
            seen[label][b] += n
            after[label][a] += n
    known = {w for w in seen[0] | seen[1] if seen[0][w] + seen[1][w] >= LEAST_WORD}
    often = {p for p in pairs[0] | pairs[1] if pairs[0][p] + pairs[1][p] >= LEAST_PAIR}
    texts_with = {w: 1 + sum(w in split_words(t) for t in corpus) for w in known}

    def likely(label, a, b):
        if b not in known:
            alone = 1
        else:
            share = texts_with[b] / sum(texts_with.values())
            kinds, total = sum(seen[label][w] > 0 for w in known), sum(seen[label][w] for w in known)
            alone = (max(seen[label][b] - cut, 0) + cut * kinds * share) / total
        if a not in known:
            return alone
        total = max(after[label][a], 1)
        kept = sum(max(pairs[label][p] - cut, 0) for p in often if p[0] == a) / total
        own = max(pairs[label][a, b] - cut, 0) / total if (a, b) in often else 0
        return own + (1 - kept) * alone

    words = split_words(text)
    return np.mean([np.log(0.99 + 0.01 * likely(1, a, b) / likely(0, a, b)) for a, b in zip(words, words[1:])])


def test_models_equal_their_definition(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcde", k=2)) for _ in range(25)]
    learnt = [(" ".join(rng.choices(vocabulary[k % 2 * 5:], k=30)), k % 2) for k in range(60)]
    corpus = [t for t, _ in learnt] + [" ".join(rng.choices(vocabulary, k=30)) for _ in range(20)] + [None, ""]
    models = fit_models(spark.createDataFrame(learnt, "text string, label int"),
                        spark.createDataFrame([(t,) for t in corpus], "text string"))
    assert len(models.pairs) > 5
    for text in corpus[-12:-2] + ["unknown " + corpus[0]]:
        assert abs(models.rate(text) - brute_ratio(learnt, corpus, text)) < 1e-9


def test_insults_in_few_texts_count(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=3)) for _ in range(300)]
    rows = []
    for i in range(1000):
        text, toxic = rng.choices(words, k=60), i % 5 == 0
        for at in range(5, 60, 10) if toxic else ():
            text[at] = "zunk" + "klmnopqrstuvwxyzabcdefghij"[i // 5 % 26] + "abc"[i // 5 % 3]  # invented, in 2 or 3 texts each
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows], "doc_id long, toxic int")
    got = [r for r in toxicity(docs, labels).collect() if r.held_out]
    toxic = [r.predicted for r in got if r.doc_id % 5 == 0]
    assert sum(toxic) >= 0.8 * len(toxic) and not any(r.predicted for r in got if r.doc_id % 5)


def test_without_labels_or_documents_nothing_is_toxic(spark):
    docs, labels = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "doc_id long, toxic int"
    assert [r.predicted for r in toxicity(docs, spark.createDataFrame([], labels)).collect()] == [0]
    assert toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], labels)).count() == 0


def test_logistic_curve():
    slope, offset = log_odds(np.array([0.0, 1.0]), np.array([10.0, 90.0]), np.array([100.0, 100.0]))
    assert abs(offset - np.log(1 / 9)) < 0.01 and abs(slope + offset - np.log(9)) < 0.01
