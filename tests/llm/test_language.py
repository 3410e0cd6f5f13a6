"""Language: forward-backward against all label paths, held-out texts, switches inside a text."""

import itertools
import os

import numpy as np

from stratus.llm.language import WORD, even, features, forward_backward, label_words, languages, train

WORDS = {"aa": "the house of water and stone is old".split(), "bb": "das haus und wasser ist sehr alt der stein".split()}


def made_up(n, seed):
    rng = np.random.default_rng(seed)
    return [(i, lang, " ".join(rng.choice(WORDS[lang], 30))) for i in range(n) for lang in [["aa", "bb"][i % 2]]]


def test_passes_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    fit, moves, start, length = rng.random((9, 3)), rng.random((3, 3)), np.array([0, 4, 5]), np.array([4, 1, 4])
    ahead, back = forward_backward(fit, start, length, moves)
    for s, n in zip(start, length):
        want = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=n):
            weight = np.prod([fit[s + t, k] for t, k in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            for t, k in enumerate(path):
                want[t, k] += weight
        assert np.allclose(even(ahead * back)[s:s + n], even(want))


def test_labels_switches_word_by_word():
    texts = made_up(60, 1)
    model = train([WORD.findall(t) for _, _, t in texts], [k for _, k, _ in texts])
    mixed = ["the", "old", "house", "of", "das", "wasser", "ist", "alt", "und", "stone", "and", "water"]
    got = label_words([mixed, [], ["haus"]], model, {}, [])
    assert got[0].argmax(axis=1).tolist() == [0] * 4 + [1] * 5 + [0] * 3 and len(got[1]) == 0 and got[2].argmax() == 1
    assert features(["a", "b" * 500]).shape[0] == 2


def test_documents_and_odd_rows(spark):
    odd = [(-1, "aa", None), (-2, None, "12 ..."), (-3, None, "der stein " * 20_000), (-4, None, "")]
    docs = spark.createDataFrame(made_up(200, 2) + odd, "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, lang, _ in made_up(200, 2))
    assert [got[i].lang_pred for i in (-1, -2, -3, -4)] == ["und", "und", "bb", "und"]
    assert languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in languages(docs.filter("lang is null")).collect()} == {"und"}


def test_reads_all_of_a_text_without_spaces(spark):
    text = "thehouseof" + "dashausundwasseristsehralt" * 20 + "stoneisold"
    docs = spark.createDataFrame([*made_up(200, 2), (-1, None, text)], "doc_id long, lang string, text string")
    assert languages(docs).filter("doc_id = -1").first().lang_pred == "bb"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    both = languages(docs).filter("held_out").join(docs, "doc_id")
    assert both.filter("lang_pred = lang").count() >= 0.97 * both.count()
