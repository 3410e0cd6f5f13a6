"""Repeated passages against counting every string, on made-up texts."""

import random
from collections import Counter

import pytest

from stratus.llm import repeated_passages
from stratus.llm.repeated_passages import remove_repeated


def brute(texts, length):
    """Of each text, the bytes that no string occurring twice covers."""
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        yield bytes(b for i, b in enumerate(t) if i not in gone)


def made_up(rng, letters, passages):
    for n in range(150):
        text = "".join(rng.choices(letters, k=rng.randrange(200)))
        for _ in range(rng.randrange(3)):
            passage, at = rng.choice(passages), rng.randrange(len(text) + 1)
            cut = rng.randrange(len(passage) // 2)
            text = text[:at] + passage[cut:] + text[at:]
        yield text


@pytest.mark.parametrize("length, letters", [(12, "abcdefghü"), (40, "ab"), (60, "abcdefghijklmnop ")])
def test_equals_counting_every_string(spark, monkeypatch, length, letters):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 3000)
    rng = random.Random(length)
    passages = ["".join(rng.choices(letters, k=rng.randrange(length, 4 * length))) for _ in range(6)]
    texts = [*made_up(rng, letters, passages), None, "", "é" * 300, "xyz" * 100, "short", "short"]
    texts += [texts[3]] * 5 + [passages[0]] * 2
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, text_key long")
    got = sorted(remove_repeated(docs, length).collect())
    data = [(t or "").encode() for t in texts]
    assert [(r.doc_id, r.text, r.text_key) for r in got] == [(i, t, i) for i, t in enumerate(texts)]
    assert [bytes(r.kept) for r in got] == list(brute(data, length))
    for r, whole in zip(got, data):
        assert len(r.kept) == len(whole) - sum(s.stop - s.start for s in r.repeated)
        assert all(a.stop < b.start for a, b in zip(r.repeated, r.repeated[1:]))


def test_long_texts_are_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PLACE_BITS", 9)
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdef ", k=5000)) for _ in range(3)]
    texts[1] = texts[1][:700] + texts[0][1000:3500] + texts[1][700:]
    texts[2] += texts[2][100:250]
    got = remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 100).collect()
    assert [bytes(r.kept) for r in sorted(got)] == list(brute([t.encode() for t in texts], 100))


def test_without_documents(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
