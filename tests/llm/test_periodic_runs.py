"""Periodic runs against a brute-force search, over made-up words."""

import random

from stratus.llm.periodic_runs import periodic_runs, run_digests


def brute_runs(words):
    """Every run, from its definition: try all periods and keep the smallest of each stretch."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        low = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and low is None:
                low = i
            elif not same and low is not None:
                if i + q - low >= max(6, 4 * q):
                    found.setdefault((low, i + q - low), q)
                low = None
    return sorted((start, length, q) for (start, length), q in found.items())


def collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(3)
    yield from (None, "", " \t\n", "one", "a a a a a", "a a a a a a", "a b a b a b a b", "x " * 500, "  a   b " * 9)
    for n in range(120):
        words = rng.choices("abc"[:1 + n % 3], k=rng.randrange(60))
        for _ in range(rng.randrange(3)):
            at, unit = rng.randrange(len(words) + 1), rng.choices("abcdefgh", k=rng.randrange(1, 40))
            words[at:at] = (unit * 9)[:rng.randrange(3 * len(unit), 9 * len(unit))]
        yield " ".join(words)
    unit = [str(i) for i in range(700)]
    yield "\n".join(["start", *unit * 5, *"ab" * 40, *unit[:300] * 4, "end"])


def test_equals_brute_force_in_small_and_large_tiles(spark):
    rows = list(enumerate(texts())) + [(7, "a a a a a a"), (None, "b b b b b b b")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, _text_key string")
    for tile_words in (16, 1 << 17):
        got = periodic_runs(docs, tile_words).collect()
        assert sorted((str(r.doc_id), r.text or "") for r in got) == sorted((str(i), t or "") for i, t in rows)
        for r in got:
            words = [w.decode() for w in (r.text or "").encode().split()]
            runs = brute_runs(words)
            assert [tuple(x) for x in r.runs] == runs
            assert r.collapsed == collapse(words, runs) and r._text_key == "kept"


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b"), (2, "a b")], "doc_id long, text string")
    one, none = run_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 6, 1, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_digests(docs.limit(0)).isEmpty()
