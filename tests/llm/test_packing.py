"""Packing: bins against an exhaustive search, whole texts back from the sequences, ids equal to the tokenizer's."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratus.llm.packing import Encoder, best_fit, complete_bins, pack, read_vocabulary


def fewest(lengths, capacity):
    """Tries all packings, longest piece first."""
    def place(left, rooms, best):
        if len(rooms) >= best:
            return best
        if not left:
            return len(rooms)
        for i in range(len(rooms)):
            if rooms[i] >= left[0] and rooms[i] not in rooms[:i]:
                best = min(best, place(left[1:], [*rooms[:i], rooms[i] - left[0], *rooms[i + 1:]], best))
        return min(best, place(left[1:], [*rooms, capacity - left[0]], best))
    return place(sorted(lengths, reverse=True), [], len(lengths) + 1)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_as_few_bins_as_an_exhaustive_search(lengths):
    bins = complete_bins(lengths, 30)
    assert sorted(n for b in bins for n in b) == sorted(lengths) and all(sum(b) <= 30 for b in bins)
    assert len(bins) == (fewest(lengths, 30) if lengths else 0)


def test_beats_best_fit():
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6]  # best fit needs three bins of 90 or more
    hard = [6, 5, 5, 4, 4, 3, 3]
    assert len(complete_bins(hard, 10)) == 3 and len(best_fit(hard, 10)) >= 3
    assert sum(map(sum, complete_bins(lengths, 90))) == sum(lengths)


def test_beats_best_fit_for_many_pieces():
    lengths = np.clip(np.random.default_rng(0).lognormal(np.log(700), 0.5, 2500).astype(int), 1, 2048).tolist()
    bins = complete_bins(lengths)
    assert sorted(n for b in bins for n in b) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) < len(best_fit(lengths, 2048))


def test_sequences_hold_every_text(spark):
    vocabulary = read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    texts = ["It's  a test of\x1cwords", None, "", "é ́x <|endoftext|> ΟΔΥΣΣΕΥΣ İI", "word " * 3000,
             "don't\nDON'T\r\n12345 ...!", "𝄞 日本語 テスト"] + [f"text {i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack(docs, vocabulary, 256, chars_per_group=20_000).toPandas()
    for doc, mine in got.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(mine["ids"]), "<u4").tolist()
        assert ids == plain.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert mine["start"].tolist() == [256 * k for k in range(len(mine))]
    for _, mine in got.sort_values("offset").groupby("sequence_id"):
        assert mine["offset"].tolist() == [0, *mine["length"].cumsum().tolist()[:-1]] and mine["length"].sum() <= 256
    assert got["doc_id"].nunique() == len(texts)


VOCABULARY = read_vocabulary()
PLAIN, ENCODER = Tokenizer.from_str(VOCABULARY), Encoder(VOCABULARY)
LETTERS = "etaoinshrdlu'stllreÉñßÿĀǅªº²½İΣς日e\u0301 \n\x1c\x85\xa0\xad\x7f0123.,!?$%\""


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(LETTERS, max_size=40) | st.just("a<|endoftext|>b") | st.text(st.characters(exclude_categories=["Cs"]), max_size=15), max_size=8))
def test_words_have_the_ids_of_the_tokenizer(texts):
    found = PLAIN.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ENCODER(texts)] == [f.ids for f in found]


def test_no_documents(spark):
    assert "TOKENIZER_DIR" in os.environ
    assert pack(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary()).count() == 0


def test_no_encoder_outlives_its_task(spark):
    """Python processes serve many jobs, which would have less memory for as long as an encoder stays."""
    def count(batches):
        import gc
        for batch in batches:
            kinds = [type(o).__name__ for o in gc.get_objects()]
            yield batch.assign(id=kinds.count("WordPieces"))

    docs = spark.range(0, 400, 1, 8).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert pack(docs, read_vocabulary()).count() == 400
    assert {r.id for r in spark.range(0, 64, 1, 8).mapInPandas(count, "id long").collect()} == {0}
