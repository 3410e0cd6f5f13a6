"""The pipeline and its stages on made-up documents: what goes, what stays, and that no token is lost."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stratus.llm.exact_dedup import drop_copies
from stratus.llm.mixing import take_mix
from stratus.llm.near_duplicates import drop_near_duplicates
from stratus.llm.toxicity import drop_toxic

INSULTS = ["grobnik", "zunkel", "parvox"]  # invented words stand for insults


def made_up():
    """Documents by kind: 0 to 599 clean, a fifth of all labelled ones with insults, then copies and near copies."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(900)]
    texts = {i: rng.choices(words, k=80) for i in range(700)}
    for i in range(600, 700):
        for at in range(0, 80, 9):
            texts[i][at] = rng.choice(INSULTS)
    for i in range(20):
        texts[1000 + i] = texts[i]
        texts[2000 + i] = [*texts[40 + i][:-1], "other"]
    return {i: " ".join(t) for i, t in texts.items()}


def test_each_document_that_should_stay_stays(spark, tmp_path):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "one") for i, t in texts.items()], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 600)) for i in range(700)], "doc_id long, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    for (name, stage), want in zip(corpus_pipeline.STAGES, [
            {i for i in texts if not 600 <= i < 700}, {*range(600), *range(2000, 2020)}, {*range(600)}, {*range(600)}]):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert {r.doc_id for r in docs.select("doc_id").collect()} == want, name
    counted = Counter(r.doc_id for r in docs.collect())
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    pieces = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert r.offset + r.length <= 2048
        pieces.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, np.uint32).tolist())
    assert {i: len(p) for i, p in pieces.items()} == counted
    for i, found in pieces.items():
        assert found == [[*encode(texts[i], add_special_tokens=False).ids, 0]] * counted[i]


@pytest.mark.parametrize("stage", [drop_copies, drop_near_duplicates, take_mix, None])
def test_stages_keep_columns_with_any_name(spark, stage):
    names = ["_copy", "_text", "_key", "_copies", "row", "id", "_id", "text_key", "copies", "_kept_id"]
    rows = [(i, f"w{i} " * 9, "one", *(f"{n}{i}" for n in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    got = drop_toxic(docs, labels) if stage is None else stage(docs)
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == rows
