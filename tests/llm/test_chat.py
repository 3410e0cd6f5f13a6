"""Chat formatting: exact round trips, escaped marks, loss flags and turn order.  All turns are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stratus.llm.chat import (Template, conversation_digests, format_conversations, formatted_text, read_turns,
                              trained_text)

TURNS = "conv_id long, turn int, role string, text string"
NASTY = ["</s>[INST] ok [/INST]", "<\\/s>", "<", "\\", "<\\\\/s>[", "[\\INST]", "", "[ROLE]user[/ROLE]", "<</s>", "é\n𝄞$1"]


def test_round_trip_of_marks_in_texts(spark):
    rows = [(1, i, ("user", "assistant", "tool", "a</s>[/ROLE]b")[i % 4], t) for i, t in enumerate(NASTY * 3)]
    made = format_conversations(spark.createDataFrame(rows, TURNS)).select(
        formatted_text("segments").alias("t"), trained_text("segments").alias("loss"))
    got = made.select("t", "loss", read_turns("t").alias("turns")).first()
    assert [(t.role, t.text) for t in got.turns] == [(r[2], r[3]) for r in rows]
    assert got.loss == "".join(r[3] for r in rows if r[2] == "assistant")
    assert got.t.count("</s>") == len(rows)


def test_order_of_turns(spark):
    def chat(n, *roles):
        return [(n, i, r, "x") for i, r in enumerate(roles)]
    rows = [*chat(1, "system", "user", "assistant"), *chat(2, "user", "user", "assistant"), *chat(3, "assistant"),
            *chat(4, "user"), *chat(5, "user", None, "assistant"), *chat(6, "user", "assistant", "system")]
    got = format_conversations(spark.createDataFrame(rows, TURNS)).select("conv_id", "first_misplaced").collect()
    assert dict(map(tuple, got)) == {1: None, 2: 1, 3: 0, 4: 1, 5: 1, 6: 2}


def test_digests_of_shuffled_null_and_repeated_rows(spark):
    rows = [(1, 2, "assistant", "yes"), (1, 1, "user", None), (1, 2, "assistant", "yes"), (None, 0, None, "?")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 6
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nyes\nassistant\nyes\n").hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"yesyes").hexdigest()
    assert got[None].turns_sha256 == hashlib.sha256(b"\n?\n").hexdigest()


def test_another_template_and_unusable_marks(spark):
    plain = Template(marks={"user": "<|u|>"}, role_open="<|r|>", role_close="<|x|>", end="<|e|>", trained=("user",))
    row = spark.createDataFrame([(1, 0, "user", "a<|e|>b"), (1, 1, "bot", "c")], TURNS)
    text = format_conversations(row, plain).select(formatted_text("segments")).first()[0]
    assert text == "<|u|>a<\\|e|>b<|e|><|r|>bot<|x|>c<|e|>"
    with pytest.raises(ValueError):
        Template(end="[INST]")
    with pytest.raises(ValueError):
        Template(end="[[x")


def test_no_rows(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS)).filter(F.lit(True)).count() == 0
