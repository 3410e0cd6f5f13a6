"""Chat formatting: conversations as text segments, each with a flag that says whether a model is trained on it.

A declarative template gives the marks that open a role's turn, the mark that
ends every turn, the roles whose texts are trained on, and the allowed order
of turns.  Marks that occur inside a text are escaped, so the formatted text
can always be read back.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a conversation is written.

    A role without a mark of its own is written between ``role_open`` and
    ``role_close``.  ``follows`` maps a role to those that may come next; ""
    stands for the start.  ``last`` names the roles that may end a conversation.
    """
    marks: dict[str, str] = field(default_factory=lambda: {
        "system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"})
    role_open: str = "[ROLE]"
    role_close: str = "[/ROLE]"
    end: str = "</s>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        """Marks must be found unambiguously: none may begin inside or at the start of another, or hold a backslash."""
        marks = self.controls()
        first = {m[:1] for m in marks}
        if any(len(m) < 2 or "\\" in m or first & set(m[1:]) for m in marks) or len(set(marks)) < len(marks) \
                or any(a != b and b.startswith(a) for a in marks for b in marks):
            raise ValueError("marks need two characters or more, and none may occur in another")

    def controls(self) -> list[str]:
        return [*self.marks.values(), self.role_open, self.role_close, self.end]


def _inside(template: Template, slash: str) -> str:
    """A pattern for the place behind the first character of a mark, whatever backslashes were put there before."""
    return "|".join(rf"(?<={re.escape(m[0])}){slash}(?=\\*{re.escape(m[1:])})" for m in template.controls())


def escaped(text: str | Column, template: Template) -> Column:
    """Puts a backslash behind the first character of every mark in the text."""
    return F.regexp_replace(text, _inside(template, ""), r"\\")


def unescaped(text: str | Column, template: Template) -> Column:
    """Undoes :func:`escaped`."""
    return F.regexp_replace(text, _inside(template, r"\\"), "")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, segments and first_misplaced.

    ``turns`` has conv_id, turn, role and text.  Rows are ordered by turn
    (equal turns by role and text); null roles and texts count as empty, and
    repeated rows are turns of their own.  ``segments`` holds (text, loss)
    pairs that make up the formatted text when joined.  ``first_misplaced`` is
    the place, from 0, of the first turn that a state machine over the roles
    doesn't accept; it is the number of turns if the conversation ends too
    early, and null if the order is right.  Misplaced turns are formatted like
    any other, so the caller decides what to do with them.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("_turns"))
    steps = F.create_map(*[F.lit(x) for at, to in template.follows.items() for r in to for x in (f"{at}>{r}", r)])
    start = F.struct(F.lit("").alias("at"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("wrong"))

    def step(state: Column, turn: Column) -> Column:
        to = F.try_element_at(steps, F.concat(state["at"], F.lit(">"), turn["role"]))
        return F.struct(F.coalesce(to, turn["role"]).alias("at"), (state["n"] + 1).alias("n"),
                        F.coalesce(state["wrong"], F.when(to.isNull(), state["n"])).alias("wrong"))

    def finish(state: Column) -> Column:
        return F.coalesce(state["wrong"], F.when(~state["at"].isin(*template.last), state["n"]))

    named = F.create_map(*[F.lit(x) for pair in template.marks.items() for x in pair])

    def segments(turn: Column) -> Column:
        other = F.concat(F.lit(template.role_open), escaped(turn["role"], template), F.lit(template.role_close))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.coalesce(F.try_element_at(named, turn["role"]), other), F.lit(False)),
                       part(escaped(turn["text"], template), turn["role"].isin(*template.trained)),
                       part(F.lit(template.end), F.lit(False)))

    return ordered.select("conv_id", F.flatten(F.transform("_turns", segments)).alias("segments"),
                          F.aggregate("_turns", start, step, finish).alias("first_misplaced"))


def formatted_text(segments: str | Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: str | Column, template: Template = Template()) -> Column:
    """All text that a model is trained on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescaped(s["text"], template)), "")


def read_turns(text: str | Column, template: Template = Template()) -> Column:
    """The (role, text) pairs of a formatted text: the way back from :func:`formatted_text`."""
    pieces = F.split(text, re.escape(template.end))

    def turn(piece: Column) -> Column:
        other = F.substring_index(piece, template.role_close, 1)
        role, body = F.substr(other, F.lit(len(template.role_open) + 1)), \
            F.substr(piece, F.length(other) + len(template.role_close) + 1)
        role = unescaped(role, template)
        for name, mark in template.marks.items():
            own = piece.startswith(mark)
            role = F.when(own, F.lit(name)).otherwise(role)
            body = F.when(own, F.substr(piece, F.lit(len(mark) + 1))).otherwise(body)
        return F.struct(role.alias("role"), unescaped(body, template).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """What each formatted conversation says when read back: turns, trained text and length, as counts and digests."""
    made = format_conversations(turns, template).withColumn("_text", formatted_text("segments"))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (made.withColumn("_turns", read_turns("_text", template))
                .withColumn("_loss", trained_text("segments", template))
                .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"), F.length("_loss").cast("long").alias("loss_chars"),
                        F.sha2("_loss", 256).alias("loss_sha256"),
                        F.length("_text").cast("long").alias("formatted_chars"), "first_misplaced"))
