"""Periodic runs: stretches of words that repeat over and over, found exactly and for all periods at once.

A run of period q is a stretch in which words q apart are equal.  Periods are
taken an octave at a time, from a power of two to the next.  For each octave,
texts are cut into overlapping tiles with a boundary every three times the
octave's lowest period, so every run that is long enough crosses one.  Each
tile is solved on its own: at each boundary, the Z-function says for every
period how far words go on being equal ahead of it and behind it.  What a tile
finds of a run may end at the next boundary; the fragments are shuffled by text
and period and stitched together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.folds import small_side
from stratus.llm.intervals import stitch

REPEATS, LEAST_WORDS = 4, 6  # a run has so many periods, and words, at least
TILE_WORDS = 1 << 17  # between a tile's margins; more where an octave's periods need it
WORDS_AT_ONCE = 1 << 20
MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]  # odd constants that spread bits
KEY = ["_text_a", "_text_b"]


def word_numbers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, and where each text starts.  A number of its own ends each text."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found, starts = [], [0]
    for k, text in enumerate(texts):
        found.extend(map(numbers.__getitem__, (text or "").encode("utf-8", "surrogatepass").split()))
        found.append(-1 - k)
        starts.append(len(found))
    return np.array(found, np.int64), np.array(starts)


def equal_ahead(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words are equal from ``left`` and ``right`` on, or before them, up to the sum of the names' lengths.

    ``names[k]`` names the 2^k words that start at each place.
    """
    total = np.zeros(len(left), np.int64)
    for level in reversed(range(len(names))):
        size = 1 << level
        a, b = (left - total - size, right - total - size) if back else (left + total, right + total)
        inside = (a >= 0) & (b < len(names[level]))
        same = inside & (names[level][np.where(inside, a, 0)] == names[level][np.where(inside, b, 0)])
        total += same * size
    return total


def merged(period: np.ndarray, low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Intervals of one period that touch or overlap, as one.  All of them lie between 0 and ``size``."""
    order = np.lexsort((low, period))
    low, high = (period * (size + 2) + low)[order], (period * (size + 2) + high)[order]
    reach = np.maximum.accumulate(high)
    first = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
    period = period[order][first]
    return period, low[first] - period * (size + 2), np.maximum.reduceat(high, first) - period * (size + 2)


def solve_tile(words: np.ndarray, octave: int) -> tuple[np.ndarray, ...]:
    """Period, low and high: where, with low <= i < high, word i equals the one a period on.

    Periods are those of the octave.  Stretches too short for a run are left
    out, unless the tile's edge cuts them.
    """
    shortest = 1 << octave
    names = [words.view(np.uint64) * MIX[0]]
    for level in range(octave + 1):
        if len(names[-1]) <= 1 << level:
            break
        both = names[-1][:-(1 << level)] * MIX[0] + (names[-1][1 << level:] ^ MIX[1])
        names.append((both ^ (both >> np.uint64(32))) * MIX[1])
    boundary = np.arange(0, len(words), 3 * shortest)
    left, right = (a.ravel() for a in np.broadcast_arrays(boundary[:, None], boundary[:, None] + np.arange(shortest, 2 * shortest)))
    left, right = left[right < len(words)], right[right < len(words)]
    # On one side of some boundary a run goes on for at least the octave's shortest period.
    block = names[min(octave, len(names) - 1)]
    ahead, behind = right < len(block), left >= shortest
    ahead[ahead] = block[left[ahead]] == block[right[ahead]]
    behind[behind] = block[left[behind] - shortest] == block[right[behind] - shortest]
    left, right = left[ahead | behind], right[ahead | behind]
    if not len(left):
        return left, left, left
    low, high = left - equal_ahead(names, left, right, True), left + equal_ahead(names, left, right, False)
    period, low, high = merged(right - left, low, high, len(words))
    long = high - low >= np.maximum((REPEATS - 1) * period, LEAST_WORDS - period)
    keep = long | (low == 0) | (high + period >= len(words))
    return period[keep], low[keep], high[keep]


def fragments(texts: list[str | None], tile_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, period, low and high of what each tile finds, counted from the text's first word."""
    words, starts = word_numbers(texts)
    size, octave = np.diff(starts) - 1, 0
    while True:
        longest = (size >= max(REPEATS << octave, LEAST_WORDS))
        if not longest.any():
            return
        chosen = np.flatnonzero(longest)
        part = words[np.repeat(longest, size + 1)]
        ends = np.cumsum(size[chosen] + 1)
        step = 3 << octave
        core, margin = max(tile_words // step, 4) * step, step + (2 << octave)
        for at in range(0, len(part), core):
            first = max(at - step, 0)
            period, low, high = solve_tile(part[first:at + core + margin], octave)
            text = np.searchsorted(ends, low + first, "right")
            begins = (ends - size[chosen] - 1)[text]
            yield chosen[text], period, low + first - begins, high + first - begins
        octave += 1


def periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``docs`` with runs, an array of start, length and period (in words, by start), and collapsed, the text without repeats.

    A run has at least four periods and six words, and goes as far either way
    as its period holds; its period is its smallest.  ``collapsed`` leaves out
    every word that some run contains after its first period, and joins the
    others by one space.  Words lie between ASCII white space.  A text that is
    null or has no words has no runs and an empty ``collapsed``.  Columns of
    ``docs`` with one of the two names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    key = [F.xxhash64("text"), F.hash("text")]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates(KEY)
            group = batch["size"].cumsum().to_numpy() // (8 * WORDS_AT_ONCE)
            for _, part in batch.groupby(group):
                for text, period, low, high in fragments(part["text"].tolist(), tile_words):
                    yield pd.DataFrame({KEY[0]: part[KEY[0]].to_numpy()[text], KEY[1]: part[KEY[1]].to_numpy()[text],
                                        "period": period, "low": low, "high": high})

    texts = docs.select("text", F.octet_length("text").alias("size"), *(k.alias(c) for k, c in zip(key, KEY)))
    found = texts.filter("text is not null").mapInPandas(solve, f"{KEY[0]} long, {KEY[1]} int, period long, low long, high long")
    stitched = stitch(found, [*KEY, "period"]).withColumnRenamed("low", "start")
    length = F.col("high") - F.col("start") + F.col("period")
    runs = (stitched.withColumn("length", length)
                    .filter((F.col("length") >= REPEATS * F.col("period")) & (F.col("length") >= LEAST_WORDS))
                    .groupBy(*KEY, "start", "length").agg(F.min("period").alias("period"))  # a multiple of it fits as well
                    .groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))

    @F.pandas_udf("string")
    def collapse(text: pd.Series, first: pd.Series, stop: pd.Series) -> pd.Series:
        out = []
        for words, begins, ends in zip(text, first, stop):
            words = (words or "").encode("utf-8", "surrogatepass").split()
            if begins is not None and len(begins):
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, begins, 1)
                np.add.at(inside, ends, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(inside)[:-1] == 0)]
            out.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pd.Series(out, dtype=object)

    # One packed column keeps the key's names apart from those of ``docs``.
    runs = small_side(runs.select(F.struct(*KEY).alias("_text_key"), "runs"))
    joined = docs.alias("docs").join(runs.alias("found"), F.struct(
        *(k.alias(c) for k, c in zip([F.xxhash64("docs.text"), F.hash("docs.text")], KEY))) == F.col("found._text_key"), "left")
    begins = F.transform("found.runs", lambda r: r["start"] + r["period"])
    stops = F.transform("found.runs", lambda r: r["start"] + r["length"])
    return joined.select("docs.*", F.coalesce("found.runs", F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>"))
                         .alias("runs"), collapse("docs.text", begins, stops).alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
