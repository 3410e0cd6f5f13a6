"""Language of texts by a linear-chain conditional random field over words.

A word's features are the word itself, its prefixes and suffixes, and its
character n-grams.  Learnt transitions tie neighbouring words together, and
forward-backward gives the probability of each language for each word, so
text that switches between languages is labelled word by word.  A document's
language is the one with the most expected words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.folds import held_out
from stratus.sources.tables import read_table

SLOTS, WIDTH = 1 << 16, 20  # of hashed features; characters looked at in a word, its edges included
WORD = re.compile(rf"[^\W\d_]{{1,{WIDTH - 2}}}")  # longer runs, as in scripts without spaces, are several words
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads bits
SAMPLE_ROWS = 200  # training texts per language
LENGTH, RUN = 40, 12  # words of a training sequence, and of a stretch in one language on average
WORDS_KEPT = 200_000
UNKNOWN = "und"


def features(words: list[str]) -> np.ndarray:
    """A row of hash slots per lower-case word; slot 0 stands for no feature.

    Every pair and triple of characters, the word's edges included, the first
    and last three letters, and the word as a whole.  Of a very long word
    these come from its beginning and its end.
    """
    half = WIDTH // 2 - 1
    edged = [f"<{w}>" if len(w) <= 2 * half else f"<{w[:half]}{w[-half:]}>" for w in words]
    codes = np.array(edged, dtype=f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).astype(np.uint64)
    length = np.array([len(w) for w in edged])

    def slot(parts: np.ndarray, kind: int) -> np.ndarray:
        """Hashes along the last axis; 0 where a part is missing."""
        found = np.full(parts.shape[:-1], kind, np.uint64)
        for k in range(parts.shape[-1]):
            found = (found ^ parts[..., k]) * MIX
            found ^= found >> np.uint64(29)
        return np.where((parts != 0).all(axis=-1), found % np.uint64(SLOTS - 1) + np.uint64(1), 0).astype(np.int64)

    runs = [slot(np.stack([codes[:, k:WIDTH - n + 1 + k] for k in range(n)], axis=-1), n) for n in (2, 3)]
    end = np.maximum(length[:, None] - np.arange(4, 0, -1), 0)
    whole = np.where(codes == 0, np.uint64(1), codes)
    return np.column_stack([*runs, slot(codes[:, :4], 4), slot(np.take_along_axis(codes, end, axis=1), 5), slot(whole, 6)])


def forward_backward(fit: np.ndarray, start: np.ndarray, length: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward and backward pass over many sequences at once, each scaled per word.

    ``fit`` has a row of label weights (not logarithms) per word; sequence s
    is ``length[s]`` rows from ``start[s]``; ``moves`` has the weights of label
    pairs.  The product of both passes is in proportion to the label's probability.
    """
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
    ahead, back = np.empty_like(fit), np.empty_like(fit)
    for t, n in enumerate(active):
        at = start[:n] + t
        now = fit[at] if t == 0 else fit[at] * (ahead[at - 1] @ moves)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        on = active[t + 1] if t + 1 < len(active) else 0
        at = start[:n] + t
        back[at[on:]] = 1.0
        if on:
            now = (fit[at[:on] + 1] * back[at[:on] + 1]) @ moves.T
            back[at[:on]] = now / now.sum(axis=1, keepdims=True)
    return ahead, back


def even(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to a sum of 1."""
    return rows / rows.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # a row per feature slot, a column per language
    moves: np.ndarray


def train(words: list[list[str]], languages: list[str], rounds: int = 40, seed: int = 5) -> Model:
    """Fits the field to texts (lists of words) of known language.

    Training sequences are put together from stretches of texts in different
    languages, so that transitions are learnt as well.  Without texts the only
    language is ``und``.  Each step follows the
    gradient of the conditional log-likelihood, scaled per weight.
    """
    names = sorted(set(languages)) or [UNKNOWN]
    rng, index = np.random.default_rng(seed), {n: k for k, n in enumerate(names)}
    known: dict[str, int] = {}
    texts = [np.array([known.setdefault(w, len(known)) for w in text]) for text in words]
    by = [[t for t, name in zip(texts, languages) if name == n and len(t)] for n in names]
    by_label = [(k, b) for k, b in enumerate(by) if b]
    size = len(names)
    weights, moves = np.zeros((SLOTS, size), np.float32), np.zeros((size, size))
    if not by_label:
        return Model(names, weights, np.exp(moves))
    tokens, labels = [], []
    while len(tokens) < LENGTH * max(200, len(texts)):
        k, own = by_label[rng.integers(len(by_label))]
        text = own[rng.integers(len(own))]
        at = rng.integers(len(text))
        part = text[at:at + rng.geometric(1 / RUN)]
        tokens += part.tolist()
        labels += [k] * len(part)
    count = len(tokens) // LENGTH
    token, label = np.array(tokens[:count * LENGTH]), np.array(labels[:count * LENGTH])
    used, token = np.unique(token, return_inverse=True)
    slots = features(np.array(list(known), dtype=object)[used].tolist())
    start, length = np.arange(count) * LENGTH, np.full(count, LENGTH)
    truth = np.eye(size)[label]
    inner = np.arange(len(token)) % LENGTH != LENGTH - 1
    pairs = truth[:-1][inner[:-1]].T @ truth[1:][inner[:-1]]
    step_w, step_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        score = weights[slots].sum(axis=1)[token]
        fit = np.exp(score - score.max(axis=1, keepdims=True))
        jump = np.exp(moves - moves.max())
        ahead, back = forward_backward(fit, start, length, jump)
        chance = even(ahead * back)
        by_word = np.zeros((len(used), size))
        np.add.at(by_word, token, truth - chance)
        slope = np.stack([np.bincount(slots.ravel(), np.repeat(by_word[:, k], slots.shape[1]), SLOTS) for k in range(size)], 1)
        slope[0] = 0
        slope -= 0.01 * weights
        left, right = ahead[:-1][inner[:-1]], (fit * back)[1:][inner[:-1]]
        left = left / ((left @ jump) * right).sum(axis=1, keepdims=True)
        slope_m = pairs - jump * (left.T @ right) - 0.01 * moves
        step_w += slope**2
        step_m += slope_m**2
        weights += 0.3 * slope / np.sqrt(step_w)
        moves += 0.3 * slope_m / np.sqrt(step_m)
    return Model(names, weights, np.exp(moves - moves.max()))


def sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """lang and words of at most ``rows`` documents per language, each with its whole text."""
    ids = docs.filter(F.col("lang").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("_draw"))
    first = Window.partitionBy("lang").orderBy("_draw")
    ids = ids.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= rows)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "lang"]].assign(words=[WORD.findall((t or "").lower()) for t in batch["text"]])

    # The ids are at most ``rows`` per language, so they are small enough to send to every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids.select("doc_id", "lang")), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return chosen.mapInPandas(split, f"doc_id {kind}, lang string, words array<string>").toPandas() \
        .sort_values("doc_id")


def label_words(texts: list[list[str]], model: Model, seen: dict[str, int], table: list[np.ndarray]) -> list[np.ndarray]:
    """The probability of each language for each word of each text.

    ``seen`` and ``table`` remember the weights of words met before.
    """
    new = list({w for words in texts for w in words if w not in seen})
    if new:
        score = model.weights[features(new)].sum(axis=1)
        seen.update(zip(new, range(len(seen), len(seen) + len(new))))
        table.append(np.exp(score - score.max(axis=1, keepdims=True)))
        table[:] = [np.concatenate(table)]
    length = np.array([len(w) for w in texts])
    start = np.cumsum(length) - length
    if not length.sum():
        return [np.empty((0, len(model.languages)))] * len(texts)
    fit = table[0][np.fromiter((seen[w] for words in texts for w in words), np.int64, length.sum())]
    ahead, back = forward_backward(np.maximum(fit, 1e-12), start, length, model.moves)
    return np.split(even(ahead * back), start[1:])


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score: the language with the largest expected share of a text's words, and that share.

    Texts that are null or have no letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen, table = shared.value, {}, []
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                if len(seen) > WORDS_KEPT:
                    seen, table = {}, []
                texts = [WORD.findall((t or "").lower()) for t in part["text"]]
                share = [w.mean(axis=0) if len(w) else None for w in label_words(texts, known, seen, table)]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "lang_pred": [UNKNOWN if s is None else known.languages[int(s.argmax())] for s in share],
                    "score": [0.0 if s is None else min(1.0, float(s.max())) for s in share]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(label, f"doc_id {kind}, lang_pred string, score double")


def languages(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score.

    Learns from a sample of the documents with a ``lang``; those with
    ``held_out`` set are never learnt from.
    """
    known = sample(docs.filter(~held_out("doc_id", folds, fold)))
    model = train([list(w) for w in known["words"]], known["lang"].tolist())
    return predict(docs, model).select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return languages(read_table(spark, root, "documents", ["doc_id", "text", "lang"]))
