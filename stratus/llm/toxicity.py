"""Toxicity: how much better a text fits a language model of toxic texts than one of ordinary texts.

Both are Kneser-Ney models of word pairs.  Counts are discounted, and what the
discount frees goes from pairs to words by how many contexts a word has in the
class, and from words to the shares that words have in the whole corpus, which
both models share.  Pairs and words found in few texts have no counts of their
own, so a rare expression is as likely in one model as in the other.  A toxic
text is mostly ordinary language: each of its words comes from the toxic model
only now and then.

The models are fitted on a bounded number of labelled texts of each class.
They are small, go to every task, and score each text where it is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.folds import held_out, one_label
from stratus.session import cut_lineage
from stratus.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
SAMPLE = 20_000  # labelled texts of each class, at most, that the models are fitted on
DISCOUNT = 0.75
LEAST_WORD, LEAST_PAIR = 4, 8  # times that an expression must be counted to have counts of its own
TOXIC_PART = 0.01  # of the words of a toxic text come from the toxic model
CURVE_FOLD = 5  # one in so many labelled texts isn't counted but sets the curve from ratios to scores
STEPS = 2000  # per unit of the ratio, in which those texts are tallied


def split_words(text: str | None) -> list[str]:
    """The words of a text in lower case, with its start and end as empty words; none if it has no letters."""
    found = WORD.findall((text or "").lower())
    return ["", *found, ""] if found else []


def count_pairs(texts: DataFrame) -> DataFrame:
    """before, word, ordinary and toxic: in how many texts of either label each pair of words occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                words = split_words(text)
                seen[label].update(set(zip(words, words[1:])))
            pairs = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"before": [a for a, _ in pairs], "word": [b for _, b in pairs],
                                "ordinary": [seen[0][p] for p in pairs], "toxic": [seen[1][p] for p in pairs]})

    rows = texts.select("text", "label").mapInPandas(count, "before string, word string, ordinary long, toxic long")
    return rows.groupBy("before", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def count_words(texts: DataFrame, words: list[str]) -> np.ndarray:
    """In how many of all ``texts`` each of ``words`` occurs."""
    known = texts.sparkSession.sparkContext.broadcast({w: k for k, w in enumerate(words)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, total = known.value, np.zeros(len(words), np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[[place[w] for w in set(split_words(text)) if w in place]] += 1
        yield pd.DataFrame({"place": np.flatnonzero(total), "texts": total[total > 0]})

    found = texts.select("text").mapInPandas(count, "place int, texts long").groupBy("place").agg(F.sum("texts")).toPandas()
    total = np.zeros(len(words))
    total[found["place"]] = found.iloc[:, 1]
    return total


class Models:
    """Likelihood ratios, toxic against ordinary, of the words and pairs of words that both models know.

    ``words`` has word, ordinary and toxic (its counts), ordinary_after and
    toxic_after (counts of what follows it), and share (its part of the
    corpus).  ``pairs`` has before, word, ordinary and toxic.
    """

    def __init__(self, words: pd.DataFrame, pairs: pd.DataFrame):
        self.place = {w: k for k, w in enumerate(words["word"], 1)}  # 0: any other word
        before, word = (pairs[c].map(self.place).to_numpy(np.int64) for c in ("before", "word"))
        alone, freed, paired = [], [], []
        for label in ("ordinary", "toxic"):
            seen, after = words[label].to_numpy(float), words[f"{label}_after"].to_numpy(float)
            likely = np.maximum(seen - DISCOUNT, 0) + DISCOUNT * np.count_nonzero(seen) * words["share"].to_numpy()
            likely = np.append(1, likely / max(seen.sum(), 1))
            kept = np.maximum(pairs[label].to_numpy(float) - DISCOUNT, 0)
            after = np.append(1, np.maximum(after, 1))
            free = 1 - np.bincount(before, kept, len(words) + 1) / after
            alone.append(likely)
            freed.append(free)
            paired.append(kept / after[before] + free[before] * likely[word])
        self.alone, self.freed = alone[1] / alone[0], freed[1] / freed[0]
        order = np.argsort(before * len(self.alone) + word)
        self.pairs, self.paired = (before * len(self.alone) + word)[order], (paired[1] / paired[0])[order]

    def rate(self, text: str | None) -> float:
        """The difference of the two log-likelihoods for each word of the text; 0 without any."""
        found = np.array([self.place.get(w, 0) for w in split_words(text)], np.int64)
        if not len(found):
            return 0.0
        ratio = self.freed[found[:-1]] * self.alone[found[1:]]
        if len(self.pairs):
            pair = found[:-1] * len(self.alone) + found[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            ratio = np.where(self.pairs[at] == pair, self.paired[at], ratio)
        return float(np.log(1 - TOXIC_PART + TOXIC_PART * ratio).mean())


def fit_models(learnt: DataFrame, texts: DataFrame) -> Models:
    """Both models, from ``learnt`` (text, label) and the words of all ``texts``."""
    pairs = cut_lineage(count_pairs(learnt))
    after = pairs.groupBy(F.col("before").alias("word")).agg(
        F.sum("ordinary").alias("ordinary_after"), F.sum("toxic").alias("toxic_after"))
    words = pairs.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")) \
        .filter(F.col("ordinary") + F.col("toxic") >= LEAST_WORD).join(after, "word", "left").fillna(0) \
        .toPandas().sort_values("word", ignore_index=True)
    total = count_words(texts, words["word"].tolist()) + 1
    often = pairs.filter(F.col("ordinary") + F.col("toxic") >= LEAST_PAIR).toPandas()
    known = often["before"].isin(words["word"]) & often["word"].isin(words["word"])
    return Models(words.assign(share=total / total.sum()), often[known])


def log_odds(ratio: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through tallied texts, by Newton's method with a weak prior."""
    x, beta = np.stack([ratio, np.ones(len(ratio))]), np.zeros(2)
    prior = np.array([1e-4, 1e-4])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        gradient = x @ (toxic - texts * p) - prior * beta
        step = np.linalg.solve((x * (texts * p * (1 - p))) @ x.T + np.diag(prior), gradient)
        beta += np.clip(step, -50, 50)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_curve(rated: DataFrame) -> tuple[float, float]:
    """Slope and offset that turn a ratio into log odds, from rows of ratio and label."""
    tally = rated.groupBy(F.round(F.col("ratio") * STEPS).alias("step")).agg(F.sum("label"), F.count(F.lit(1))).collect()
    if not tally:
        return 0.0, -1.0
    step, toxic, texts = np.array(sorted(map(tuple, tally)), dtype=float).T
    slope, offset = log_odds(step, toxic, texts)
    return slope * STEPS, offset


def labelled_sample(labels: DataFrame, folds: int, fold: int, sample: int) -> DataFrame:
    """doc_id, label and curve: at most ``sample`` documents of each label, the same in every run."""
    known = one_label(labels, "toxic").filter(~held_out("doc_id", folds, fold))
    first = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    return known.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") <= sample) \
        .select("doc_id", "label", (F.col("_rank") % CURVE_FOLD == 0).alias("curve"))


def toxic_odds(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, sample: int = SAMPLE) -> Column:
    """The log odds that the text of a row of ``docs`` is toxic.  They depend on nothing but the text."""
    chosen = F.broadcast(cut_lineage(labelled_sample(labels, folds, fold, sample)))
    learnt = cut_lineage(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label", "curve"))
    models = docs.sparkSession.sparkContext.broadcast(fit_models(learnt.filter("not curve"), docs))

    @F.pandas_udf("double")
    def rate(text: pd.Series) -> pd.Series:
        return text.map(models.value.rate).astype(float)

    slope, offset = fit_curve(learnt.filter("curve").select(rate("text").alias("ratio"), "label"))
    return rate("text") * F.lit(slope) + F.lit(offset)


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1, and predicted (1: toxic).

    ``labels`` has doc_id and toxic.  At most ``sample`` labelled texts of each
    class are learnt from, and never those with ``held_out`` set.  Equal texts
    get equal scores.  Texts that are null or have no words get the score of a
    text that fits both models equally.
    """
    odds = toxic_odds(docs, labels, folds, fold, sample)
    return docs.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), odds.alias("odds")).select(
        "doc_id", "held_out", (1 / (1 + F.exp(-F.col("odds")))).alias("score"), (F.col("odds") >= 0).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, sample: int = SAMPLE) -> DataFrame:
    """``docs`` without the rows that :func:`toxicity` predicts to be toxic.  Any columns they have stay as they are."""
    return docs.filter(toxic_odds(docs, labels, folds, fold, sample) < 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity(read_table(spark, root, "documents", ["doc_id", "text"]),
                    read_table(spark, root, "labels", ["doc_id", "toxic"]))
