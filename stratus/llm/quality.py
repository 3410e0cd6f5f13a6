"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each document becomes a few statistics of its characters, words and lines,
transformed so that they are roughly normal.  Each class has a mean and a
covariance that is shrunk towards the one both classes share.  The score comes
from the difference of the two log densities, which need one triangular solve
each with the stored Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.folds import held_out, one_label
from stratus.session import cut_lineage
from stratus.sources.tables import read_table

KINDS = np.full(256, 3)  # of UTF-8 bytes; 3: signs that prose rarely has
for kind, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789")):
    KINDS[list(chars)] = kind
KINDS[list(b".,;:'\"()-?")] = 4
KINDS[list(b" \t\n\v\f\r")] = 5
KINDS[128:] = 0
SHRINK_COMMON, SHRINK_ROUND = 0.1, 0.01


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text; a null text counts as empty.

    Shares of character kinds, and of repeated words and lines, go through a
    smoothed logit; counts and mean lengths through a logarithm.
    """
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(KINDS[data], minlength=6) if len(data) else np.zeros(6)
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    solid = kinds[:5].sum()

    def logit(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole - part + 0.5 + 0.01 * whole)))

    n, apart = len(words), len(set(words))
    return [np.log1p(n), np.log((solid + 5) / (n + 1)), np.log((len(data) + 5) / (len(lines) + 1)),
            logit(kinds[1], solid), logit(kinds[2], solid), logit(kinds[3], solid), logit(kinds[4], solid),
            float(np.log((apart + 1) / (n + 1)) / np.log(n + 10)), logit(len(lines) - len(set(lines)), len(lines))]


WIDTH = len(statistics(""))


@dataclass(frozen=True)
class Classes:
    """Per class: log prior less half the log determinant, mean, and inverse Cholesky factor."""
    level: np.ndarray
    mean: np.ndarray
    factor: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Of class 1 against class 0, for each row."""
        density = [self.level[k] - 0.5 * (((x - self.mean[k]) @ self.factor[k].T) ** 2).sum(axis=1) for k in (0, 1)]
        return density[1] - density[0]


def discriminant(count: np.ndarray, total: np.ndarray, product: np.ndarray) -> Classes:
    """Class densities from, per class, the number of rows, their sum, and the sum of their outer products.

    A class without rows gets the mean and covariance of the other, and a
    prior of half a row.
    """
    every, n = (count.sum() + 1e-9), np.maximum(count, 1e-9)[:, None]
    overall = total.sum(axis=0) / every
    mean = np.where(count[:, None] > 0, total / n, overall)
    scatter = product - mean[:, :, None] * mean[:, None, :] * count[:, None, None]
    common = scatter.sum(axis=0) / every
    level, factor = [], []
    for k in (0, 1):
        own = (scatter[k] + WIDTH * common) / (count[k] + WIDTH)
        cov = (1 - SHRINK_COMMON) * own + SHRINK_COMMON * common
        cov = (1 - SHRINK_ROUND) * cov + SHRINK_ROUND * np.eye(WIDTH) * max(np.trace(cov) / WIDTH, 1e-3)
        root = np.linalg.cholesky(cov)
        level.append(np.log((count[k] + 0.5) / (every + 1)) - np.log(np.diag(root)).sum())
        factor.append(np.linalg.inv(root))
    return Classes(np.array(level), mean, np.array(factor))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and x, the statistics of each document."""
    def one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [statistics(t) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(one, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, x array<double>")


def fit(rows: DataFrame) -> Classes:
    """Class densities from all rows of x and label.  Each task sends only its sums."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
        for batch in batches:
            x = np.array(batch["x"].tolist(), dtype=float).reshape(-1, WIDTH)
            for k in (0, 1):
                own = x[batch["label"].to_numpy() == k]
                out[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pd.DataFrame({"at": range(out.size), "v": out.ravel()})

    found = rows.mapInPandas(sums, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
    total.ravel()[found["at"]] = found["v"]
    return discriminant(total[:, 0], total[:, 1:1 + WIDTH], total[:, 1 + WIDTH:].reshape(2, WIDTH, WIDTH))


def quality(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1, and predicted (1: good quality).

    ``labels`` has doc_id and quality.  Documents with ``held_out`` set are
    never learnt from.  Null and empty texts are scored by their statistics
    like any other.
    """
    measured = cut_lineage(measure(docs).withColumn("held_out", held_out("doc_id", folds, fold)))
    classes = fit(measured.filter("not held_out").join(one_label(labels, "quality"), "doc_id").select("x", "label"))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        odds = classes.log_odds(np.array(x.tolist(), dtype=float).reshape(-1, WIDTH))
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return measured.select("doc_id", "held_out", score("x").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality(read_table(spark, root, "documents", ["doc_id", "text"]),
                   read_table(spark, root, "labels", ["doc_id", "quality"]))
