"""Hard negatives: vectors of another class that are nearly as close to an anchor as one of its own class is.

Both searches, for an anchor's closest positives and for the negatives just
below each, ask for the best scores within a window.  They are threshold joins
on the inner product.  Vectors are dealt into blocks, and each block has an
inverted index by dimension.  The first dimensions of a vector aren't indexed
as long as their norm is too small to reach the threshold.  Scores are
accumulated over the indexed ones, and vectors whose remaining norm can't make
up what is missing are dropped.  A query starts with a high threshold, which
comes down until its window is filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import cut_lineage

SCALE = 256
BLOCK_ROWS, QUERIES_AT_ONCE = 8192, 64
SLICE = 8  # dimensions that are indexed together
LOWER = 0.8  # of a threshold is the next one
ROUNDS = 8  # before the threshold is the window's lower end
SLACK = 1e-6  # so that rounding of norms loses nothing


class Index:
    """The inverted index of one block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        # Weak dimensions first: they are the ones that can be left out.
        self.dimensions = np.argsort((vectors ** 2).sum(axis=0), kind="stable")
        self.slices = self.sliced(vectors)
        self.before, self.after = self.norms(self.slices)

    def sliced(self, vectors: np.ndarray) -> np.ndarray:
        """slice, vector, dimension: the vectors cut into slices, padded with zeros."""
        vectors = vectors[:, self.dimensions]
        vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SLICE)))
        return np.ascontiguousarray(vectors.reshape(len(vectors), -1, SLICE).transpose(1, 0, 2))

    @staticmethod
    def norms(slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each vector, the norm of what lies before each slice, and of that slice and what follows."""
        square = np.pad((slices ** 2).sum(axis=2).T, ((0, 0), (1, 0))).cumsum(axis=1)
        return np.sqrt(square), np.sqrt(np.maximum(square[:, -1:] - square, 0))

    def join(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and score of all pairs whose score is at least that query's threshold."""
        slices = self.sliced(queries)
        before, after = self.norms(slices)
        least = least - SLACK * (1 + np.abs(least))
        if (least > 0).all():
            covered = self.before * (before / least[:, None]).max(axis=0) < 1
            first = covered.sum(axis=1) - 1  # slices of each vector that aren't indexed
        else:
            first = np.zeros(len(self.ids), np.int64)
        partial, active = np.empty((len(queries), 0)), np.empty(0, np.int64)
        for k in range(len(slices)):
            active = np.concatenate([active, entering := np.flatnonzero(first == k)])
            partial = np.hstack([partial, np.zeros((len(queries), len(entering)))])
            partial += slices[k] @ self.slices[k][active].T
            missing = before[:, first[active]] * self.before[active, first[active]] + after[:, k + 1, None] * self.after[active, k + 1]
            alive = partial + missing >= least[:, None]
            keep = alive.any(axis=0)
            partial, active, alive = partial[:, keep], active[keep], alive[:, keep]
        if not len(active):
            return active, active, np.empty(0)
        query, at = np.nonzero(alive)
        score, vector = partial[query, at], active[at]
        for k in range(first[active].max()):  # what wasn't indexed
            rest = np.flatnonzero(first[vector] > k)
            score[rest] += np.einsum("ij,ij->i", slices[k][query[rest]], self.slices[k][vector[rest]])
        right = score >= least[query]
        return query[right], vector[right], score[right]

    def fill(self, asks: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """For each query, its ``many`` best vectors with a score from ``low`` to ``high``, ties by smaller id."""
        queries = np.array(asks["vector"].tolist(), float).reshape(len(asks), -1)
        own, label, same = asks["id"].to_numpy(), asks["label"].to_numpy(), asks["same"].to_numpy()
        low, high, many = asks["low"].to_numpy(), asks["high"].to_numpy(), asks["many"].to_numpy()
        top = np.minimum(high, np.sqrt((queries ** 2).sum(axis=1)) * self.before[:, -1].max())
        open_ = np.arange(len(asks))
        for turn in range(1, ROUNDS + 1):
            least = np.where((top > 0) & (turn < ROUNDS), np.maximum(top * LOWER ** turn, low), low)[open_]
            query, vector, score = self.join(queries[open_], least)
            query = open_[query]
            fits = (self.ids[vector] != own[query]) & ((self.labels[vector] == label[query]) == same[query]) \
                & (score >= low[query]) & (score <= high[query])
            query, vector, score = query[fits], vector[fits], score[fits]
            order = np.lexsort((vector, -score, query))
            query, vector, score = query[order], vector[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            done = np.zeros(len(asks), bool)
            done[open_] = (np.bincount(query, minlength=len(asks))[open_] >= many[open_]) | (least <= low[open_])
            take = done[query] & (rank < many[query])
            yield pd.DataFrame({"id": own[query[take]], "ask": asks["ask"].to_numpy()[query[take]],
                                "found": self.ids[vector[take]], "score": score[take].astype(np.int64)})
            open_ = open_[~done[open_]]
            if not len(open_):
                return


def best_in_window(rows: DataFrame, asks: DataFrame, blocks: int) -> DataFrame:
    """id, ask, found, score and rank: for each query, the best vectors with a score in its window.

    ``rows`` has id, label and vector.  ``asks`` has these too, with ask (which
    tells an id's queries apart), same (whether labels must be equal), low,
    high and many.  Rows are shuffled once; each block's index is built once,
    and the queries stream past it.
    """
    size = F.size("vector").alias("size")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in
               (("ask", "long"), ("same", "boolean"), ("low", "double"), ("high", "double"), ("many", "int"))]
    both = rows.select(size, block, F.lit(False).alias("asks"), "id", "label", "vector", *nothing).union(asks.select(
        size, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
        "id", "label", "vector", "ask", "same", "low", "high", "many"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, rows, index = None, [], None
        for batch in batches:
            for key, part in batch.groupby(["size", "block"]):
                if key != place:
                    place, rows, index = key, [], None
                asks = part["asks"].to_numpy(bool)
                if not asks.all():
                    rows.append(part[~asks])
                if asks.any() and rows:
                    if index is None:
                        held = pd.concat(rows)
                        index = Index(held["id"].to_numpy(), held["label"].to_numpy(),
                                      np.array(held["vector"].tolist(), float).reshape(len(held), -1))
                    for at in range(0, asks.sum(), QUERIES_AT_ONCE):
                        yield from index.fill(part[asks].iloc[at:at + QUERIES_AT_ONCE])

    found = (both.repartition(blocks, "size", "block").sortWithinPartitions("size", "block", "asks")
                 .mapInPandas(search, "id long, ask long, found long, score long"))
    best = Window.partitionBy("id", "ask").orderBy(F.desc("score"), "found")
    many = asks.select("id", "ask", "many")
    return found.withColumn("rank", F.row_number().over(best)).join(many, ["id", "ask"]) \
        .filter(F.col("rank") <= F.col("many")).drop("many")


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, embedding and label, and ``anchor`` picks the anchors.
    Scores are inner products of the components times ``scale``, rounded
    down; they must stay below 2^53.  An anchor's positives are the closest
    rows with its label, and the negatives of each are the closest rows with
    another label that score at least ``percent`` of the positive's score and
    not more than it.  Ties go to the smaller id.  Rows without an id, a label
    or a vector, or with a component that is null or not finite, take no part.
    Vectors are only compared with those of their own length.
    """
    value = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(value) > 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = cut_lineage(rows.filter(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").alias("id"), "label", anchor.alias("anchor"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    blocks = max(1, -(-whole.count() // block_rows))

    def ask(which: DataFrame, name: Column, same: bool, low: Column, high: Column, many: int) -> DataFrame:
        return which.select("id", "label", "vector", name.cast("long").alias("ask"), F.lit(same).alias("same"),
                            low.cast("double").alias("low"), high.cast("double").alias("high"), F.lit(many).alias("many"))

    anchors, every = whole.filter("anchor"), F.lit(float("inf"))
    close = cut_lineage(best_in_window(whole, ask(anchors, F.lit(0), True, -every, every, positives), blocks))
    pairs = close.select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    # A window that ends below where it starts, under a negative score, is empty.
    windows = pairs.filter("positive_score >= 0").join(anchors, "id")
    low = F.ceil(F.col("positive_score") * percent / 100 - 1e-6)
    found = best_in_window(whole, ask(windows, F.col("positive_id"), False, low, F.col("positive_score"), negatives), blocks)
    return found.withColumnsRenamed({"ask": "positive_id", "found": "negative_id", "score": "negative_score"}) \
        .join(pairs, ["id", "positive_id"]).select(
            F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
