"""Approximate nearest neighbours by inner product with a hash-prefix forest.

Each tree gives every vector a long string of bits, the sides of random planes
it lies on, and keeps the strings sorted.  A query goes down each tree to the
rows that share its longest prefix, then up in all trees at once, one bit at a
time, until they hold enough candidates, which are compared exactly.

Rows are dealt into blocks of bounded size, each with one forest that all
queries pass through in batches; the best per query over all blocks are the
result.  Rows are shuffled once, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

TREES, BITS = 48, 32
REACH = 1.0  # candidates gathered over all trees, repeats counted, as a share of a block's rows
BLOCK_ROWS, BLOCK_QUERIES = 16_000, 1_000


class Forest:
    """Sorted hash strings of vectors, one array per tree.

    Vectors get a further component that makes them all as long as the
    longest, so that the largest inner product is also the smallest angle.
    """

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 3) -> None:
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, TREES * BITS))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        strings = self.strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One BITS-bit string per tree and vector."""
        out, weights = np.empty((TREES, len(vectors)), np.uint64), np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        for t in range(TREES):
            out[t] = (vectors @ self.planes[:, t * BITS:(t + 1) * BITS] > 0) @ weights
        return out

    def search(self, queries: np.ndarray, enough: float, least: int) -> list[np.ndarray]:
        """The rows that share the longest prefixes with each query: ``enough`` over all trees, or all rows.

        Rows that share whole strings with the query, as it does itself, come on
        top of these.  At least ``least`` different rows are found, if there are as many.
        """
        keys = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        first, last = np.zeros(keys.shape, np.int64), np.zeros(keys.shape, np.int64)
        climbing = np.arange(len(queries))
        for cut in range(BITS + 1):  # bits ignored at the end of the strings
            low = keys[:, climbing] >> np.uint64(cut) << np.uint64(cut)
            for t in range(TREES):
                first[t, climbing] = np.searchsorted(self.sorted[t], low[t])
                last[t, climbing] = np.searchsorted(self.sorted[t], low[t] + np.uint64((1 << cut) - 1), "right")
            held = (last - first).sum(axis=0)
            alike = held if cut == 0 else alike
            climbing = climbing[(held - alike)[climbing] < enough]
            if not len(climbing):
                break
        found, hit = [], np.zeros(len(self.vectors), bool)
        for q in range(len(queries)):
            hit[:] = False
            for t in range(TREES):
                hit[self.order[t, first[t, q]:last[t, q]]] = True
            found.append(np.flatnonzero(hit))
        few = [q for q, rows in enumerate(found) if len(rows) < min(least, len(self.vectors))]
        if few:
            for q, rows in zip(few, self.search(queries[few], 2 * enough, least)):
                found[q] = rows
        return found


class Block:
    """The rows of one block with their forest, ready to answer queries."""

    def __init__(self, rows: pd.DataFrame, longest: float, k: int, reach: float) -> None:
        rows = rows.sort_values("vec_id", kind="stable")
        self.ids, self.k, self.enough = rows["vec_id"].to_numpy(), k, reach * len(rows)
        self.forest = Forest(np.array(rows["embedding"].tolist(), dtype=float), longest)
        self.least = k + int(np.unique(self.ids, return_counts=True)[1].max())  # a query's own rows don't count

    def answers(self, queries: pd.DataFrame) -> pd.DataFrame:
        """query_id, vec_id and score of the best ``k`` rows found for each query."""
        out, wanted = [], np.array(queries["embedding"].tolist(), dtype=float)
        for q, x, near in zip(queries["vec_id"], wanted, self.forest.search(wanted, self.enough, self.least)):
            near = near[self.ids[near] != q]
            score = self.forest.vectors[near] @ x
            if len(near) > self.k:  # all that tie with the last one stay, in order of their ids
                keep = score >= np.partition(score, -self.k)[-self.k]
                near, score = near[keep], score[keep]
            best = np.argsort(-score, kind="stable")[:self.k]
            out.append(pd.DataFrame({"query_id": q, "vec_id": self.ids[near[best]], "score": score[best]}))
        return pd.concat(out)


def usable(vector: str | Column) -> Column:
    """True for vectors that have a direction: not null, not zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, reach: float = REACH,
            block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """query_id, rank, vec_id and score: up to ``k`` rows with the largest inner product found for each query.

    Both tables have vec_id and embedding; a query never finds a row with its
    own id.  Scores are double-precision inner products of the vectors as they
    are, and equal scores go by the smaller vec_id.  Rows without an id
    and vectors that are null, zero or not finite take no part, and vectors of different lengths never meet.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.filter(F.col("vec_id").isNotNull() & usable("embedding")).select(
            "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"),
            F.size("embedding").alias("width"))

    rows, queries = clean(rows), clean(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = rows.agg(F.count(F.lit(1)), F.max(norm)).first()
    blocks = max(1, -(-count // block_rows))
    own = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"))
    asking = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Builds each block's forest from its rows, which come first, and sends the queries behind them through it."""
        at, held, block = None, [], None
        for batch in batches:
            for (*place, asks), part in batch.groupby(["block", "width", "asks"]):
                if place != at:
                    at, held, block = place, [], None
                if not asks:
                    held.append(part)
                elif held:
                    block = block or Block(pd.concat(held), longest, k, reach)
                    for first in range(0, len(part), block_queries):
                        yield block.answers(part.iloc[first:first + block_queries])

    found = own.union(asking).repartitionById(blocks, "block").sortWithinPartitions("block", "width", "asks") \
        .mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The 20 nearest neighbours of each vector whose id is divisible by ``every``, among all vectors."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest(rows, rows.filter(F.col("vec_id") % every == 0))
