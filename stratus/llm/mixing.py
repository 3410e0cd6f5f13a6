"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies, so that
the source reaches its target.  Whole copies are certain; the fractions left
over are rounded together: two documents meet, words move from one fraction to
the other at random until one of them is 0 or 1, and the other goes on.  The
words taken stay the same at each meeting and each document keeps its expected
number of copies.  Groups of documents are rounded in parallel, and the single
fraction that each leaves meets the others in the next level of a tree.  Inside
a group the largest document meets all smaller ones as one bundle, so that the
last fraction belongs to a small document and targets are met closely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.session import cut_lineage
from stratus.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
EVEN = 1e-9  # fractions this close to 0 or 1 are whole


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """source_no, source, source_size, documents and target per source, from rows of source and size.

    Sources in code-point order, null last, take the weights in turn.  They
    share the size of all rows by weight, but none gets more than ``most``
    times its own size; what is over is shared among the others again.  The
    sources that reach their limit are those with the smallest ratio of limit
    to weight, so running sums in that order give the final shares at once.
    This table has one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    per = per.withColumn("source_no", number).withColumn("_weight", weight) \
             .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    held = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) - held("_limit")) / (F.sum("_weight").over(every) - held("_weight"))
    per = per.withColumn("_full", F.col("_limit") <= F.col("_weight") * level)
    left = lambda c, full: F.coalesce(F.sum(F.when(full, F.col(c))).over(every), F.lit(0.0))
    share = (F.sum("source_size").over(every) - left("_limit", F.col("_full"))) / left("_weight", ~F.col("_full"))
    return per.select("source_no", "source", "source_size", "documents",
                      F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_weight") * share).alias("target"))


def _transfer(x: float, y: float, ratio: float, chance: float) -> tuple[float, float]:
    """Moves mass between two fractions until one is whole; ``ratio`` is the second's size over the first's.

    The direction is drawn so that each fraction keeps its expected value.
    """
    up, down = min(1 - x, y * ratio), min(x, (1 - y) * ratio)
    gain = up if chance * (up + down) < down else -down
    x, y = x + gain, y - gain / ratio
    return tuple(float(round(v)) if min(v, 1 - v) < EVEN else v for v in (x, y))


def settle(sizes: np.ndarray, share: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Rounds the fractions ``share`` of units of the given sizes until at most one is left.

    The sum of size times share doesn't change.  ``chance`` has a random
    number in [0, 1) per unit.
    """
    out, at = share.astype(float).copy(), 0
    for new in range(1, len(out)):
        out[at], out[new] = _transfer(out[at], out[new], sizes[new] / sizes[at], chance[new])
        if out[at] in (0, 1):
            at = new
    return out


def settle_equal(sizes: np.ndarray, share: float, chance: np.ndarray) -> np.ndarray:
    """As :func:`settle`, for units in falling order of size that all have the same fraction.

    Each unit meets the bundle of all smaller ones, whose fraction stays the
    same for all of them.  So large units become whole first, and what is left
    over is a fraction of a small one.
    """
    out, rest = np.full(len(sizes), share), float(sizes.sum())
    for k in range(len(sizes) - 1):
        rest -= sizes[k]
        out[k], share = _transfer(share, share, rest / sizes[k], chance[k])
        if share in (0, 1):
            out[k + 1:] = share
            return out
    out[-1:] = share
    return out


def _round_groups(rows: DataFrame, equal: bool) -> DataFrame:
    """Settles the fractions of each (source_no, group), which are ``equal`` in the first level."""
    def one(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "draw", "doc_id"], ascending=False, kind="stable")
        chance = (group["draw"].to_numpy(np.int64).view(np.uint64) >> np.uint64(11)) / 2.0**53
        sizes, share = group["size"].to_numpy(float), group["share"].to_numpy(float)
        return group.assign(share=settle_equal(sizes, share[0], chance) if equal else settle(sizes, share, chance))

    return rows.groupBy("source_no", "group").applyInPandas(one, rows.schema)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7,
        group_rows: int = 5000, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, source and copies.

    ``size`` counts words between ASCII white space; a document without words
    has size 0 and no copies.  ``copies`` is at most ``most``, ``taken`` is
    size times copies, and what a source takes differs from its target by less
    than one document.  The last fraction of a source is rounded to the
    nearer whole.  Chance comes from a hash of the id, so a repeated run
    gives the same mix.
    """
    sizes = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
                 .withColumn("_rate", F.when(F.col("size") > 0, rate + F.lit(EVEN)).otherwise(0.0))
                 .withColumn("whole", F.floor("_rate")).withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
                 .withColumn("share", F.greatest(F.col("_rate") - F.col("whole") - F.lit(EVEN), F.lit(0.0)))
                 .withColumn("group", F.pmod(F.xxhash64("draw"), F.ceil(F.col("documents") / F.lit(group_rows)))))
    rows = rows.select("doc_id", "source", "size", "source_size", "target", "source_no", "whole", "share", "draw",
                       "group")
    open_rows = (F.col("share") > 0) & (F.col("share") < 1)
    groups = (targets.agg(F.max("documents")).first()[0] or 0) / group_rows
    done = [rows.filter(~open_rows)]
    rows = rows.filter(open_rows)
    equal = True
    while True:
        rows, equal = cut_lineage(_round_groups(rows, equal)), False
        if groups <= 1:
            break
        done.append(rows.filter(~open_rows))
        rows = rows.filter(open_rows).withColumn("group", F.floor(F.col("group") / F.lit(group_rows)))
        groups /= group_rows
    for part in done:
        rows = rows.unionByName(part)
    copies = (F.col("whole") + F.round("share")).cast("int")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"),
                       "source", copies.alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often a training mix takes each document, with its source's target."""
    return mix(read_table(spark, root, "documents", ["doc_id", "text", "source"]))


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, so some rows go and some repeat.

    Columns stay as they are.  Rows that share an id are taken equally often.
    """
    copies = mix(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    taken = docs.select(F.struct("*").alias("row"), "doc_id").join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("row.*")
