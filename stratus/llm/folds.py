"""Labelled rows, the fixed share of them that is held out of training, and joins that spare the texts a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import cut_lineage

SMALL_ROWS = 400_000


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for the documents, about one in ``folds``, that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def one_label(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label) with one row per document; those without a label, or with several that differ, are left out."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    return (known.groupBy("doc_id").agg(F.min(column).alias("label"), F.max(column).alias("_most"))
                 .filter("label = _most").drop("_most"))


def small_side(narrow: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``narrow``, a table of ids and labels, ready to be joined with texts.

    It is counted, and sent to every task if it has at most ``rows`` rows.
    Otherwise both sides are shuffled, as in any large join.
    """
    stored = cut_lineage(narrow)
    return F.broadcast(stored) if stored.count() <= rows else stored
