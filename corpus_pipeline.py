"""From a raw corpus to packed training sequences.

Toxic documents go first, then exact copies and near copies, so that the mix of
sources is computed on what will be trained on.  Packing comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm.exact_dedup import drop_copies
from stratus.llm.mixing import take_mix
from stratus.llm.near_duplicates import drop_near_duplicates
from stratus.llm.packing import pack, read_vocabulary
from stratus.llm.toxicity import drop_toxic
from stratus.session import drop_scratch, scratch_location
from stratus.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't toxic, by a model learnt from the ``labels`` table."""
    return drop_toxic(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, with the place of each piece in a training sequence."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table below ``root``.

    Each result is written as Parquet in the shared scratch folder and read
    again, so a lost executor costs at most one stage.  A stage's input is
    removed once its result is written.
    """
    docs, before = read_table(spark, root, "documents"), None
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(location := scratch_location(spark, name))
        if before:
            drop_scratch(spark, before)
        docs, before = spark.read.parquet(location), location
    return docs
