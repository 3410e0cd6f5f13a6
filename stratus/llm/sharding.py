"""Shards by jump consistent hashing: a document's shard follows from its key and the number of shards alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

ROW_OVERHEAD = 16
STEP = np.uint64(2862933555777941757)  # the multiplier of the method's random generator


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key (Lamping and Veach, 2014).

    Each key draws the shard counts at which it would move, until one is past
    ``shards``; so a further shard takes about 1/(shards + 1) of the keys and
    moves no others.
    """
    key, at = keys.astype(np.uint64), np.zeros(len(keys), dtype=np.int64)
    nxt, going = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
    while len(going):
        at[going] = nxt[going]
        key[going] = key[going] * STEP + np.uint64(1)
        draw = (key[going] >> np.uint64(33)).astype(np.float64) + 1
        nxt[going] = ((at[going] + 1) * (2.0**31 / draw)).astype(np.int64)
        going = going[nxt[going] < shards]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit integer key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(key)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  blocks: int = 1024) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's length in UTF-8 bytes plus 16 (a null text has
    none), ``slot`` numbers the rows of a shard from 0 without gaps, and
    ``grown_shard`` is the shard if one more were added.  Rows with equal ids
    share a shard, and so do all rows with a null id.

    Slots are numbered inside ``blocks`` hash blocks of each shard and moved up
    by the size of the blocks before, so no task orders a whole shard.
    """
    key = F.xxhash64(F.col(id_col))
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(body) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"), shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"), F.pmod(key, F.lit(blocks)).alias("_block"))
    counts = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("shard", "_block", (F.sum("_n").over(
        Window.partitionBy("shard").orderBy("_block")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("_place", place).join(before, ["shard", "_block"])
                .select("doc_id", "size", "text_crc32", "law", "shard",
                        (F.col("_before") + F.col("_place") - 1).cast("long").alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its place there, for writing a corpus as ``shards`` even files."""
    return assign_shards(read_table(spark, root, "documents", ["doc_id", "text"]), shards)
