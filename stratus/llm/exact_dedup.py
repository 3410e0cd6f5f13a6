"""Exact duplicates: texts grouped by a 128-bit content hash, with their bytes compared inside a hash group.

Texts are compared after each run of ASCII white space has become one space;
a null text counts as empty.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"


def normalised(text: str | Column) -> Column:
    """The text as it is compared: null as empty, each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A narrow row per document: its id, the 128-bit hash it is grouped by, and a second digest."""
    return docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("_body")).select(
        "doc_id", F.unhex(F.md5("_body")).alias("_hash"), F.sha2("_body", 256).alias("text_sha256"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest id among the documents with this text, and
    that document has ``kept`` set.  Of repeated rows with that same id one
    is kept.  A null id stays only where no equal text has an id.

    Grouping by hash and text together compares the bytes inside each hash
    group, so texts whose hashes collide stay apart.  Copies are merged
    before the shuffle, so a text that makes up a third of the table reaches
    the reducer as one row per task.  The rows that carry each document back
    to its group hold digests only.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("_body"))
    groups = (texts.groupBy(F.unhex(F.md5("_body")).alias("_hash"), "_body")
                   .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                   .select("_hash", F.sha2("_body", 256).alias("text_sha256"), "keep_id", "group_size"))
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id")  # spreads the copies of one text again
    return (_digests(docs, id_col, text_col).join(groups, ["_hash", "text_sha256"])
            .withColumn("_copy", F.row_number().over(same_row))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text: the one with the smallest id.  All columns stay as they are."""
    kept = copy_groups(docs, id_col, text_col).filter("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(normalised(text_col), 256).alias("text_key"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("_kept_id")) & (F.col("text_key") == F.col("_kept_text")))
    one = Window.partitionBy("_kept_id", "_kept_text").orderBy("_kept_text")
    return found.withColumn("_copy", F.row_number().over(one)).filter("_copy = 1").select("row.*")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stands for its text, and whether it is that one."""
    return copy_groups(read_table(spark, root, "documents", ["doc_id", "text"]))


DUPLICATE_DOCUMENTS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body)
"""
