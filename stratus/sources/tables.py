"""Reading and writing stored tables (Parquet folders or files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan table ``name`` below ``root``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_location(spark: SparkSession, location: str) -> DataFrame | None:
    """A stored Parquet table, or None when nothing has been written there."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def clustered_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition so each partition gets few files.

    The ``rebalance`` hint lets adaptive execution split a partition that is
    much larger than the rest, so a hot day does not end up in one task.
    """
    return df.hint("rebalance", *partition_by)


def append_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Append rows with no key check."""
    if partition_by:
        df = clustered_for_write(df, partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def overwrite_partitions(df: DataFrame, location: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    (clustered_for_write(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(location))


def overwrite_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}


def export_csv(df: DataFrame, path: str, labels: dict[str, str]) -> None:
    """Write a small result as one CSV file with display headers.

    Nulls become empty fields; values holding commas or quotes are quoted.
    The result goes through one task, so use it for reports of bounded size.
    """
    out = df.select(*[df[c].cast("string").alias(label) for c, label in labels.items()])
    out.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV written by :func:`export_csv`, every field as text."""
    return spark.read.options(**CSV_OPTIONS).csv(path)
