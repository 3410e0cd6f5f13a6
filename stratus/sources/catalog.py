"""Tables that other jobs read by name in Spark's catalogue."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, name: str, location: str) -> None:
    """Publish ``df`` in the catalogue under ``name``, in place of what was published there before.

    The data goes to a new folder below ``location`` first, and the name then
    points to it, so a write that fails leaves the former table.  Only tables
    whose files the catalogue doesn't own are replaced; others would lose them.
    """
    spark, path = df.sparkSession, f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and wasn't published by this function")
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def read_published(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """The table that is published under ``name``; ``columns`` prunes the scan."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
