"""Intervals that touch or overlap, joined into one with window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stitch(found: DataFrame, keys: list[str], low: str = "low", high: str = "high") -> DataFrame:
    """``keys``, ``low`` and ``high`` of the unions of intervals that hang together.  Repeated rows count once."""
    inside = Window.partitionBy(*keys).orderBy(low, high)
    reach = F.max(high).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (found.select(*keys, low, high).distinct()
                 .withColumn("_apart", F.coalesce((reach < F.col(low)).cast("int"), F.lit(1)))
                 .withColumn("_stretch", F.sum("_apart").over(inside))
                 .groupBy(*keys, "_stretch").agg(F.min(low).alias(low), F.max(high).alias(high)).drop("_stretch"))
