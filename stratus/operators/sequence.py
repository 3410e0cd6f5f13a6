"""Ordered per-station computations that stay distributed under skew.

A window partitioned by station alone would send a busy station's whole
history to one task.  These helpers partition by (station, bucket) instead
(a bucket is typically the day) and repair the bucket edges with a second,
tiny window over one row per (station, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_neighbours(df: DataFrame, key: list[str], bucket: str, order: list[str], cols: list[str],
                    prev: bool = True, nxt: bool = True) -> DataFrame:
    """Adds ``prev_<c>`` / ``next_<c>``: the values of the previous / next row by ``order``.

    Rows must be unique under ``key + order``.  Inside a bucket a plain
    ``lag``/``lead`` is used; the first (last) row of a bucket takes the
    last (first) row of the nearest earlier (later) non-empty bucket.
    """
    w = Window.partitionBy(*key, bucket).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)) \
            .withColumn("_rn_desc", F.row_number().over(Window.partitionBy(*key, bucket)
                                                        .orderBy(*[F.col(c).desc() for c in order])))
    for c in cols:
        if prev:
            out = out.withColumn(f"_in_prev_{c}", F.lag(c).over(w))
        if nxt:
            out = out.withColumn(f"_in_next_{c}", F.lead(c).over(w))
    payload = F.struct(*[F.col(c) for c in cols])
    edges = df.groupBy(*key, bucket).agg(
        F.min_by(payload, _order_struct(order)).alias("_first"),
        F.max_by(payload, _order_struct(order)).alias("_last"))
    wb = Window.partitionBy(*key).orderBy(bucket)
    edges = edges.select(*key, bucket,
                         F.lag("_last").over(wb).alias("_carry_prev"),
                         F.lead("_first").over(wb).alias("_carry_next"))
    out = out.join(edges, key + [bucket], "left")
    for c in cols:
        if prev:
            out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry_prev.{c}"))
                                 .otherwise(F.col(f"_in_prev_{c}")))
        if nxt:
            out = out.withColumn(f"next_{c}", F.when(F.col("_rn_desc") == 1, F.col(f"_carry_next.{c}"))
                                 .otherwise(F.col(f"_in_next_{c}")))
    drop = ["_rn", "_rn_desc", "_carry_prev", "_carry_next"] + [f"_in_prev_{c}" for c in cols] \
        + [f"_in_next_{c}" for c in cols]
    return out.drop(*[d for d in drop if d in out.columns])


def fill_forward(df: DataFrame, key: list[str], bucket: str, order: list[str], src: str, out: str) -> DataFrame:
    """Adds ``out``: the latest non-null ``src`` at or before each row, by ``order``.

    Within a bucket a running ``last(ignorenulls)`` is used; rows before the
    bucket's first non-null value take the last non-null value of the
    nearest earlier bucket that has one.
    """
    w = Window.partitionBy(*key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = df.withColumn("_ff_in", F.last(src, ignorenulls=True).over(w))
    last_per_bucket = (df.filter(F.col(src).isNotNull()).groupBy(*key, bucket)
                         .agg(F.max_by(src, _order_struct(order)).alias("_blast")))
    buckets = df.select(*key, bucket).distinct().join(last_per_bucket, key + [bucket], "left")
    wb = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*key, bucket, F.last("_blast", ignorenulls=True).over(wb).alias("_carry"))
    return (inner.join(carry, key + [bucket], "left")
                 .withColumn(out, F.coalesce(F.col("_ff_in"), F.col("_carry")))
                 .drop("_ff_in", "_carry"))
