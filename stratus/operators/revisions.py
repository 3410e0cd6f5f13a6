"""Values that the provider revised after an observation was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import RAW_COLUMNS, RAW_KEY
from stratus.sources.pws import FILE_ORDER, flatten_observations

INSTANT = [*RAW_KEY, "utc_time"]  # the repeated hour in autumn gives two observations one local time


def newest_copies(files: DataFrame) -> DataFrame:
    """station_id, local_time, utc_time and newest: the copy of each observation that landed last.

    ``newest`` holds the raw columns and revised_at, when its file landed.
    """
    rows = flatten_observations(files, with_order=True).filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull())
    copy = F.struct(*RAW_COLUMNS, F.col("landed_at").alias("revised_at"))
    return rows.groupBy(*INSTANT).agg(F.max_by(copy, F.struct(*FILE_ORDER)).alias("newest"))


def find_revisions(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """``newest`` rows that differ from the stored row, with changed: the names of the columns that do, ascending.

    Columns are compared one by one, and null differs from any value.
    """
    own = stored.select(F.struct(*RAW_COLUMNS).alias("stored"))
    same = [F.col(f"stored.{c}").eqNullSafe(F.col(c)) if c == "utc_time" else F.col(f"stored.{c}") == F.col(c) for c in INSTANT]
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"newest.{c}")), F.lit(c)) for c in sorted(RAW_COLUMNS)]))
    return (newest.join(own, same[0] & same[1] & same[2]).withColumn("changed", changed)
                  .filter(F.size("changed") > 0).select(*RAW_KEY, "newest", "changed"))


def take_over(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """``stored`` with the newest copy, nulls included, of each row in ``revisions``."""
    own = [c for c in stored.columns if c not in RAW_COLUMNS]
    newest = revisions.select(*RAW_KEY, "newest")
    return stored.join(newest, RAW_KEY, "left").select(
        *[F.when(F.col("newest").isNotNull(), F.col(f"newest.{c}")).otherwise(F.col(c)).alias(c) for c in RAW_COLUMNS], *own)
