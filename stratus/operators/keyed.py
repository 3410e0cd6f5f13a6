"""Keyed writes and table maintenance, expressed as new table contents.

Plain Parquet has no MERGE, UPDATE or DELETE, so every operator here returns
what the table holds afterwards; the jobs in :mod:`stratus.plans` store it
(appending only new rows, or overwriting only touched partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.times import floor_hour_ntz, midnight_ntz


class DuplicateKeyError(ValueError):
    """A batch meant for a keyed merge repeats a key."""


def first_by_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Keep the first row per key under ``order_by``; null keys are dropped."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.filter(cond).withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (the rows to append).

    The stored row always wins.  ``batch`` must hold one row per key.
    """
    return batch.join(target.select(*keys), on=keys, how="left_anti")


def insert_new_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The table after an insert-if-absent: every target row plus new batch keys."""
    return target.unionByName(insert_if_absent(target, batch, keys).select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The table after an upsert: the batch wins for its keys, nulls included.

    Columns the batch does not carry keep the target's value; target rows
    with other keys are unchanged; new keys are inserted.  Null keys never
    match, so such batch rows are inserted as they are.
    """
    shared = [c for c in target.columns if c in batch.columns and c not in keys]
    only_target = [c for c in target.columns if c not in batch.columns]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in shared + only_target])
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in shared], F.lit(True).alias("_in_batch"))
    joined = t.join(b, on=keys, how="full_outer")
    picked = [F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
              for c in shared]
    kept = [F.col(f"_t_{c}").alias(c) for c in only_target]
    return joined.select(*keys, *picked, *kept).select(*target.columns)


def assert_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any non-null key occurs twice."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    dup = batch.filter(cond).groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {[dup[0][k] for k in keys]}")


def conform_to_schema(batch: DataFrame, schema: T.StructType, ingested_at: str | None = None) -> DataFrame:
    """Shape a batch to a target schema.

    Keeps only columns the target has (fails if none overlap), fills
    ``ingested_at`` when the target has it and the batch does not, and casts
    each column to the target's type; values that do not convert are null.
    """
    overlap = [f for f in schema.fields if f.name in batch.columns]
    if not overlap:
        raise ValueError("batch shares no columns with the target table")
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != batch.schema[f.name].dataType
            else F.col(f.name) for f in overlap]
    out = batch.select(*cols)
    names = schema.fieldNames()
    if "ingested_at" in names and "ingested_at" not in batch.columns and ingested_at is not None:
        out = out.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp"))
    return out.select(*[n for n in names if n in out.columns])


def merge_into(target: DataFrame, batch: DataFrame, keys: list[str], ingested_at: str | None = None) -> DataFrame:
    """The table after merging ``batch`` on ``keys`` (matched rows take batch values).

    The batch is conformed to the target's schema first.  A batch with
    repeated keys is rejected; with only key columns the merge inserts new
    keys only; with a key column missing the batch is appended.
    """
    conformed = conform_to_schema(batch, target.schema, ingested_at)
    if any(k not in conformed.columns for k in keys):
        return target.unionByName(conformed, allowMissingColumns=True)
    assert_unique_keys(conformed, keys)
    if all(c in keys for c in conformed.columns):
        return target.unionByName(insert_if_absent(target, conformed, keys), allowMissingColumns=True)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    matched_side = conformed.filter(~null_key)
    merged = upsert(target, matched_side, keys)
    return merged.unionByName(conformed.filter(null_key), allowMissingColumns=True)


def delete_keys(tables: dict[str, DataFrame | None], column: str, values: list[str]) -> dict[str, DataFrame]:
    """Each table without rows whose ``column`` is in ``values``; absent tables are skipped.

    Rows with a null id stay, as a SQL ``DELETE ... WHERE id IN (...)`` keeps them.
    """
    out = {}
    for name, df in tables.items():
        if df is None:
            continue
        out[name] = df.filter(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))
    return out


def add_missing_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Add typed null columns that are not there yet (idempotent)."""
    missing = {c: F.lit(None).cast(t) for c, t in types.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def backfill_time_columns(df: DataFrame, grain: str) -> DataFrame:
    """Fill only null time columns from the table's key.

    ``raw``: ``hour`` and ``day`` from ``local_time``; ``hourly``:
    ``local_time`` and ``day`` from ``hour``; ``daily``: ``local_time`` and
    ``day`` from ``date``.  Existing values are never changed.
    """
    if grain == "raw":
        df = add_missing_columns(df, {"hour": "timestamp_ntz", "day": "date"})
        fills = {"hour": floor_hour_ntz(F.col("local_time")), "day": F.to_date("local_time")}
    elif grain == "hourly":
        df = add_missing_columns(df, {"local_time": "timestamp_ntz", "day": "date"})
        fills = {"local_time": F.col("hour"), "day": F.to_date("hour")}
    elif grain == "daily":
        df = add_missing_columns(df, {"local_time": "timestamp_ntz", "day": "date"})
        fills = {"local_time": midnight_ntz(F.col("date")), "day": F.col("date")}
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return df.withColumns({c: F.coalesce(F.col(c), e) for c, e in fills.items()})


class RetypeError(ValueError):
    """A value could not be converted, so the column change is refused."""


def retype_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns to timestamp or date; one bad value fails the whole change.

    The check runs before anything is returned, so a caller that stores
    the result only after this returns never leaves a half-converted table.
    """
    converted = {c: F.col(c).try_cast(t) for c, t in types.items()}
    bad = F.lit(False)
    for c, conv in converted.items():
        bad = bad | (F.col(c).isNotNull() & conv.isNull())
    failures = df.filter(bad).limit(1).collect()
    if failures:
        raise RetypeError(f"cannot convert row {failures[0].asDict()}")
    return df.withColumns(converted)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns that are present (idempotent)."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df
