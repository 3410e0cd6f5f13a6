"""Quantiles of any period from one small summary per station and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 400  # of a summary; its rank error stays below one in a hundred
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_summaries(raw: DataFrame, column: str = "avg_temp") -> DataFrame:
    """station_id, date, readings and summary: a quantile sketch of the day's values, whose size is bounded."""
    rows = raw.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull() & F.col(column).isNotNull())
    return rows.groupBy("station_id", F.to_date("local_time").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double(F.col(column).cast("double"), F.lit(SIZE)).alias("summary"))


def combined_quantiles(summaries: DataFrame, *period: str | Column) -> DataFrame:
    """Readings and quantiles of each station and period, from the summaries of its days alone."""
    merged = summaries.groupBy("station_id", *period).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", F.lit(SIZE)).alias("summary"))
    return merged.select(*[c for c in merged.columns if c != "summary"], *[
        F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def calendar_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles per station for calendar months, quarters and years."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("month", "quarter", "year")]))
    each = summaries.withColumn("_period", periods).select("station_id", "_period.*", "readings", "summary")
    return combined_quantiles(each, "period", "period_start")
