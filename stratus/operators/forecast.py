"""One-hour-ahead air-temperature forecast for buoys.

For a target reading at time t the model may only use readings at or
before ``t - lead``.  Features are found with bucketed as-of lookups (see
:mod:`stratus.operators.sequence`):

* ``p0``: the latest reading at or before ``t - lead`` (the persistence forecast),
* ``trend``: ``p0`` minus the latest reading at or before ``t - 2 * lead``.

The correction ``y - p0 = b * trend`` is fitted by ridge regression on
training rows, from sums that one distributed aggregate returns.  The penalty
weighs as much as ``PRIOR_ROWS`` rows that say "no correction", so a short
history stays close to persistence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.times import utc_date
from stratus.operators.sequence import fill_forward
from stratus.session import cut_lineage

PRIOR_ROWS = 100


def _shift(ts, minutes: int):
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def asof_features(records: DataFrame, lead_minutes: int = 60) -> DataFrame:
    """Per reading with non-null ATMP: y, p0 and trend from readings at or before t - lead."""
    obs = records.filter(F.col("ATMP").isNotNull() & F.col("time_utc").isNotNull()) \
                 .select("station_id", "time_utc", F.col("ATMP").alias("y"))
    events = obs.select("station_id", F.col("time_utc").alias("t"), F.lit(0).alias("kind"),
                        F.col("time_utc").alias("target"), F.col("y").alias("val"))
    probes = [obs.select("station_id", _shift(F.col("time_utc"), lead_minutes * k).alias("t"), F.lit(k).alias("kind"),
                         F.col("time_utc").alias("target"), F.lit(None).cast("double").alias("val"))
              for k in (1, 2)]
    rows = events.unionByName(probes[0]).unionByName(probes[1]).withColumn("_b", utc_date(F.col("t")))
    filled = fill_forward(rows, ["station_id"], "_b", ["t", "kind"], "val", "asof")
    probe_vals = (filled.filter(F.col("kind") > 0)
                        .groupBy("station_id", "target")
                        .agg(F.max(F.when(F.col("kind") == 1, F.col("asof"))).alias("p0"),
                             F.max(F.when(F.col("kind") == 2, F.col("asof"))).alias("p1")))
    probe_vals = probe_vals.withColumnRenamed("target", "time_utc")
    return (obs.join(probe_vals, ["station_id", "time_utc"])
               .select("station_id", "time_utc", "y", "p0",
                       F.coalesce(F.col("p0") - F.col("p1"), F.lit(0.0)).alias("trend")))


def forecast_air_temp(records: DataFrame, cutoff: str, lead_minutes: int = 60) -> DataFrame:
    """Predictions for readings at or after ``cutoff`` that have history a lead earlier."""
    c = F.lit(cutoff).cast("timestamp")
    # The features feed both the fit and the predictions; materialise them once.
    feats = cut_lineage(asof_features(records, lead_minutes).filter(F.col("p0").isNotNull()))
    sums = feats.filter(F.col("time_utc") < c).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("trend") * F.col("trend")).alias("xx"),
        F.sum(F.col("trend") * (F.col("y") - F.col("p0"))).alias("xy")).first()
    slope = sums["xy"] / (sums["xx"] * (1 + PRIOR_ROWS / sums["n"])) if sums["xx"] else 0.0
    return feats.filter(F.col("time_utc") >= c).select(
        "station_id", "time_utc", (F.col("p0") + F.lit(float(slope)) * F.col("trend")).alias("predicted_atmp"))
