"""Status, profiling and validation of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.times import midnight_ntz


def table_freshness(raw: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Latest time and row count per station in each of the three tables."""
    parts = [
        raw.groupBy("station_id").agg(F.max("local_time").alias("latest"), F.count(F.lit(1)).alias("row_count"))
           .select(F.lit("weather_raw").alias("table_name"), "*"),
        hourly.groupBy("station_id").agg(F.max("hour").alias("latest"), F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("weather_hourly").alias("table_name"), "*"),
        daily.groupBy("station_id").agg(midnight_ntz(F.max("date")).alias("latest"),
                                        F.count(F.lit(1)).alias("row_count"))
             .select(F.lit("weather_daily").alias("table_name"), "*"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "station_id", "latest", "row_count")


def distinct_stations(raw: DataFrame) -> DataFrame:
    """Distinct non-null station ids, compared exactly."""
    return raw.select("station_id").filter(F.col("station_id").isNotNull()).distinct()


def profile_columns(df: DataFrame, order_by: list[str]) -> DataFrame:
    """One row per column: name, type, non-null count and the first non-null example.

    "First" is by ``order_by`` over the whole table.  Everything is computed
    in one global aggregate (partial per task), then unpivoted.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n__{f.name}"))
        aggs.append(F.min_by(c.cast("string"), F.when(c.isNotNull(), order)).alias(f"x__{f.name}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"`n__{f.name}`").cast("long").alias("non_null"),
                 F.col(f"`x__{f.name}`").alias("example"))
        for f in df.schema.fields
    ])
    return one.select(F.inline(rows))


# Named sensor checks; a null value never fails a rule.
VALIDATION_RULES = {
    "qc_failed": lambda: F.col("qcStatus") == "-1",
    "temp_range": lambda: (F.col("avg_temp") < -60) | (F.col("avg_temp") > 135),
    "humidity_range": lambda: (F.col("avg_humidity") < 0) | (F.col("avg_humidity") > 100),
    "wind_negative": lambda: (F.col("avg_wnd_spd") < 0) | (F.col("avg_wnd_gust") < 0) | (F.col("wnd_spd_max") < 0),
    "precip_negative": lambda: (F.col("total_precip") < 0) | (F.col("precip_rate") < 0),
}


def with_failed_rules(raw: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the failed rules, sorted (empty when clean)."""
    names = sorted(VALIDATION_RULES)
    flagged = F.array(*[F.when(F.coalesce(VALIDATION_RULES[n](), F.lit(False)), F.lit(n)) for n in names])
    return raw.withColumn("reasons", F.filter(flagged, lambda x: x.isNotNull()))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons); together they are all rows, disjoint."""
    flagged = with_failed_rules(raw)
    clean = flagged.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = flagged.filter(F.size("reasons") > 0)
    return clean, quarantined


# Physical bounds of raw measures: Fahrenheit, percent, inches of mercury, mph.  None: no bound.
RANGES = {
    "avg_temp": (-60, 135), "temp_max": (-60, 135), "temp_min": (-60, 135),
    "avg_humidity": (0, 100), "humidity_max": (0, 100), "humidity_min": (0, 100),
    "pressure_max": (25, 32.5), "pressure_min": (25, 32.5),
    "avg_wnd_spd": (0, None), "wnd_spd_max": (0, None), "wnd_spd_min": (0, None),
    "avg_wnd_gust": (0, None), "wnd_gust_max": (0, None), "wnd_gust_min": (0, None),
}


def range_checks(raw: DataFrame) -> DataFrame:
    """Per station, local day and measure: its readings and how many lie outside its bounds.

    A value on a bound is inside and null is no reading.  Measures without a
    reading outside have no row.
    """
    counts = [F.struct(F.lit(name).alias("measure"), F.count(name).alias("readings"),
                       F.count_if(F.col(name) < low).alias("below"),
                       (F.lit(0).cast("long") if high is None else F.count_if(F.col(name) > high)).alias("above"))
              for name, (low, high) in RANGES.items()]
    return (raw.groupBy("station_id", F.to_date("local_time").alias("day")).agg(F.array(*counts).alias("counts"))
               .select("station_id", "day", F.inline("counts")).filter("below + above > 0"))


def stale_stations(raw: DataFrame, as_of: str, threshold_minutes: float) -> DataFrame:
    """Stations last seen more than the threshold before the instant ``as_of`` (UTC), with the age in whole minutes.

    Observations without a time, or after ``as_of``, don't count.
    """
    now = F.lit(as_of).cast("timestamp")
    age = F.unix_micros(now) - F.unix_micros("last_seen")
    return (raw.filter(F.col("utc_time") <= now).groupBy("station_id").agg(F.max("utc_time").alias("last_seen"))
               .filter(age > threshold_minutes * 60_000_000)
               .select("station_id", "last_seen", F.floor(age / 60_000_000).cast("long").alias("age_minutes")))
