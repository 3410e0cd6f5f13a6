"""Blending live conditions across selected stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.times import floor_hour_ntz, utc_date
from stratus.operators.keyed import first_by_key
from stratus.operators.sequence import fill_forward
from stratus.session import cut_lineage


def latest_order():
    return [F.col("requested_at").desc_nulls_last(), F.col("request_id").desc_nulls_last()]


def latest_live(current: DataFrame) -> DataFrame:
    """Per station (upper-cased id), the newest non-expired response."""
    live = current.filter(~F.col("expired") & F.col("station_id").isNotNull()) \
                  .withColumn("_sid", F.upper("station_id"))
    w = Window.partitionBy("_sid").orderBy(*latest_order())
    return live.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def combined_now(spark: SparkSession, current: DataFrame, selected) -> DataFrame:
    """One blended row for the selected stations; silent stations count as zero.

    Temperature, humidity and wind are summed with missing as 0 and divided by
    the number selected (1 place); precipitation is summed (2 places).  The
    time is that of the responding station with the latest request.  No
    stations selected gives no row.
    """
    if isinstance(selected, DataFrame):
        chosen = selected.select(F.upper("station_id").alias("_sid")).distinct()
    else:
        ids = sorted({s.upper() for s in selected})
        chosen = spark.createDataFrame([(s,) for s in ids], T.StructType([T.StructField("_sid", T.StringType())]))
    rows = chosen.join(latest_live(current), "_sid", "left")
    responded = F.col("request_id").isNotNull()
    zero = F.lit(0.0)
    one = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.col("temp"), zero)).alias("t"),
        F.sum(F.coalesce(F.col("humidity"), zero)).alias("h"),
        F.sum(F.coalesce(F.col("wind_speed"), zero)).alias("w"),
        F.sum(F.coalesce(F.col("precip"), zero)).alias("p"),
        F.coalesce(F.bool_or(F.when(responded, F.col("fallback"))), F.lit(False)).alias("fallback"),
        F.max_by(F.col("timestamp_local"), F.when(responded, F.struct("requested_at", "request_id")))
         .alias("timestamp_local"),
        F.count_if(responded).alias("stations_reporting"),
    )
    return one.filter(F.col("n") > 0).select(
        F.round(F.col("t") / F.col("n"), 1).alias("temp"),
        F.round(F.col("h") / F.col("n"), 1).alias("humidity"),
        F.round(F.col("w") / F.col("n"), 1).alias("wind_speed"),
        F.round(F.col("p"), 2).alias("precip"),
        "fallback", "timestamp_local", F.col("stations_reporting").cast("long"))


def alias_index(registry: DataFrame) -> DataFrame:
    """Provider id (upper-case) of each personal station -> its local alias (smallest key wins)."""
    pws = registry.filter(F.col("kind") == "pws").select(
        "key", F.upper(F.col("ids").getItem("twc")).alias("twc"), F.col("meta").getItem("alias").alias("alias"))
    pws = pws.filter(F.col("twc").isNotNull() & F.col("alias").isNotNull())
    return pws.groupBy("twc").agg(F.min_by("alias", "key").alias("alias"))


def rapid_table_rows(rapid: DataFrame, registry: DataFrame) -> DataFrame:
    """Rapid rows stored under the station's local alias, one per (station_id, local_time).

    The earliest request (then request id) wins.
    """
    idx = alias_index(registry)
    named = (rapid.join(idx, F.upper(rapid["station_id"]) == idx["twc"], "left")
                  .withColumn("station_id", F.coalesce(F.col("alias"), F.col("station_id")))
                  .drop("twc", "alias"))
    w = Window.partitionBy("station_id", "local_time").orderBy(F.col("requested_at").asc_nulls_last(),
                                                              F.col("request_id").asc_nulls_last())
    keyed = named.filter(F.col("station_id").isNotNull() & F.col("local_time").isNotNull())
    return keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# Field of the current conditions -> raw column that stands in for it.
STORED_FIELDS = {
    "station_id": "station_id", "timestamp_local": "local_time", "timestamp_utc": "utc_time", "temp": "avg_temp",
    "humidity": "avg_humidity", "dew_point": "avg_dewpt", "wind_speed": "avg_wnd_spd", "wind_gust": "avg_wnd_gust",
    "wind_chill": "avg_wnd_chill", "heat_index": "avg_heat_indx", "pressure": "pressure_max", "precip": "precip_rate",
    "precip_total": "total_precip", "uv": "uv_max", "solar_radiation": "solar_rad_max", "wind_dir": "avg_wnd_dir",
}


def with_stored_fallback(current: DataFrame, raw: DataFrame) -> DataFrame:
    """Current conditions in which expired rows take the station's latest stored observation, flagged ``fallback``.

    Stations match without regard to case and surrounding white space.  Only
    observations at or before the request count; of several at one instant,
    the latest local time wins, then the smallest station id.  Requests and
    observations are merged in time order, so a request is never joined to a
    station's whole history.
    """
    def code(c):
        return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))

    stored = first_by_key(raw.withColumn("code", code("station_id")), ["code", "utc_time"],
                          [F.col("local_time").desc(), F.col("station_id")])
    stored = stored.select("code", F.col("utc_time").alias("at"), F.lit(None).cast("long").alias("request_id"),
                           F.struct(*[F.col(c).alias(f) for f, c in STORED_FIELDS.items()]).alias("seen"))
    asked = current.filter("expired").select(code("station_id").alias("code"), F.col("requested_at").alias("at"), "request_id")
    stored = stored.join(asked.select("code").distinct(), "code", "left_semi")
    rows = cut_lineage(stored.unionByName(asked, allowMissingColumns=True).withColumn("day", utc_date(F.col("at"))))
    found = (fill_forward(rows, ["code"], "day", ["at", "request_id"], "seen", "latest")
             .filter(F.col("request_id").isNotNull() & F.col("latest").isNotNull()).select("request_id", "latest"))
    use = F.col("latest").isNotNull()
    return (current.join(found, "request_id", "left")
                   .withColumns({f: F.when(use, F.col(f"latest.{f}")).otherwise(F.col(f)) for f in STORED_FIELDS}
                                | {"fallback": use})
                   .drop("latest"))


LIVE_MEASURES = {"temp_avg": (F.avg, "temp"), "temp_min": (F.min, "temp"), "temp_max": (F.max, "temp"), "humidity_avg": (F.avg, "humidity"),
                 "wind_speed_avg": (F.avg, "wind_speed"), "wind_gust_max": (F.max, "wind_gust"), "dew_point_avg": (F.avg, "dew_point")}
LIVE_HOUR_COLUMNS = ["station_id", "hour", *LIVE_MEASURES, "provisional"]


def live_hours(current: DataFrame) -> DataFrame:
    """Hourly rows of live readings, marked provisional.

    A reading that answered several requests counts once, as the latest gave it.
    """
    readings = first_by_key(current.filter(~F.col("expired")), ["station_id", "timestamp_local"], latest_order())
    return readings.groupBy("station_id", floor_hour_ntz(F.col("timestamp_local")).alias("hour")).agg(
        *[f(c).alias(name) for name, (f, c) in LIVE_MEASURES.items()]).withColumn("provisional", F.lit(True))


def prefer_history(stored: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """One row per station and hour: history before provisional rows, then arrived rows before stored ones."""
    rows = arrived.withColumn("_stored", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_stored", F.lit(True)))
    return first_by_key(rows, ["station_id", "hour"], [F.col("provisional"), F.col("_stored")]).drop("_stored")
