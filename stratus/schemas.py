"""Explicit schemas and field mappings.

Every source is read with an explicit schema.  Field mappings are data
(JSON path -> output column -> type) so that one projection builder serves
the history, day-file, rapid and current-condition layouts.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, NTZ, TS = (T.StringType(), T.DoubleType(), T.LongType(),
                    T.TimestampNTZType(), T.TimestampType())

# Format of station wall-clock times in the payloads.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# History observation: JSON path -> raw column, in the raw table's column order.
RAW_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("stationID", "station_id", S),
    ("obsTimeLocal", "local_time", NTZ),
    ("obsTimeUtc", "utc_time", TS),
    ("epoch", "epoch", L),
    ("tz", "tz", S),
    ("qcStatus", "qcStatus", S),
    ("lat", "lat", D),
    ("lon", "lon", D),
    ("humidityAvg", "avg_humidity", D),
    ("humidityHigh", "humidity_max", D),
    ("humidityLow", "humidity_min", D),
    ("solarRadiationHigh", "solar_rad_max", D),
    ("uvHigh", "uv_max", D),
    ("winddirAvg", "avg_wnd_dir", D),
    ("imperial.tempAvg", "avg_temp", D),
    ("imperial.tempHigh", "temp_max", D),
    ("imperial.tempLow", "temp_min", D),
    ("imperial.dewptAvg", "avg_dewpt", D),
    ("imperial.dewptHigh", "dewpt_max", D),
    ("imperial.dewptLow", "dewpt_min", D),
    ("imperial.heatindexAvg", "avg_heat_indx", D),
    ("imperial.heatindexHigh", "heat_index_max", D),
    ("imperial.heatindexLow", "heat_index_min", D),
    ("imperial.windchillAvg", "avg_wnd_chill", D),
    ("imperial.windchillHigh", "wnd_chill_max", D),
    ("imperial.windchillLow", "wnd_chill_min", D),
    ("imperial.windgustAvg", "avg_wnd_gust", D),
    ("imperial.windgustHigh", "wnd_gust_max", D),
    ("imperial.windgustLow", "wnd_gust_min", D),
    ("imperial.windspeedAvg", "avg_wnd_spd", D),
    ("imperial.windspeedHigh", "wnd_spd_max", D),
    ("imperial.windspeedLow", "wnd_spd_min", D),
    ("imperial.pressureMax", "pressure_max", D),
    ("imperial.pressureMin", "pressure_min", D),
    ("imperial.pressureTrend", "pressure_trend", D),
    ("imperial.precipRate", "precip_rate", D),
    ("imperial.precipTotal", "total_precip", D),
]
RAW_COLUMNS = [name for _, name, _ in RAW_FIELDS]
RAW_TYPES = {name: dtype for _, name, dtype in RAW_FIELDS}
RAW_KEY = ["station_id", "local_time"]

# Older one-day file layout (14 columns) read from the same history elements.
DAY_FILE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("stationID", "station_id", S),
    ("obsTimeLocal", "local_time", NTZ),
    ("imperial.temp", "temp", D),
    ("humidity", "humidity", D),
    ("imperial.windspeedAvg", "wind_speed", D),
    ("imperial.windgustHigh", "wind_gust", D),
    ("imperial.dewptAvg", "dew_point", D),
    ("imperial.windchillAvg", "windchill", D),
    ("imperial.heatindexAvg", "heatindex", D),
    ("imperial.pressureMax", "pressure", D),
    ("imperial.precipRate", "precip_rate", D),
    ("imperial.precipTotal", "precip_total", D),
    ("solarRadiationHigh", "solar_radiation", D),
    ("uvHigh", "uv", D),
]

# Live-conditions response: first observation -> 17 fields.
CURRENT_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("stationID", "station_id", S),
    ("obsTimeLocal", "timestamp_local", NTZ),
    ("obsTimeUtc", "timestamp_utc", TS),
    ("imperial.temp", "temp", D),
    ("humidity", "humidity", D),
    ("imperial.dewpt", "dew_point", D),
    ("imperial.windSpeed", "wind_speed", D),
    ("imperial.windGust", "wind_gust", D),
    ("imperial.windChill", "wind_chill", D),
    ("imperial.heatIndex", "heat_index", D),
    ("imperial.pressure", "pressure", D),
    ("imperial.precipRate", "precip", D),
    ("imperial.precipTotal", "precip_total", D),
    ("uv", "uv", D),
    ("solarRadiation", "solar_radiation", D),
    ("winddir", "wind_dir", D),
    ("imperial.elev", "elev", D),
]

# Five-minute feed: current-condition payload -> 18-column rapid raw row.
# ``windSpeed`` fills the low, high and average wind columns.
RAPID_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("stationID", "station_id", S),
    ("obsTimeLocal", "local_time", NTZ),
    ("imperial.temp", "temp_avg", D),
    ("imperial.tempLow", "temp_low", D),
    ("imperial.tempHigh", "temp_high", D),
    ("imperial.humidity", "humidity_avg", D),
    ("imperial.windSpeed", "wind_speed_high", D),
    ("imperial.windSpeed", "wind_speed_low", D),
    ("imperial.windSpeed", "wind_speed_avg", D),
    ("imperial.windGust", "wind_gust_max", D),
    ("imperial.dewpt", "dew_point_avg", D),
    ("imperial.windChill", "windchillAvg", D),
    ("imperial.heatIndex", "heatindexAvg", D),
    ("imperial.precipRate", "precipRate", D),
    ("imperial.precipTotal", "precip_total", D),
    ("pressureTrend", "pressureTrend", D),
    ("solarRadiationHigh", "solar_rad_max", D),
    ("uvHigh", "uv_max", D),
]

CORRUPT_COLUMN = "_corrupt_record"


def payload_schema(*mappings: list[tuple[str, str, T.DataType]]) -> T.StructType:
    """``{"observations": [element]}`` where element holds every mapped path."""
    top: dict[str, T.DataType] = {}
    nested: dict[str, T.DataType] = {}
    for mapping in mappings:
        for path, _, dtype in mapping:
            if path.startswith("imperial."):
                nested.setdefault(path.split(".", 1)[1], dtype)
            else:
                top.setdefault(path, dtype)
    element = T.StructType(
        [T.StructField(k, v) for k, v in top.items()]
        + [T.StructField("imperial", T.StructType([T.StructField(k, v) for k, v in nested.items()]))]
    )
    return T.StructType([
        T.StructField("observations", T.ArrayType(element)),
        T.StructField(CORRUPT_COLUMN, S),
    ])


HISTORY_PAYLOAD = payload_schema(RAW_FIELDS, DAY_FILE_FIELDS)
CURRENT_PAYLOAD = payload_schema(
    CURRENT_FIELDS, RAPID_FIELDS,
    [("neighborhood", "neighborhood", S), ("country", "country", S), ("lat", "lat", D),
     ("lon", "lon", D), ("epoch", "epoch", L), ("qcStatus", "qcStatus", S)],
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timestampNTZFormat": LOCAL_TIME_FORMAT,
}

# Landed-file table (one row per landed history file).
PWS_FILES = T.StructType([
    T.StructField("file_id", L), T.StructField("file_path", S), T.StructField("station_alias", S),
    T.StructField("chunk_start", T.DateType()), T.StructField("chunk_end", T.DateType()),
    T.StructField("landed_at", TS), T.StructField("body", S),
])

PWS_CURRENT = T.StructType([
    T.StructField("request_id", L), T.StructField("station_id", S), T.StructField("requested_at", TS),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", S),
])

METAR_REPORTS = T.StructType(
    [T.StructField("report_id", L), T.StructField("fetched_at", TS)]
    + [T.StructField(n, S) for n in ("icaoId", "station", "siteId", "obsTime", "dateTime", "valid")]
    + [T.StructField(n, D) for n in ("tempC", "dewpointC", "windSpeedKt", "windSpeed", "windGustKt",
                                     "windGust", "altimInHg", "altimeter")]
    + [T.StructField("wdir", S), T.StructField("rawOb", S)]
)

BUOY_LINES = T.StructType([
    T.StructField("line_id", L), T.StructField("file_path", S), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", S), T.StructField("landed_at", TS),
])

TRANSFORMER_SALES = T.StructType([
    T.StructField("order_id", L), T.StructField("sale_timestamp", TS), T.StructField("sale_date", T.DateType()),
    T.StructField("sales_rep", S), T.StructField("region", S), T.StructField("product_type", S),
    T.StructField("units_sold", L), T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("total_sale", T.DecimalType(18, 2)),
])

STRING_MAP = T.MapType(S, S)
LOCATION = T.StructType([T.StructField("lat", D), T.StructField("lon", D)])
STATION_REGISTRY = T.StructType([
    T.StructField("key", S), T.StructField("kind", S), T.StructField("ids", STRING_MAP),
    T.StructField("names", STRING_MAP), T.StructField("location", LOCATION),
    T.StructField("meta", STRING_MAP), T.StructField("preferred_name_order", T.ArrayType(S)),
])

# Buoy record columns after parsing, in output order.
BUOY_MEASURES = ["WDIR", "WSPD", "GST", "WVHT", "DPD", "APD", "MWD", "PRES", "ATMP", "WTMP",
                 "DEWP", "VIS", "PTDY", "TIDE", "GDR"]
BUOY_AIR = ["WDIR", "WSPD", "GST", "PRES", "ATMP", "DEWP"]
BUOY_WATER = ["WVHT", "DPD", "APD", "MWD", "WTMP", "VIS", "PTDY", "TIDE"]

# Hourly and daily rollup column order.
HOURLY_COLUMNS = [
    "station_id", "hour", "local_time", "day", "temp_avg", "temp_min", "temp_max",
    "humidity_avg", "humidity_min", "humidity_max", "wind_speed_avg", "wind_speed_min",
    "wind_speed_max", "wind_gust_max", "dew_point_avg", "windchill_avg", "heatindex_avg",
    "pressure_max", "pressure_min", "pressure_avg", "pressure_trend", "precip_total",
    "solar_rad_max", "uv_max",
]
DAILY_COLUMNS = [
    "station_id", "date", "local_time", "day", "temp_avg", "temp_low", "temp_high",
    "humidity_avg", "humidity_min", "humidity_max", "wind_speed_avg", "wind_speed_low",
    "wind_speed_high", "wind_gust_max", "dew_point_avg", "windchill_avg", "heatindex_avg",
    "pressure_max", "pressure_min", "pressure_trend", "precip_total", "solar_rad_max", "uv_max",
]
