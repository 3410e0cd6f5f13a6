"""Already-flat per-station day files: ``<root>/<station>/<yyyyMMdd>.json``.

Each file holds a JSON array of flat records whose keys include the dotted
names ``imperial.temp``, ``imperial.windSpeed`` and ``imperial.precipRate``.
The station comes from the folder name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stratus.functions.units import nan_to_null

FLAT_DAY_SCHEMA = T.StructType([
    T.StructField("obsTimeLocal", T.StringType()), T.StructField("humidity", T.DoubleType()),
    T.StructField("imperial.temp", T.DoubleType()), T.StructField("imperial.windSpeed", T.DoubleType()),
    T.StructField("imperial.precipRate", T.DoubleType()),
])
FLAT_COLUMNS = ["station_id", "local_time", "temp", "humidity", "wind_speed", "precipRate"]
PATH_PATTERN = r"/([^/]+)/(\d{8})\.json$"


def day_file_glob(root: str, stations: list[str], as_of: str, days: int = 3) -> str:
    """One glob naming the last ``days`` dates (``as_of`` included) for every station."""
    end = dt.date.fromisoformat(as_of[:10])
    dates = [(end - dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(days)]
    return f"{root.rstrip('/')}/{{{','.join(stations)}}}/{{{','.join(dates)}}}.json"


def read_station_days(spark: SparkSession, root: str, stations: list[str], as_of: str, days: int = 3) -> DataFrame:
    """Records of the last ``days`` day files of each station; missing or unreadable files are skipped.

    A missing ``root`` is an error, so a wrong path doesn't pass for a quiet day.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileNotFoundError(root)
    empty = spark.createDataFrame([], FLAT_DAY_SCHEMA).withColumn("station_id", F.lit(None).cast("string")) \
        .withColumn("file_date", F.lit(None).cast("date"))
    if not stations:
        return empty
    try:
        df = (spark.read.schema(FLAT_DAY_SCHEMA).option("multiLine", "true").option("mode", "DROPMALFORMED")
                   .option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
                   .json(day_file_glob(root, stations, as_of, days)))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return empty
        raise
    path = F.col("_metadata.file_path")
    df = df.withColumn("station_id", F.regexp_extract(path, PATH_PATTERN, 1)) \
           .withColumn("file_date", F.to_date(F.regexp_extract(path, PATH_PATTERN, 2), "yyyyMMdd"))
    return df


def normalize_flat_obs(df: DataFrame) -> DataFrame:
    """Rename the dotted columns, parse the wall-clock time and keep six columns."""
    return df.select(
        "station_id",
        F.col("obsTimeLocal").try_cast("timestamp_ntz").alias("local_time"),
        nan_to_null(F.col("`imperial.temp`")).alias("temp"),
        nan_to_null(F.col("humidity")).alias("humidity"),
        nan_to_null(F.col("`imperial.windSpeed`")).alias("wind_speed"),
        nan_to_null(F.col("`imperial.precipRate`")).alias("precipRate"),
    )
