"""Sets of tables that readers see change together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAST = "_complete"


def _complete(spark: SparkSession, location: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/version_*/{LAST}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath().getParent().getParent()) for f in found or [])


def write_set(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> None:
    """Write ``tables`` as the newest version of the set at ``location``.

    A version counts once its last part, a list of its tables, is written.
    Until then, and after a failure, readers see the version before.
    """
    done = _complete(spark, location)
    number = int(done[-1].rsplit("_", 1)[1]) + 1 if done else 0
    folder = f"{location.rstrip('/')}/version_{number:012d}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    spark.createDataFrame([(n,) for n in tables], "name string").write.mode("overwrite").parquet(f"{folder}/{LAST}")


def read_set(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The tables of the newest complete version by name, or none before the first."""
    done = _complete(spark, location)
    if not done:
        return {}
    return {r.name: spark.read.parquet(f"{done[-1]}/{r.name}") for r in spark.read.parquet(f"{done[-1]}/{LAST}").collect()}
