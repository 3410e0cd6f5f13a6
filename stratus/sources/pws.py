"""Personal-weather-station history files.

A landed file is one row of the landing log (``file_id``, ``file_path``,
``station_alias``, ``landed_at``, ``body``) whose body is the provider's JSON
document ``{"observations": [...]}``.  Bodies are parsed with an explicit
schema, never inferred; each file gets one of four statuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.units import nan_to_null
from stratus.schemas import (DAY_FILE_FIELDS, HISTORY_PAYLOAD, JSON_OPTIONS, RAW_COLUMNS,
                             RAW_FIELDS, RAW_KEY)
from stratus.session import cut_lineage, executor_count, scratch_location, setting

WITH_OBSERVATIONS, EMPTY, ERROR_BODY, UNPARSEABLE = "with_observations", "empty", "error_body", "unparseable"
FILE_ORDER = ["landed_at", "file_path", "file_id", "pos"]
BODIES_A_FILE, PASSES, FEW_FILES = 32, 2, 256


def with_few_bodies_a_file(files: DataFrame) -> DataFrame:
    """``files``, stored anew in Parquet files of few bodies each if there are many.

    A body can be a megabyte long.  While Spark reads a row group whose values
    are in a dictionary, it holds the whole dictionary and a copy of each value
    read so far, and a large row group can't be shared between tasks.  So each
    pass reads only a part of the bodies, and what parses them reads small files.
    Values outside a dictionary are read in batches, by default of 4,096 rows,
    so batches are made as short as the small files.  A pass has one task for
    each executor, which reads its row groups one after another.
    """
    if files.count() <= FEW_FILES:
        return files
    files = files.coalesce(executor_count(files.sparkSession))
    location = scratch_location(files.sparkSession, "landed")
    with setting(files.sparkSession, "spark.sql.parquet.columnarReaderBatchSize", str(BODIES_A_FILE)):
        for i in range(PASSES):
            (files.filter(F.pmod(F.hash("file_id"), F.lit(PASSES)) == i).write.mode("append")
                  .options(maxRecordsPerFile=BODIES_A_FILE, compression="zstd").parquet(location))
    return files.sparkSession.read.parquet(location)


def with_payload(files: DataFrame, schema: T.StructType) -> DataFrame:
    """``files`` with ``_payload``, the parsed body, and ``status``.

    A body that is empty or not valid JSON is ``unparseable``; valid JSON
    without an observations array is ``error_body``; an empty array is
    ``empty``.  A field of the wrong type inside valid JSON only nulls
    that field.  The parser stops where a document ends, so bodies are read as
    the one element of an array: text after the document then breaks the array
    in the same pass.  Only bodies that aren't one readable element are looked
    at again.
    """
    body = F.col("body")
    wrapped = F.from_json(F.concat(F.lit('{"bodies":['), body, F.lit('],"end":0}')), T.StructType([
        T.StructField("bodies", T.ArrayType(schema)), T.StructField("end", T.IntegerType())]), JSON_OPTIONS)
    bodies = F.when(F.col("_wrapped.end") == 0, F.col("_wrapped.bodies"))  # an unclosed body hides the end
    observations = bodies[0].getField("observations")
    alone = F.get_json_object(F.concat(F.lit("["), body, F.lit(",0]")), "$[1]").eqNullSafe("0")
    one = F.coalesce(F.size(bodies) == 1, F.lit(False))
    status = (F.when(~one, F.when(alone & F.get_json_object(body, "$").isNotNull(), F.lit(ERROR_BODY))
                            .otherwise(F.lit(UNPARSEABLE)))
               .when(observations.isNull(), F.lit(ERROR_BODY))
               .when(F.size(observations) == 0, F.lit(EMPTY))
               .otherwise(F.lit(WITH_OBSERVATIONS)))
    return files.withColumn("_wrapped", wrapped).withColumns({"_payload": F.when(one, bodies[0]), "status": status}).drop("_wrapped")


def parse_landed_files(files: DataFrame, payload_schema: T.StructType = HISTORY_PAYLOAD) -> DataFrame:
    """Landed files with ``_payload`` (parsed body) and ``status`` columns; drops ``body``."""
    return with_payload(files, payload_schema).drop("body")


def project_mapping(element: str, mapping: list[tuple[str, str, T.DataType]]) -> list[Column]:
    """One column per mapped JSON path below struct column ``element``."""
    cols = []
    for path, name, dtype in mapping:
        c = F.col(f"{element}.{path}")
        if isinstance(dtype, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.cast(dtype).alias(name))
    return cols


def explode_observations(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per observation element of files that carry any, with ``pos``.

    Only such files have elements.  A filter on ``status`` would make Spark
    parse each body again, several times, to evaluate it.
    """
    return (parsed.select(*keep, F.posexplode_outer(F.col("_payload.observations")).alias("pos", "obs"))
                  .filter(F.col("pos").isNotNull()))


def flatten_observations(files: DataFrame, mapping=RAW_FIELDS, with_order: bool = False) -> DataFrame:
    """Every observation of every landed file as a mapped row.

    Columns: ``file_id``, ``file_path``, ``pos`` and the mapped columns (with
    ``landed_at`` too when ``with_order``).  No deduplication.
    """
    parsed = parse_landed_files(files.select("file_id", "file_path", "landed_at", "body"))
    exploded = explode_observations(parsed, ["file_id", "file_path", "landed_at"])
    extra = [F.col("landed_at")] if with_order else []
    return exploded.select("file_id", "file_path", F.col("pos").cast("int").alias("pos"), *extra,
                           *project_mapping("obs", mapping))


def first_landed(rows: DataFrame, key: list[str], order: list[str] = FILE_ORDER) -> DataFrame:
    """Keep one row per key: the first by landing order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so duplicates are dropped map-side.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])
    not_null = None
    for k in key:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (rows.filter(not_null).withColumn("_rank", F.row_number().over(w))
                .filter(F.col("_rank") == 1).drop("_rank"))


def raw_observations(files: DataFrame) -> DataFrame:
    """The raw observation table: one row per (station_id, local_time).

    The copy from the earliest-landed file wins (then file path, file id and
    array position), so revised copies in later files never replace it.
    Rows without a station or local time are dropped.
    """
    flat = flatten_observations(files, with_order=True)
    return first_landed(flat, RAW_KEY).select(*RAW_COLUMNS)


def files_and_observations(files: DataFrame) -> DataFrame:
    """file order, status and raw columns of every observation; a file without any has one row, whose pos is null.

    :func:`count_statuses` and :func:`observations_of` read it, so that files
    are parsed once for both.
    """
    parsed = parse_landed_files(files.select("file_id", "file_path", "landed_at", "body"))
    found = F.when(F.col("status") == WITH_OBSERVATIONS, F.col("_payload.observations"))
    return parsed.select("file_id", "file_path", "landed_at", "status", F.posexplode_outer(found).alias("pos", "obs")) \
        .select("file_id", "file_path", "landed_at", "status", "pos", *project_mapping("obs", RAW_FIELDS))


def count_statuses(rows: DataFrame) -> dict[str, int]:
    """How many files had each status, from :func:`files_and_observations`."""
    first = rows.filter(F.coalesce(F.col("pos"), F.lit(0)) == 0)
    return first.agg(*[F.count_if(F.col("status") == s).alias(s)
                       for s in (WITH_OBSERVATIONS, EMPTY, ERROR_BODY, UNPARSEABLE)]).first().asDict()


def observations_of(rows: DataFrame) -> DataFrame:
    """The raw observation table, from :func:`files_and_observations`."""
    return first_landed(rows.filter(F.col("pos").isNotNull()), RAW_KEY).select(*RAW_COLUMNS)


def landed_file_health(files: DataFrame) -> DataFrame:
    """Per station alias: file counts by status, observations and landing span."""
    parsed = parse_landed_files(files.select("station_alias", "landed_at", "body"))
    n_obs = F.when(F.col("_payload.observations").isNotNull() & (F.col("status") != UNPARSEABLE),
                   F.size("_payload.observations"))
    return (parsed.groupBy("station_alias").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == WITH_OBSERVATIONS).alias("with_observations"),
        F.count_if(F.col("status") == EMPTY).alias("empty"),
        F.count_if(F.col("status") == ERROR_BODY).alias("error_body"),
        F.count_if(F.col("status") == UNPARSEABLE).alias("unparseable"),
        F.coalesce(F.sum(n_obs), F.lit(0)).cast("long").alias("observations"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ))


def day_file_rows(files: DataFrame) -> DataFrame:
    """History elements in the 14-column one-day layout, one row per (station_id, local_time).

    Elements without a station, a local time or an ``imperial`` object are
    skipped; the earliest-landed copy of a key wins.
    """
    parsed = parse_landed_files(files.select("file_id", "file_path", "landed_at", "body"))
    exploded = explode_observations(parsed, ["file_id", "file_path", "landed_at"])
    exploded = exploded.filter(F.col("obs.imperial").isNotNull())
    rows = exploded.select("file_id", "file_path", "landed_at", F.col("pos").cast("int").alias("pos"),
                           *project_mapping("obs", DAY_FILE_FIELDS))
    return first_landed(rows, ["station_id", "local_time"]).select(*[n for _, n, _ in DAY_FILE_FIELDS])


def run_audit(files: DataFrame) -> DataFrame:
    """Per landing run: files, failed files, and how many observations were new, repeated or without a key.

    The run is the second part of a file's path, null for paths without one.
    An observation is new if it is the copy that the raw table keeps.
    """
    parsed = parse_landed_files(files.select("file_id", "file_path", "landed_at", "body"))
    key = [(path, name, dtype) for path, name, dtype in RAW_FIELDS if name in RAW_KEY]
    observations = F.when(F.col("status") == WITH_OBSERVATIONS, F.col("_payload.observations"))
    # A file without observations keeps one row, whose position is null.
    rows = cut_lineage(
        parsed.select("file_id", "file_path", "landed_at", "status", F.posexplode_outer(observations).alias("pos", "obs"))
              .select("file_id", "file_path", "landed_at", "status", "pos", *project_mapping("obs", key),
                      F.when(F.col("file_path").rlike("^[^/]*/[^/]*/"), F.split("file_path", "/")[1]).alias("run")))
    has_key = F.col("station_id").isNotNull() & F.col("local_time").isNotNull()
    first_row = F.coalesce(F.col("pos"), F.lit(0)) == 0
    runs = rows.groupBy("run").agg(
        F.count_if(first_row).alias("files"),
        F.count_if(first_row & F.col("status").isin(UNPARSEABLE, ERROR_BODY)).alias("failed_files"),
        F.count("pos").alias("observations"), F.count_if(F.col("pos").isNotNull() & ~has_key).alias("without_key"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    kept = first_landed(rows, RAW_KEY).groupBy(F.col("run").alias("kept_run")).agg(F.count(F.lit(1)).alias("kept"))
    inserted = F.coalesce(F.col("kept"), F.lit(0))
    return runs.join(kept, F.col("run").eqNullSafe(F.col("kept_run")), "left").select(
        "run", "files", "failed_files", "observations", inserted.alias("inserted"),
        (F.col("observations") - F.col("without_key") - inserted).alias("repeated"), "without_key",
        "first_landed_at", "last_landed_at")
