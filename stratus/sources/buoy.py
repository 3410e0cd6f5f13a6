"""Landed buoy text (standard meteorological and continuous-wind files).

Lines arrive as rows ``(line_id, file_path, line_no, line, landed_at)`` with
paths ``ndbc/<mode>/<station>/...``.  A file's first line is its header;
other ``#`` lines are comments.  Values are matched to header names by
position, so the same code reads realtime, archive and old-archive layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import full_year, utc_timestamp_from_parts
from stratus.schemas import BUOY_MEASURES

PATH_PATTERN = r"^ndbc/([^/]+)/([^/]+)/"

# Header names that older layouts spell differently, and the time parts.
HEADER_RENAMES = {"YYYY": "year", "YY": "year", "MM": "month", "DD": "day", "hh": "hour", "mm": "minute",
                  "WD": "WDIR", "BAR": "PRES"}
TIME_PARTS = ["year", "month", "day", "hour", "minute"]

# Missing-value markers per column (compared numerically, so 99 matches 99.0 and 99.00).
MISSING_MARKERS = {
    "WDIR": 999, "MWD": 999, "GDR": 999,
    "WSPD": 99, "GST": 99, "WVHT": 99, "DPD": 99, "APD": 99, "VIS": 99, "PTDY": 99, "TIDE": 99,
    "PRES": 9999, "GTIME": 9999,
    "ATMP": 999, "WTMP": 999, "DEWP": 999,
}
# Wind columns reported by both modes; the standard file's value wins.
SHARED_WIND = ["WDIR", "WSPD", "GST"]
RECORD_COLUMNS = ["station_id", "time_utc"] + BUOY_MEASURES + ["GTIME"]


def line_order() -> list[Column]:
    """Latest landing first, then the greatest path and line number."""
    return [F.col("landed_at").desc_nulls_last(), F.col("file_path").desc_nulls_last(),
            F.col("line_no").desc_nulls_last()]


def _split(line: Column) -> Column:
    return F.split(F.trim(line), r"\s+")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the column position (1-based, 0 if absent) of every known name."""
    heads = (lines.filter(F.col("line_no") == 1)
                  .groupBy("file_path")
                  .agg(F.max_by("line", F.struct("landed_at", "line_id")).alias("header")))
    raw_names = _split(F.regexp_replace(F.col("header"), r"^\s*#", ""))
    renamed = F.transform(raw_names, lambda n: _rename(n))
    wanted = TIME_PARTS + BUOY_MEASURES + ["GTIME"]
    return heads.select("file_path", *[F.array_position(renamed, name).cast("int").alias(f"_p_{name}")
                                       for name in wanted])


def _rename(n: Column) -> Column:
    expr = None
    for old, new in HEADER_RENAMES.items():
        expr = F.when(n == old, F.lit(new)) if expr is None else expr.when(n == old, F.lit(new))
    return expr.otherwise(n)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry values: not the header, not a comment, not blank."""
    return lines.filter((F.col("line_no") != 1) & ~F.col("line").startswith("#")
                        & (F.trim(F.col("line")) != ""))


def _value(values: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(values, pos))


def _measure(text: Column, name: str) -> Column:
    num = text.try_cast("double")
    marker = MISSING_MARKERS.get(name)
    return F.when(num != marker, num) if marker is not None else num


def typed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines joined to their file's header and typed.

    Adds mode, station_id, time_utc (null for impossible dates) and every
    measure; missing markers and ``MM`` become null.
    """
    # Split each line once: the positional lookups sit inside conditional
    # branches, where Spark would not share a repeated split between columns.
    rows = data_lines(lines).join(headers, "file_path").withColumn("_values", _split(F.col("line")))
    values = F.col("_values")
    parts = {p: _value(values, F.col(f"_p_{p}")).try_cast("int") for p in TIME_PARTS}
    year = full_year(parts["year"])
    t = utc_timestamp_from_parts(year, parts["month"], parts["day"], F.coalesce(parts["hour"], F.lit(0)),
                                 F.coalesce(parts["minute"], F.lit(0)))
    gtime_text = _value(values, F.col("_p_GTIME"))
    gtime = F.when(gtime_text.try_cast("double") != MISSING_MARKERS["GTIME"], gtime_text)
    return rows.select(
        F.regexp_extract("file_path", PATH_PATTERN, 1).alias("mode"),
        F.regexp_extract("file_path", PATH_PATTERN, 2).alias("station_id"),
        t.alias("time_utc"),
        *[_measure(_value(values, F.col(f"_p_{m}")), m).alias(m) for m in BUOY_MEASURES],
        gtime.alias("GTIME"),
        "landed_at", "file_path", "line_no", "line_id",
    )


def best_mode_rows(typed: DataFrame) -> DataFrame:
    """Per (station_id, mode, time_utc) the winning line: latest landed, then greatest path and line."""
    typed = typed.filter(F.col("time_utc").isNotNull() & (F.col("station_id") != "")
                         & F.col("mode").isin("stdmet", "cwind"))
    clustered = typed.repartition("station_id", "time_utc")
    w = Window.partitionBy("station_id", "time_utc", "mode").orderBy(*line_order())
    return clustered.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def combine_modes(best: DataFrame) -> DataFrame:
    """One record per (station_id, time_utc): standard-file values, continuous-wind fallback for wind."""
    std, cw = F.col("mode") == "stdmet", F.col("mode") == "cwind"
    aggs = []
    for m in BUOY_MEASURES:
        if m in SHARED_WIND:
            aggs.append(F.coalesce(F.max(F.when(std, F.col(m))), F.max(F.when(cw, F.col(m)))).alias(m))
        elif m == "GDR":
            aggs.append(F.max(F.when(cw, F.col(m))).alias(m))
        else:
            aggs.append(F.max(F.when(std, F.col(m))).alias(m))
    aggs.append(F.max(F.when(cw, F.col("GTIME"))).alias("GTIME"))
    return best.groupBy("station_id", "time_utc").agg(*aggs).select(*RECORD_COLUMNS)


def parse_buoy_lines(lines: DataFrame) -> DataFrame:
    """Typed buoy records: one row per (station_id, time_utc), both modes combined.

    Per station, mode and time the latest-landed line wins (then the
    greatest path and line number).  The rows are shuffled once by
    (station_id, time_utc); the per-mode choice and the combination of
    modes both run inside that partitioning.
    """
    return combine_modes(best_mode_rows(typed_lines(lines, file_headers(lines))))
