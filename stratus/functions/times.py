"""Time helpers that do not depend on the session time zone.

Wall-clock station times are ``timestamp_ntz``; instants are ``timestamp``.
``date_trunc`` would turn a zone-free value into a session-zone instant, so
buckets are rebuilt from their parts instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def floor_hour_ntz(c: Column) -> Column:
    """Wall-clock hour of a ``timestamp_ntz`` value, still zone-free."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def midnight_ntz(d: Column) -> Column:
    """A date as a zone-free timestamp at 00:00."""
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def seconds_past_hour(ts: Column) -> Column:
    """Seconds since the start of the instant's UTC hour, with fractions."""
    return F.pmod(F.unix_micros(ts), F.lit(3600 * MICROS_PER_SECOND)) / F.lit(float(MICROS_PER_SECOND))


def instant_literal(value: str) -> Column:
    """An instant written as ISO text; text without a zone is read as UTC."""
    text = value if _has_zone(value) else value + "Z"
    return F.lit(text).cast("timestamp")


def _has_zone(text: str) -> bool:
    t = text.strip()
    return t.endswith("Z") or (len(t) > 6 and t[-6] in "+-" and t[-3] == ":")


LAST_SECOND = (2**63 - 1) // 10**6  # of the instants a timestamp can hold
ZONE_SUFFIX = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def parse_instant_text(text: Column) -> Column:
    """Epoch seconds if the text is all digits, else ISO-8601 date-time.

    ``T`` or a space may separate date and time, seconds are optional, a
    missing zone means UTC and offsets (``Z``, ``+hh``, ``+hhmm``,
    ``+hh:mm``) are converted.  Anything else is null.
    """
    t = F.trim(text)
    seconds = F.when(t.rlike(r"^\d+$"), t.try_cast("long"))
    epoch = F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds))
    with_seconds = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}[T ]\d{1,2}:\d{2})(?!:\d)", "$1:00")
    offset = F.regexp_replace(F.regexp_replace(with_seconds, r"([+-]\d{2})(\d{2})$", "$1:$2"),
                              r"([+-]\d{2})$", "$1:00")
    with_zone = F.when(offset.rlike(ZONE_SUFFIX), offset).otherwise(F.concat(offset, F.lit("Z")))
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{1,2}:\d{2}"), with_zone.try_cast("timestamp"))
    return F.coalesce(epoch, iso)


def full_year(y: Column) -> Column:
    """Two-digit years: 0-69 are 20xx, 70-99 are 19xx; others unchanged."""
    return (F.when(y < 70, y + 2000).when(y < 100, y + 1900).otherwise(y))


def utc_timestamp_from_parts(year: Column, month: Column, day: Column, hour: Column,
                             minute: Column) -> Column:
    """An instant from UTC parts; an impossible date or time gives null."""
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
