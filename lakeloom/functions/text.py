"""Scalar text functions used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Timestamp text written by the windowed streaming sink, always in UTC with
# six fractional digits, e.g. '2026-03-02 00:00:30.000000 UTC'.
UTC_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'"
# Unicode White_Space, as a Java regular-expression property.
BLANK_LINE = r"^\p{IsWhite_Space}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_utc(ts: Column | str) -> Column:
    """Render a timestamp as UTC text with microseconds, whatever the
    session time zone: the instant is first moved to UTC wall-clock time."""
    return F.date_format(utc_wall_clock(ts), UTC_TEXT_PATTERN)


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp as a zone-less timestamp holding its UTC wall-clock time."""
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    local = _col(ts).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def is_blank(c: Column | str) -> Column:
    """True when the value is empty or only Unicode whitespace."""
    return _col(c).rlike(BLANK_LINE)


def parse_count_line(line: Column | str) -> tuple[Column, Column]:
    """Split a 'key: count' line back into its key and count.

    The count is the integer after the last ': ', so keys may hold ': '.
    """
    pattern = r"(?s)^(.*): (-?[0-9]+)$"
    return (F.regexp_extract(_col(line), pattern, 1),
            F.regexp_extract(_col(line), pattern, 2).cast("bigint"))
