"""Parsing of exported time text and UTC calendar parts.

Exported times look like ``YYYY-MM-DD HH:MM:SS[.fraction][Z|+HH:MM]`` (a ``T``
may separate date and time). Text without an offset is UTC. Any other text,
and impossible dates, parse to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_time(col: Column) -> Column:
    """Parse exported time text to a timestamp instant; NULL when it does not parse.

    Missing tokens never match the pattern, so they need no separate cleaning.
    The input is referenced only as a plain column, which keeps the expression
    small when later steps reuse the parsed value.
    """
    spaced = F.regexp_replace(col, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    spaced = F.regexp_replace(spaced, r"(\.\d{9})\d+", "$1")  # digits finer than a nanosecond
    with_offset = F.concat(spaced, F.when(col.rlike(_OFFSET_PATTERN), F.lit("")).otherwise(F.lit("Z")))
    return F.when(col.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(with_offset, F.lit(_PARSE_FORMAT)))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """UTC hour, weekday (Monday 0) and month of an instant, whatever the
    session time zone; NULL when the instant is NULL."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    return {
        "hour": F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int"),
        "day_of_week": F.weekday(day).cast("int"),
        "month": F.month(day).cast("int"),
    }


def start_month(ts: Column) -> Column:
    """First day of the UTC month of an instant; NULL when the instant is NULL."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.trunc(day, "month")


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` with fractions (seconds / 60)."""
    seconds = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
    return seconds / F.lit(60.0)
