"""Column expressions shared by the operators. Each returns a Column, so the
work stays inside Spark's generated code rather than in Python."""

from roadcast.functions.numeric import round_half_even, share, safe_double
from roadcast.functions.text import clean_text, is_missing_text, title_case
from roadcast.functions.times import (
    calendar_parts,
    minutes_between,
    parse_time,
    start_month,
)

__all__ = [
    "calendar_parts",
    "clean_text",
    "is_missing_text",
    "minutes_between",
    "parse_time",
    "round_half_even",
    "share",
    "safe_double",
    "start_month",
    "title_case",
]
