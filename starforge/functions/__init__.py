"""Column expressions built only from Spark's built-in functions (no Python UDFs)."""

from starforge.functions.numbers import clean_count, parse_double, parse_whole_long
from starforge.functions.temporal import (
    clock_time,
    crash_date_parts,
    crash_time_parts,
    crash_timestamp,
    weekday_name,
)
from starforge.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    is_missing,
    scrub_missing,
    standard_upper,
    standard_title,
    strip_text,
    null_if_blank,
)

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE",
    "clean_count",
    "clock_time",
    "crash_date_parts",
    "crash_time_parts",
    "crash_timestamp",
    "is_missing",
    "null_if_blank",
    "parse_double",
    "parse_whole_long",
    "scrub_missing",
    "standard_title",
    "standard_upper",
    "strip_text",
    "weekday_name",
]
