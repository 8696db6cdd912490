"""Number parsing expressions.

A number is text of an optional sign, digits with an optional fraction (or a fraction alone) and
an optional exponent, with whitespace around it. Anything else -- ``1d``, ``inf``, ``NaN``, hex,
thousands separators -- is not a number. Casting alone is not enough: Spark's cast accepts
``1d``, ``inf`` and hex floats, and going through ``double`` corrupts integers above 2**53, so
values are validated by pattern and converted through an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import scrub_missing, strip_text

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Most cells are short whole numbers, which need no decimal.
SHORT_WHOLE = "^[0-9]{1,18}$"

# Wide enough for every 64-bit integer with 18 fractional digits to spare.
EXACT_DECIMAL = "decimal(38,18)"

# Digits past the 16th behind the point can't change a value's whole part, but they decide whether it is
# whole or exactly a half. If any isn't zero, a single 1 stands for them all.
LONG_FRACTION = r"^([^.]*\.[0-9]{16})[0-9]*[1-9][0-9]*$"

# A number of this many places is beyond the range of every column.
MANY = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(c: Column | str, stripped: bool) -> Column:
    c = _col(c)
    return c if stripped else strip_text(scrub_missing(c))


def without_exponent(s: Column) -> Column:
    """The plain notation of a number with an exponent: its digits between many zeros, with the point moved to its place."""
    zeros = F.lit("0" * MANY)
    digits = F.concat(zeros, F.regexp_replace(s, "[eE].*|[+.-]", ""), zeros)
    exponent = F.regexp_replace(s, "^.*[eE]", "").cast("double")
    bounded = F.greatest(F.lit(-1000.0), F.least(F.lit(1000.0), exponent)).cast("int")
    point = MANY + 1 + F.length(F.regexp_replace(s, "[.eE].*|[+-]", "")) + bounded
    return F.concat(F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit("")), F.overlay(digits, F.lit("."), F.greatest(F.lit(1), point), F.lit(0)))


def parse_decimal(c: Column | str, stripped: bool = False) -> Column:
    """Exact decimal value of a numeric cell; null when not a number or out of range.

    With ``stripped=True`` the input is already scrubbed and stripped text.
    """
    s = _stripped(c, stripped)
    plain = F.when(s.rlike("[eE]"), without_exponent(s)).otherwise(s)
    return F.when(s.rlike(NUMBER_PATTERN), F.regexp_replace(plain, LONG_FRACTION, "$11")).try_cast(EXACT_DECIMAL)


def parse_double(c: Column | str, stripped: bool = False) -> Column:
    """Double value of a numeric cell, else null; so is a number beyond the range of doubles."""
    s = _stripped(c, stripped)
    value = F.when(s.rlike(NUMBER_PATTERN), s).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_whole_long(c: Column | str, stripped: bool = False) -> Column:
    """64-bit integer of a numeric cell whose exact value is whole, else null.

    ``4000123.0`` and ``4.000123e6`` give 4000123; ``4000123.5`` and ``1e19`` give null.
    """
    s = _stripped(c, stripped)
    d = parse_decimal(s, stripped=True)
    return F.when(s.rlike(SHORT_WHOLE), s.try_cast("long")).when(d == F.floor(d), d.try_cast("long"))


def clean_count(c: Column | str, stripped: bool = False) -> Column:
    """A casualty count: the number rounded half to even, else 0 (also when out of range)."""
    s = _stripped(c, stripped)
    rounded = F.bround(parse_decimal(s, stripped=True), 0).try_cast("long")
    return F.coalesce(F.when(s.rlike(SHORT_WHOLE), s.try_cast("long")).otherwise(rounded), F.lit(0).cast("long"))
