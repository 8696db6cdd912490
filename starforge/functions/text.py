"""Text cleaning expressions.

Raw extract cells are text. A CSV reader treats a fixed set of tokens as "missing"; after that,
names are stripped of surrounding whitespace, the sentinels ``""`` and ``"nan"`` become null, and
the result is title- or upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts a CSV reader treats as a missing value (exact, case- and space-sensitive match),
# in addition to the empty cell.
MISSING_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Characters removed by stripping: every Unicode whitespace character plus the information
# separators U+001C..U+001F, in code-point order (29 characters).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cleaned-text sentinels that mean "no value".
BLANK_SENTINELS = ["", "nan"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw cell is null, empty or exactly one of ``MISSING_TOKENS``."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(MISSING_TOKENS)


def scrub_missing(c: Column | str) -> Column:
    """Null a missing raw cell; every other cell is returned exactly as given."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (the full ``WHITESPACE`` set)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_if_blank(c: Column | str, stripped: bool = False) -> Column:
    """Strip a scrubbed cell; an empty result or exactly ``nan`` becomes null.

    With ``stripped=True`` the input is already scrubbed and stripped text.
    """
    s = _col(c) if stripped else strip_text(scrub_missing(c))
    return F.when(~s.isin(BLANK_SENTINELS), s)


# Private-use character marking where a word boundary was inserted for ``initcap``.
_BOUNDARY = "\ue000"


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that follows a non-letter (or starts the text), lower-case the rest.

    ``KING'S-WHARF`` gives ``King'S-Wharf`` and ``3RD AVE`` gives ``3Rd Ave``. ``initcap`` only
    starts a word after a space, so a marker and a space are inserted after every non-letter,
    ``initcap`` is applied, and the inserted pairs are removed again. Built from codegen-capable
    expressions only, so it stays inside whole-stage code generation.
    """
    marked = F.regexp_replace(_col(c), r"(\P{L})", "$1" + _BOUNDARY + " ")
    return F.regexp_replace(F.initcap(marked), _BOUNDARY + " ", "")


def standard_title(c: Column | str, stripped: bool = False) -> Column:
    """Clean a district name: scrub, strip, null sentinels, then title case."""
    return title_case(null_if_blank(c, stripped))


def standard_upper(c: Column | str, stripped: bool = False) -> Column:
    """Clean a street, vehicle or factor name: scrub, strip, null sentinels, then upper case."""
    return F.upper(null_if_blank(c, stripped))
