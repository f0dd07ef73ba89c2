"""String cleaning functions and predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Tabs and line breaks are not included.
SPACE_SEPARATORS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def as_column(value: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def trim(value: Column | str) -> Column:
    """Strip space separators from both ends."""
    # Nearly all values are ASCII, for which the plain trim is exact and takes half the time.
    is_ascii = F.length(value) == F.octet_length(value)
    return F.when(is_ascii, F.trim(value)).otherwise(
        F.trim(value, F.lit(SPACE_SEPARATORS))
    )


def normalize(value: Column | str) -> Column:
    """Trim and upper-case a code. Null stays null and a blank becomes the empty string."""
    return F.upper(trim(value))


def is_blank(value: Column | str) -> Column:
    """Return whether the value is empty or contains only space separators. Null input returns null."""
    return trim(value) == ""


def empty_to_null(value: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(value, F.lit(""))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace null with a literal."""
    return F.coalesce(value, F.lit(default))


def contains_any(value: Column | str, patterns: Iterable[str]) -> Column:
    """Return whether the value contains any of the patterns, treating `_` and `%` as SQL LIKE wildcards."""
    matches = (
        as_column(value).like("%" + pattern.replace("\\", "\\\\") + "%")
        for pattern in patterns
    )
    return reduce(or_, matches, F.lit(False))


def words(value: Column | str) -> Column:
    """Split text into upper-case alphanumeric tokens, keeping decimal numbers intact."""
    return F.regexp_extract_all(
        F.upper(fill_null(value, "")), F.lit(r"\d+\.\d+|[\p{L}\p{M}\p{N}]+"), 0
    )
