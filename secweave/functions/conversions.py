"""Parsing feed strings into typed values.

Spark's casts are too lenient for feed data: they parse `2026` as a date and ignore tabs.
Each type therefore has one accepted format, which is validated before the cast.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from secweave.functions.text import SPACE_SEPARATORS, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "decimal": _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,4})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d?:\d\d:\d\d",
}

# Zero or underflowing values that the cast would reject (0E+50) or take minutes to evaluate (1E-99999999).
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*[1-9]\d{{4,}}"
)


def _matches_format(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\p{{Zs}}*+(?:{pattern})\p{{Zs}}*+\z")


def try_convert(text: Column | str, data_type: str) -> Column:
    """Convert padded text to `data_type`, returning null for malformed values, invalid dates and overflows.

    Supports string, int, decimal(p,s), date and timestamp_ntz. Decimals may have a sign and an
    exponent, and are rounded half away from zero.
    """
    text = as_column(text).cast("string")
    if data_type == "string":
        return text
    base_type = data_type.partition("(")[0]
    value = F.when(
        _matches_format(text, TYPE_PATTERNS[base_type]),
        F.trim(text, F.lit(SPACE_SEPARATORS)).try_cast(data_type),
    )
    if base_type == "decimal":
        return F.coalesce(
            value,
            F.when(
                _matches_format(text, _ZERO_OR_UNDERFLOW_PATTERN),
                F.lit(0).cast(data_type),
            ),
        )
    return value


def fails_to_convert(text: Column | str, data_type: str) -> Column:
    """Return whether the value is non-null but cannot be parsed by `try_convert`."""
    return as_column(text).isNotNull() & try_convert(text, data_type).isNull()


def convert_or_raise(column: str, data_type: str) -> Column:
    """Convert like `try_convert`, but fail the job on an invalid value and include it in the error message."""
    message = F.format_string(f"{column}: '%s' does not convert to {data_type}", column)
    error_expr = F.when(F.col(column).isNotNull(), F.raise_error(message))
    return F.coalesce(try_convert(column, data_type), error_expr)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp_ntz literal, the type the feeds use. Timezone-aware values are converted to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds between two timestamp_ntz values, regardless of the session time zone."""
    return (as_column(end) - as_column(start)).cast("bigint")
