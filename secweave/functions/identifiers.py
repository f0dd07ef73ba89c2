"""Format and check digit validation for CUSIP, ISIN and SEDOL identifiers.

Checksums are unrolled over the fixed length of each identifier so that they benefit from codegen;
higher-order array functions would be interpreted.
"""

from __future__ import annotations

from itertools import cycle
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.functions.text import as_column

LENGTHS = {"cusip": 9, "isin": 12, "sedol": 7}

FORMATS = {
    "cusip": r"\A[A-Z0-9]{8}[0-9]\z",
    "isin": r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z",
    "sedol": r"\A[A-Z0-9]{6}[0-9]\z",
}

SEDOL_WEIGHTS = (1, 3, 1, 7, 3, 9, 1)

# A character's numeric value is its index: digits map to themselves and A-Z to 10-35.
_ALPHABET = digits + ascii_uppercase


def _char_values(text: Column, length: int) -> list[Column]:
    return [
        F.instr(F.lit(_ALPHABET), text.substr(position, 1)) - 1
        for position in range(1, length + 1)
    ]


def _luhn_checksum(numbers: list[Column]) -> Column:
    """Return a total equal, modulo 10, to the digit sum after doubling every second number from the right."""
    # For n < 100, the digit sum is congruent modulo 10 to n + n // 10, which equals n * 11 // 10.
    return sum(
        (number * multiplier / 10).cast("int")
        for number, multiplier in zip(reversed(numbers), cycle((11, 22)))
    )


def _compute_checksum(value: Column, id_type: str) -> Column:
    char_values = _char_values(value, LENGTHS[id_type])
    if id_type == "cusip":
        return _luhn_checksum(char_values)
    if id_type == "sedol":
        return sum(
            char_value * weight
            for char_value, weight in zip(char_values, SEDOL_WEIGHTS)
        )
    max_digits = 2 * len(char_values)
    return _luhn_checksum(
        _char_values(F.lpad(F.concat(*char_values), max_digits, "0"), max_digits)
    )


def identifier_error(value: Column | str, id_type: str) -> Column:
    """Return `format` or `check_digit` for an invalid identifier, and null for a valid or null one."""
    value = as_column(value)
    # The checksum comes first because Spark only eliminates common subexpressions that are always evaluated.
    fails_checksum = _compute_checksum(value, id_type) % 10 != 0
    matches_format = value.rlike(FORMATS[id_type])
    return first_matching_label(
        {"check_digit": fails_checksum & matches_format, "format": ~matches_format}
    )


def is_valid(value: Column | str, id_type: str) -> Column:
    """Return whether the identifier is non-null and has a valid format and check digit."""
    return as_column(value).isNotNull() & identifier_error(value, id_type).isNull()


def matchable_identifier(value: Column | str, id_type: str) -> Column:
    """Return the identifier if it is usable as a match key, otherwise null.

    It must have the right length and character set, and not be a placeholder such as 000000000. An
    invalid check digit is allowed because both systems usually contain the same typo.
    """
    value = as_column(value)
    return F.when(
        value.rlike(rf"\A(?=[A-Z0-9]{{{LENGTHS[id_type]}}}\z)(?!(.)\1*\z)"), value
    )
