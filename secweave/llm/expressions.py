"""Column expressions for the operators that run without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Convert only the ASCII letters A-Z to lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def count_words(text: Column, separator_pattern: str) -> Column:
    """Count the non-empty tokens after splitting on a pattern. `regexp_count` is several times slower."""
    return F.size(F.array_remove(F.split(text, separator_pattern), "")).cast("long")


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Each pass doubles the range that an element covers. Appending one element at a time would copy the
    array at every step and take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(F.lit(2), level).cast("int")), acc
        )
        return F.zip_with(
            acc,
            F.slice(shifted, 1, F.size(acc)),
            lambda current, previous: combine(current, previous),
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, values, scan_step)

    return let(numbers.cast("array<int>"), scan)
