"""Extracting token features from text and attributes for the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from secweave.functions.text import as_column, fill_null


def tagged(name: str, value: Column | str) -> Column:
    """Build an attribute token, such as `currency=USD`. Nulls are informative, so they get their own token."""
    return F.concat(
        F.lit(f"{name}="), fill_null(as_column(value).cast("string"), "none")
    )


def extract_unigrams_and_bigrams(text: Column | str) -> Column:
    """Return the upper-case word unigrams and bigrams of a text, excluding numbers."""
    upper = F.upper(fill_null(text, ""))
    unigrams = F.regexp_extract_all(upper, F.lit(r"\p{L}{2,}"), 0)
    return F.concat(
        unigrams,
        F.regexp_extract_all(upper, F.lit(r"(?<!\p{L})(?=(\p{L}{2,}+ \p{L}{2,}+))"), 1),
    )


def bucketize(value: Column | str, *bounds: float) -> Column:
    """Return a number's bucket label, such as `2 to 5`, given ascending bounds. Null input returns null."""
    value = as_column(value)
    bucket = F.when(value < bounds[0], f"below {bounds[0]:g}")
    for low, high in zip(bounds, bounds[1:]):
        bucket = bucket.when(value < high, f"{low:g} to {high:g}")
    return bucket.when(value.isNotNull(), f"{bounds[-1]:g} or more")
