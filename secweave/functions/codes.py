"""Decoding, encoding and recoding short codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from secweave.functions.text import as_column, normalize


def first_matching_label(
    conditions: Mapping[object, Column], default: object = None
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def decode_tristate_flag(
    flag: Column | str, true_code: str = "A", false_code: str = "I"
) -> Column:
    """Normalize a flag and decode it to a boolean. Unrecognized codes become null."""
    code = normalize(flag)
    return first_matching_label({True: code == true_code, False: code == false_code})


def decode_binary_flag(flag: Column | str, true_code: str = "Y") -> Column:
    """Return true if the normalized flag equals `true_code`, and false for anything else, including null."""
    return normalize(flag).eqNullSafe(true_code)


def encode_status(is_active: Column | str) -> Column:
    """Encode a nullable boolean as A (active), I (inactive) or U (unknown)."""
    is_active = as_column(is_active)
    return first_matching_label({"A": is_active, "I": ~is_active}, "U")


def recode_values(
    code: Column | str, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map a code to the name of the group that contains it, or to `default` if none does."""
    return first_matching_label(
        {name: as_column(code).isin(*codes) for name, codes in groups.items()}, default
    )
