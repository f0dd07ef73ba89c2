"""Detect invalid market identifiers and repair corrupted CUSIPs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.functions.identifiers import LENGTHS, identifier_error, is_valid
from secweave.operators.columns import stack_columns


def find_invalid_identifiers(securities_df: DataFrame) -> DataFrame:
    """Return one row per staged CUSIP, ISIN or SEDOL with an invalid format or check digit."""
    errors = {kind: identifier_error(kind, kind) for kind in LENGTHS}
    invalid_df = stack_columns(
        securities_df, ["security_id", *LENGTHS], errors, "kind", "fault"
    )
    value = F.coalesce(
        *(F.when(F.col("kind") == kind, F.col(kind)) for kind in LENGTHS)
    )
    return invalid_df.filter(value != "").select(
        "security_id", "kind", value.alias("value"), "fault"
    )


def repair_cusips(securities_df: DataFrame) -> DataFrame:
    """Return one row per invalid CUSIP, with a valid replacement where one can be derived.

    Spreadsheets strip leading zeros from all-digit CUSIPs or convert them to scientific notation. Zero-padding
    fixes the former; the latter can only be recovered from the CUSIP embedded in a US or Canadian ISIN.
    """
    errors = {"cusip": identifier_error("cusip", "cusip")}
    with_cusip_df = securities_df.filter(F.col("cusip") != "")
    invalid_df = stack_columns(
        with_cusip_df, ["security_id", "cusip", "isin"], errors, "kind", "fault"
    )
    isin = F.col("isin")
    candidates = {
        "zero_padded": F.when(
            F.col("cusip").rlike(r"\A(?!0+\z)[0-9]{1,8}\z"), F.lpad("cusip", 9, "0")
        ),
        "from_isin": F.when(
            isin.substr(1, 2).isin("US", "CA") & is_valid(isin, "isin"),
            isin.substr(3, 9),
        ),
    }
    repairs_df = invalid_df.withColumns(candidates).withColumns(
        {
            method: F.when(is_valid(method, "cusip"), F.col(method))
            for method in candidates
        }
    )
    return repairs_df.select(
        "security_id",
        "cusip",
        F.coalesce(*candidates).alias("repaired_cusip"),
        first_matching_label(
            {method: F.col(method).isNotNull() for method in candidates}, "unrepaired"
        ).alias("method"),
    )
