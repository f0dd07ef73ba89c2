"""Effective-dated classifications: as-of lookups, period validation and crosswalks between schemes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.functions.conversions import seconds_between, try_convert
from secweave.functions.text import empty_to_null, normalize
from secweave.operators.intervals import min_as_of
from secweave.operators.lookups import lookup
from secweave.operators.ranking import first_per_key
from secweave.operators.sequences import max_before, with_sequence
from secweave.sources.scratch import materialize

MEMBERSHIP_KEY = ["sec_id", "classification_scheme"]
PERIOD_COLUMNS = [*MEMBERSHIP_KEY, "classification_code", "effective_dt", "end_dt"]

# Maps each output column to the scheme used to classify change messages.
MESSAGE_SCHEMES = {
    "trade_code": "TRADE5",
    "house_code": "HOUSE",
    "risk_code": "RISKBAND",
}


def stage_periods(raw: DataFrame) -> DataFrame:
    """Cast the raw classifications and drop invalid rows. A null or unparseable end date means open-ended."""
    periods = raw.select(
        "sec_id",
        *(
            empty_to_null(normalize(name)).alias(name)
            for name in ("classification_scheme", "classification_code")
        ),
        *(try_convert(name, "date").alias(name) for name in ("effective_dt", "end_dt")),
        try_convert("_loaded_at", "timestamp_ntz").alias("loaded_at"),
    )
    return periods.dropna(
        subset=[*MEMBERSHIP_KEY, "classification_code", "effective_dt"]
    )


def classifications_as_of(periods: DataFrame, as_of_date: date) -> DataFrame:
    """Return the period in effect on `as_of_date` for each security and scheme.

    Overlaps are resolved by latest start date, then latest load time, lowest code and latest end date.
    """
    active_periods = periods.filter(
        (F.col("effective_dt") <= as_of_date)
        & (F.col("end_dt").isNull() | (F.col("end_dt") > as_of_date))
    )
    sort_keys = [
        F.desc("effective_dt"),
        F.desc_nulls_last("loaded_at"),
        F.asc("classification_code"),
        F.desc_nulls_first("end_dt"),
    ]
    return first_per_key(active_periods, MEMBERSHIP_KEY, sort_keys).select(
        PERIOD_COLUMNS
    )


def classify_updates(
    updates: DataFrame, periods: DataFrame, schemes: Mapping[str, str] = MESSAGE_SCHEMES
) -> DataFrame:
    """Deduplicate raw messages and add the codes `classifications_as_of` would return for each change date."""
    change_date = F.to_date(try_convert("modify_ts", "timestamp_ntz")).alias(
        "change_date"
    )
    messages = updates.select("update_id", "sec_id", change_date)
    sort_key = F.struct(
        -F.unix_date("effective_dt"),
        F.isnull("loaded_at"),
        seconds_between("loaded_at", F.col("effective_dt").cast("timestamp_ntz")),
        "classification_code",
    )
    scheme_sort_keys = {
        name: F.when(F.col("classification_scheme") == scheme, sort_key)
        for name, scheme in schemes.items()
    }
    codes = min_as_of(
        messages,
        periods,
        "sec_id",
        "change_date",
        "effective_dt",
        "end_dt",
        **scheme_sort_keys,
    )
    codes = codes.withColumns(
        {name: F.col(name)["classification_code"] for name in schemes}
    )
    return lookup(messages.distinct(), codes, ["sec_id", "change_date"])


def find_period_violations(periods: DataFrame) -> DataFrame:
    """Return periods that are inverted, overlap an earlier period or start after a gap."""
    periods = periods.select(PERIOD_COLUMNS).distinct()
    start = F.col("effective_dt")
    end = F.col("end_dt")
    is_inverted = (end <= start).eqNullSafe(True)
    max_prior_end = max_before(
        F.when(~is_inverted, F.struct(end.isNull().alias("open"), end))
    )
    with_prior_end = with_sequence(
        periods,
        MEMBERSHIP_KEY,
        ["effective_dt", "end_dt", "classification_code"],
        reach=max_prior_end,
    )
    gap_days = F.datediff(start, "reach.end_dt")
    violation = first_matching_label(
        {
            "inverted": is_inverted,
            "overlap": F.col("reach.open") | (gap_days < 0),
            "gap": gap_days > 0,
        }
    )
    flagged = with_prior_end.select(
        *PERIOD_COLUMNS,
        violation.alias("fault"),
        F.when(violation == "gap", gap_days).alias("gap_days"),
    )
    return flagged.dropna(subset="fault")


def derive_scheme_crosswalk(classifications: DataFrame) -> DataFrame:
    """Map each code to the most frequent code among its securities in every other scheme.

    `classifications` must have one code per security and scheme. Each pair of schemes is joined
    one-to-one on the security, so the cost is the row count times the number of schemes.
    """
    codes = materialize(classifications.select(*MEMBERSHIP_KEY, "classification_code"))
    from_codes, to_codes = (
        codes.toDF("sec_id", f"{side}_scheme", f"{side}_code")
        for side in ("from", "to")
    )
    pairs = lookup(from_codes, to_codes, "sec_id", "inner", stored=True)
    mapping_key = ["from_scheme", "from_code", "to_scheme"]
    pair_counts = (
        pairs.filter(F.col("from_scheme") != F.col("to_scheme"))
        .groupBy(*mapping_key, "to_code")
        .count()
    )
    return pair_counts.groupBy(mapping_key).agg(
        F.min_by("to_code", F.struct(-F.col("count"), "to_code")).alias("to_code"),
        F.max("count").alias("support"),
        F.sum("count").alias("security_count"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
