"""Parallel-run reconciliation of the new mart against the legacy platform's records (`legacy`)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.functions.identifiers import matchable_identifier
from secweave.functions.text import empty_to_null, normalize, fill_null
from secweave.operators.columns import stack_columns
from secweave.operators.lookups import enrich_left

SIDES = ("mart", "legacy")
TEXT_FIELDS = ("cusip", "isin", "asset_class_code", "base_currency", "status")
PRICE_TOLERANCE = Decimal("0.01")


def _union_sides(mart: DataFrame, legacy: DataFrame, **columns: Column) -> DataFrame:
    """Union `columns` from both tables, tagged by side. Aggregating the union replaces a join and avoids skew."""
    projection = [column.alias(name) for name, column in columns.items()]
    mart_rows, legacy_rows = (
        df.select(F.lit(side).alias("side"), *projection)
        for side, df in zip(SIDES, (mart, legacy))
    )
    return mart_rows.unionByName(legacy_rows)


def _value_for_side(side: str, column: str) -> Column:
    return F.when(F.col("side") == side, F.col(column))


def _row_counts() -> list[Column]:
    return [F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in SIDES]


def reconcile_keys(mart: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return the ids whose row counts differ between the two sides, plus one row for all null ids."""
    mart_count = F.col("mart_rows")
    legacy_count = F.col("legacy_rows")
    finding = first_matching_label(
        {
            "null_id": F.col("security_id").isNull(),
            "missing_in_mart": mart_count == 0,
            "missing_in_legacy": legacy_count == 0,
            "count_differs": mart_count != legacy_count,
        }
    )
    counts = (
        _union_sides(mart, legacy, security_id=F.col("security_id"))
        .groupBy("security_id")
        .agg(*_row_counts())
    )
    return counts.select(
        "security_id", finding.alias("finding"), mart_count, legacy_count
    ).dropna(subset="finding")


def find_field_breaks(
    mart: DataFrame, legacy: DataFrame, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Return each mismatched field, with both values as strings, for ids that appear exactly once on each side."""
    fields = {name: empty_to_null(normalize(name)) for name in TEXT_FIELDS}
    fields |= {name: F.col(name) for name in ("maturity_date", "price")}
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    paired = (
        _union_sides(mart, legacy, security_id=F.col("security_id"), record=record)
        .dropna(subset="security_id")
        .groupBy("security_id")
        .agg(
            *_row_counts(),
            *(
                F.first(_value_for_side(side, "record"), ignorenulls=True).alias(side)
                for side in SIDES
            ),
        )
        .filter((F.col("mart_rows") == 1) & (F.col("legacy_rows") == 1))
    )

    def compare_field(name: str) -> Column:
        mart_value, legacy_value = (F.col(side)[name] for side in SIDES)
        is_mismatch = (
            F.abs(mart_value - legacy_value) > tolerance
            if name == "price"
            else mart_value != legacy_value
        )
        values = F.struct(
            mart_value.cast("string").alias("mart_value"),
            legacy_value.cast("string").alias("legacy_value"),
        )
        return F.when(
            is_mismatch | (mart_value.isNull() != legacy_value.isNull()), values
        )

    breaks = stack_columns(
        paired,
        ["security_id"],
        {name: compare_field(name) for name in fields},
        "field",
        "values",
    )
    null_checks = {
        "only_mart": F.isnull("values.legacy_value"),
        "only_legacy": F.isnull("values.mart_value"),
    }
    break_type = first_matching_label(null_checks, "differs")
    return breaks.select("security_id", "field", break_type.alias("kind"), "values.*")


def compute_control_totals(
    mart: DataFrame, legacy: DataFrame, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Compute row counts and price totals for both sides by class and currency, and flag whether they balance."""
    group_keys = {
        name: fill_null(normalize(name), "")
        for name in ("asset_class_code", "base_currency")
    }
    totals = [
        fill_null(F.sum(_value_for_side(side, "price")), 0).alias(f"{side}_price_total")
        for side in SIDES
    ]
    difference = F.abs(F.col("mart_price_total") - F.col("legacy_price_total"))
    is_balanced = (F.col("mart_rows") == F.col("legacy_rows")) & (
        difference <= F.col("mart_rows") * tolerance
    )
    combined = _union_sides(
        mart, legacy, **group_keys, price=F.col("price").cast("decimal(38,6)")
    )
    return (
        combined.groupBy(*group_keys)
        .agg(*_row_counts(), *totals)
        .withColumn("balanced", is_balanced)
    )


def find_class_mismatches(mart: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return source classes where most securities were manually assigned a different target class in `legacy`.

    A single mismatch is probably a data entry error on the legacy platform, whereas a majority with the same
    mismatch suggests a crosswalk error. Each id counts once; ids with conflicting values within a side are excluded.
    """

    def get_consistent_values(df: DataFrame, value: Column, name: str) -> DataFrame:
        consistent_value = F.when(F.min(value) == F.max(value), F.min(value)).alias(
            name
        )
        return (
            df.groupBy(F.col("security_id").alias("security_id"))
            .agg(consistent_value)
            .dropna()
        )

    mapping = F.struct(
        F.col("_SRC_ASSET_CLASS_CODE").alias("src_asset_class_code"),
        F.col("_L1_MAPPING_METHOD").alias("l1_method"),
        F.col("ASSET_CLASS_CODE").alias("mart_class_code"),
    )
    joined = get_consistent_values(mart, mapping, "mapping").join(
        get_consistent_values(
            legacy, empty_to_null(normalize("asset_class_code")), "chosen"
        ),
        "security_id",
    )
    class_counts = (
        joined.groupBy("mapping", "chosen")
        .count()
        .groupBy("mapping")
        .agg(
            F.max_by("chosen", "count").alias("legacy_class_code"),
            F.max("count").alias("support"),
            F.sum("count").alias("security_count"),
        )
        .select("mapping.*", "legacy_class_code", "support", "security_count")
    )
    is_majority = 2 * F.col("support") > F.col("security_count")
    is_mismatch = ~F.col("legacy_class_code").eqNullSafe(F.col("mart_class_code"))
    return class_counts.filter(
        is_majority
        & is_mismatch
        & (F.col("support") > 1)
        & (F.col("src_asset_class_code") != "")
    )


def match_by_identifier(legacy: DataFrame, securities: DataFrame) -> DataFrame:
    """Match each legacy record to a staged security by id, falling back to ISIN and then CUSIP.

    An identifier shared by several securities is not a match; if nothing else matches, the record is AMBIGUOUS.
    """
    kinds = ("isin", "cusip")
    securities = securities.dropna(subset="security_id")
    records = legacy.select(
        "legacy_id",
        "security_id",
        *(matchable_identifier(normalize(kind), kind).alias(kind) for kind in kinds),
    )
    min_id = F.min("security_id")
    max_id = F.max("security_id")

    def build_identifier_lookup(kind: str) -> DataFrame:
        return securities.groupBy(matchable_identifier(kind, kind).alias(kind)).agg(
            F.when(min_id == max_id, min_id).alias(f"{kind}_holder"),
            (min_id != max_id).alias(f"{kind}_is_shared"),
        )

    known_ids = securities.groupBy("security_id").agg(F.lit(True).alias("id_is_known"))
    records = enrich_left(
        records,
        [
            (known_ids, "security_id"),
            *((build_identifier_lookup(kind), kind) for kind in kinds),
        ],
    )

    tiers = {"ID": F.when(F.col("id_is_known"), F.col("security_id"))}
    tiers |= {kind.upper(): F.col(f"{kind}_holder") for kind in kinds}
    match_conditions = {method: match.isNotNull() for method, match in tiers.items()}
    match_conditions["AMBIGUOUS"] = F.col("isin_is_shared") | F.col("cusip_is_shared")
    return records.select(
        "legacy_id",
        F.coalesce(*tiers.values()).alias("security_id"),
        first_matching_label(match_conditions, "NONE").alias("match_method"),
    )
