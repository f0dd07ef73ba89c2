"""Diagnostic reports that list all rows and values behind a failed check so they can be fixed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import all_matching_labels
from secweave.functions.conversions import fails_to_convert
from secweave.functions.text import empty_to_null, normalize
from secweave.operators.columns import TargetColumn, stack_columns
from secweave.operators.lookups import lookup, find_duplicate_keys, union_tiers
from secweave.plans.staging import SECURITY_CASTS
from secweave.plans.target import ASSET_CLASS_CODES

type Offence = Callable[[Column], Column]

# Predicates that match invalid values, keyed by relation and column.
VIOLATION_RULES: dict[str, dict[str, Offence]] = {
    "securities": {"status_flag": lambda flag: ~flag.isin("A", "I")},
    "asset_classes": {"is_active": lambda flag: ~flag.isin("Y", "N")},
    "stage_securities": {
        "currency_iso": lambda code: F.length(code) != 3,
        "country_iso": lambda code: F.length(code) != 2,
    },
    "securities_mart": {
        "ASSET_CLASS_CODE": lambda code: ~code.isin(*ASSET_CLASS_CODES)
    },
}


def conversion_failures(
    raw_df: DataFrame,
    key: str = "sec_id",
    conversions: Iterable[tuple[str, str]] = SECURITY_CASTS.values(),
) -> DataFrame:
    """Return the raw values that fail the given (column, type) casts and would abort a strict build."""
    failed_values = {
        name: F.when(fails_to_convert(name, data_type), F.col(name))
        for name, data_type in conversions
    }
    return stack_columns(raw_df, [key], failed_values, "column_name", "raw_value")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and the columns that differ.

    Keys are counted first, so full rows are shuffled only for duplicate keys.
    """
    duplicates_df = lookup(
        df, find_duplicate_keys(df, key), key, "left_semi", stored=True
    )
    distinct_df = duplicates_df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    column_differs = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in df.columns
        if name != key
    }
    return distinct_df.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.array_join(all_matching_labels(column_differs), ",").alias(
            "differing_columns"
        ),
    )


def invalid_value_report(
    relations: Mapping[str, DataFrame],
    rules: Mapping[str, Mapping[str, Offence]] = VIOLATION_RULES,
) -> DataFrame:
    """Return each invalid value with its row count."""

    def find_invalid_values(relation: str) -> DataFrame:
        values = {
            name: F.when(is_invalid(F.col(name)), F.col(name))
            for name, is_invalid in rules[relation].items()
        }
        labeled_df = relations[relation].withColumn("relation", F.lit(relation))
        return stack_columns(labeled_df, ["relation"], values, "column_name", "value")

    invalid_df = union_tiers(*map(find_invalid_values, rules))
    return invalid_df.groupBy(invalid_df.columns).agg(F.count("*").alias("row_count"))


def width_violations(df: DataFrame, layout: Sequence[TargetColumn]) -> DataFrame:
    """Return the maximum length and violation counts of each column with a declared width, in a single scan."""

    def summarize_column(column: TargetColumn) -> Column:
        length = F.length(column.name)
        return F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(column.width).alias("declared_width"),
            F.max(length).alias("longest"),
            F.count_if(length > column.width).alias("too_long"),
            (
                F.count_if(length < column.width)
                if column.fixed_width
                else F.lit(0).cast("bigint")
            ).alias("too_short"),
        )

    summaries = F.array(
        *(summarize_column(column) for column in layout if column.width is not None)
    )
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def find_orphan_values(
    child_df: DataFrame, foreign_key: Column, parent_df: DataFrame, parent_key: Column
) -> DataFrame:
    """Return each non-null foreign key value that has no matching parent key, with its row count."""
    child_keys_df = child_df.select(
        foreign_key.alias("value"), F.lit(True).alias("refers")
    )
    parent_keys_df = parent_df.select(
        parent_key.alias("value"), F.lit(False).alias("refers")
    )
    return (
        child_keys_df.unionByName(parent_keys_df)
        .groupBy("value")
        .agg(F.count("*").alias("row_count"), F.bool_and("refers").alias("dangles"))
        .filter(F.col("dangles") & F.col("value").isNotNull())
        .drop("dangles")
    )


def dangling_references(
    securities_df: DataFrame, classes_df: DataFrame, classifications_df: DataFrame
) -> DataFrame:
    """Return the class codes, parent codes and security IDs that violate referential integrity in the raw tables."""

    def normalize_code(name: str) -> Column:
        return empty_to_null(normalize(name))

    references = {
        "security_class": (
            securities_df,
            normalize_code("asset_cls_code"),
            classes_df,
            normalize_code("asset_cls_code"),
        ),
        "class_parent": (
            classes_df,
            normalize_code("parent_cls_code"),
            classes_df,
            normalize_code("asset_cls_code"),
        ),
        "classified_security": (
            classifications_df,
            F.col("sec_id"),
            securities_df,
            F.col("sec_id"),
        ),
    }
    return union_tiers(
        *(
            find_orphan_values(*args).select(F.lit(name).alias("reference"), "*")
            for name, args in references.items()
        )
    )
