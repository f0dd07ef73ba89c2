"""Row-level operators that clean, cast and arrange columns. When chained, they collapse into a single projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.conversions import convert_or_raise, try_convert
from secweave.functions.text import as_column, normalize, fill_null, trim
from secweave.sources.catalog import qualified


@dataclass(frozen=True)
class TargetColumn:
    """A column in a target schema: its name, source column, data type and width.

    Widths are declared for validation only. Values are never padded or truncated.
    """

    name: str
    source: str
    data_type: str = "string"
    width: int | None = None
    fixed_width: bool = False


def normalize_codes(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add trimmed, uppercase code columns, given as {new name: source column}."""
    return df.withColumns({name: normalize(source) for name, source in columns.items()})


def clean_text(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add trimmed text columns with case preserved, given as {new name: source column}."""
    return df.withColumns({name: trim(source) for name, source in columns.items()})


def coalesce_text(
    df: DataFrame, output_col: str, source_cols: Sequence[str]
) -> DataFrame:
    """Add a column with the first non-null source value, trimmed. Blank strings count as non-null."""
    return df.withColumn(output_col, trim(F.coalesce(*source_cols)))


def cast_columns(
    df: DataFrame, columns: Mapping[str, tuple[str, str]], strict: bool = False
) -> DataFrame:
    """Add cast columns, given as {new name: (source column, type)}.

    A value that cannot be cast becomes null or, if `strict`, fails the job that reads it.
    """
    convert = convert_or_raise if strict else try_convert
    return df.withColumns(
        {name: convert(*conversion) for name, conversion in columns.items()}
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, object], where: Column | None = None
) -> DataFrame:
    """Fill nulls in each column with its default, optionally only in rows matching `where`."""
    return df.withColumns(
        {
            name: (
                fill_null(name, default)
                if where is None
                else F.coalesce(name, F.when(where, default))
            )
            for name, default in defaults.items()
        }
    )


def conform_schema(df: DataFrame, target_schema: Sequence[TargetColumn]) -> DataFrame:
    """Select, order, rename and cast columns to match the target schema, dropping all others."""
    casts = (
        f"CAST({qualified(col.source)} AS {col.data_type}) AS {qualified(col.name)}"
        for col in target_schema
    )
    return df.selectExpr(*casts)


def add_audit_columns(
    df: DataFrame,
    columns: Mapping[str, Column | str],
    timestamp_col: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Add the given audit columns, plus the run time as `timestamp_col`.

    A timezone-naive `run_time` is treated as UTC. If omitted, it defaults to the time the job executes.
    """
    if run_time is None:
        timestamp = F.current_timestamp()
    else:
        timestamp = F.lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC))
    return df.withColumns(
        {
            **{name: as_column(value) for name, value in columns.items()},
            timestamp_col: timestamp,
        }
    )


def stack_columns(
    df: DataFrame,
    ids: Sequence[str],
    values: Mapping[str, Column | str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot expressions of the same type into (label, value) rows, dropping null values."""
    aliased = [
        as_column(column).alias(f"_value_{index}")
        for index, column in enumerate(values.values())
    ]
    pairs = [
        expr
        for index, name in enumerate(values)
        for expr in (F.lit(name), F.col(f"_value_{index}"))
    ]
    stacked = df.select(*ids, *aliased).select(
        *ids, F.stack(F.lit(len(values)), *pairs).alias(label_col, value_col)
    )
    return stacked.filter(F.col(value_col).isNotNull())
