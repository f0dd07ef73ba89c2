"""Estimate the in-memory size of decoded rows.

File size is a poor proxy: 8,000 copies of a 20 KB string take 100 KB in Parquet but 160 MB in memory. Instead, the
byte sizes of all values are summed, during the table's write where possible, and cached with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    DecimalType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from secweave.sources.catalog import qualified

# Each value takes one word in its row, and each row adds three words of overhead in a join's hash table.
WORD_BYTES = 8
ROW_BYTES = 3 * WORD_BYTES

# Maximum decimal precision that fits in one word.
DIGITS_PER_WORD = 18

_FIXED_WIDTH = (NullType, BooleanType, NumericType, DatetimeType, AnsiIntervalType)


class SizeEstimate(NamedTuple):
    """Upper bounds on a table's row count and decoded size in bytes."""

    rows: int
    bytes: int

    @classmethod
    def observed(cls, metrics: Mapping[str, int | None]) -> SizeEstimate:
        """Build an estimate from the observed values of `size_metrics`."""
        return cls(metrics["size_rows"], metrics["size_bytes"] or 0)


_size_cache: WeakKeyDictionary[DataFrame, SizeEstimate] = WeakKeyDictionary()


def get_cached_size(df: DataFrame) -> SizeEstimate | None:
    """Return the cached size of this DataFrame instance, if it has been materialized or measured."""
    return _size_cache.get(df)


def cache_size(df: DataFrame, size: SizeEstimate) -> DataFrame:
    """Cache the DataFrame's size and return the DataFrame."""
    _size_cache[df] = size
    return df


def measure_size(df: DataFrame) -> SizeEstimate:
    """Return the DataFrame's size. A cache miss costs one pass over the data, with no extra shuffle."""
    if df not in _size_cache:
        cache_size(
            df,
            write_and_measure_size(
                df, lambda observed: observed.write.format("noop").mode("append").save()
            ),
        )
    return _size_cache[df]


def write_and_measure_size(
    df: DataFrame, write_fn: Callable[[DataFrame], object]
) -> SizeEstimate:
    """Write the DataFrame with `write_fn` and return the size observed during the write."""
    observation = Observation()
    write_fn(df.observe(observation, *size_metrics(df.schema)))
    return SizeEstimate.observed(observation.get)


def size_metrics(schema: StructType) -> list[Column]:
    """Return the aggregate expressions that compute a `SizeEstimate` for rows with this schema."""
    return [
        F.expr("count(*) AS size_rows"),
        F.expr(f"sum({row_bytes_sql(schema)}) AS size_bytes"),
    ]


def row_bytes_sql(schema: StructType) -> str:
    """Return a SQL expression for the decoded size in bytes of a row with this schema."""
    return f"{ROW_BYTES} + {_struct_bytes_sql((qualified(field.name), field.dataType) for field in schema)}"


def _struct_bytes_sql(fields: Iterable[tuple[str, DataType]]) -> str:
    size_exprs = [_variable_length_bytes_sql(*field) for field in fields]
    return " + ".join(
        [
            f"{WORD_BYTES * len(size_exprs)}L",
            *(f"coalesce({expr}, 0)" for expr in size_exprs if expr),
        ]
    )


def _variable_length_bytes_sql(expr: str, data_type: DataType) -> str | None:
    """Return SQL for the bytes a value needs beyond its fixed-width word, or None if its type needs none."""
    match data_type:
        case DecimalType(precision=precision) if precision > DIGITS_PER_WORD:
            return str(2 * WORD_BYTES)
        case _ if isinstance(data_type, _FIXED_WIDTH):
            return None
        case StringType() | BinaryType():
            return f"octet_length({expr})"
        case StructType():
            return _struct_bytes_sql(
                (f"{expr}.{qualified(field.name)}", field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=element_type):
            fixed_bytes = f"{WORD_BYTES}L * (2 + array_size({expr}))"
            if (
                element_bytes := _variable_length_bytes_sql("element", element_type)
            ) is None:
                return fixed_bytes
            return f"aggregate({expr}, {fixed_bytes}, (total, element) -> total + coalesce({element_bytes}, 0))"
        case MapType(keyType=key_type, valueType=value_type):
            arrays = (
                (f"map_keys({expr})", key_type),
                (f"map_values({expr})", value_type),
            )
            return _struct_bytes_sql(
                (array_expr, ArrayType(element_type))
                for array_expr, element_type in arrays
            )
        case _:
            return f"{WORD_BYTES}L * octet_length(CAST({expr} AS STRING))"
