"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from secweave.session import create_local_df

SYLLABLES = (
    "ba be do du fa gi ka ko la li me mu na ne po ra ri sa so ta ti vu wa zo".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "日本語の文章 😀",
    "a\x00b\x85c\u00a0d",
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key words window start length label block bucket buckets root weight size end step stack entry site term count "
    "rank bytes digest is_toxic shard _range _salt _splits a.b `c`"
).split()


def generate_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words of one to three syllables, so that some are common and most are rare."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with the column name as its value."""
    extra_columns = (F.lit(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_columns).toDF(*df.columns, *CONFLICTING_COLUMN_NAMES)


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def assert_overwrites_existing_output_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame
) -> None:
    expected_df = operator(df)
    actual_df = operator(
        df.withColumns(
            {
                name: F.lit("old")
                for name in expected_df.columns
                if name not in df.columns
            }
        )
    )
    assert (
        sorted(actual_df.columns) == sorted(expected_df.columns) != sorted(df.columns)
    )
    assert actual_df.select(expected_df.columns).collect() == expected_df.collect()


def spark_xxhash64(*values: bytes | int) -> int:
    """Reproduce Spark's `xxhash64` for byte strings and 64-bit integers."""
    state = 42
    for value in values:
        state = xxh64_intdigest(
            (
                value.to_bytes(8, "little", signed=True)
                if isinstance(value, int)
                else value
            ),
            state,
        )
    return state - (state >> 63 << 64)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` in `doc_id` order, as plain values for one column or tuples for several."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is not None, row[0]),
    )
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows]


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))
