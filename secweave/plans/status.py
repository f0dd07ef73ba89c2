"""A single-row reconciliation of a stored build against its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.conversions import try_convert
from secweave.plans.target import DIRECT
from secweave.plans.warehouse import Warehouse
from secweave.quality.metrics import (
    Aggregate,
    UnmatchedRows,
    row_count,
    row_count_where,
)
from secweave.quality.runner import measure_all
from secweave.quality.suites import KEYS, MART, RAW_SECURITIES, STAGED_SECURITIES
from secweave.session import create_local_df

_RAW_KEY = (RAW_SECURITIES, KEYS[RAW_SECURITIES])
_MART_KEY = (MART, KEYS[MART])

STATUS_METRICS = {
    "source_rows bigint": row_count(RAW_SECURITIES),
    "staged_rows bigint": row_count(STAGED_SECURITIES),
    "mart_rows bigint": row_count(MART),
    "missing_in_mart bigint": UnmatchedRows(_RAW_KEY, _MART_KEY),
    "orphans_in_mart bigint": UnmatchedRows(_MART_KEY, _RAW_KEY),
    "direct_rows bigint": row_count_where(
        MART, "_L1_MAPPING_METHOD", lambda method: method == DIRECT
    ),
    "strategy_rows bigint": row_count_where(MART, "STRATEGY_CODE", F.isnotnull),
    "newest_loaded_at timestamp_ntz": Aggregate(
        RAW_SECURITIES, lambda _: F.max(try_convert("_loaded_at", "timestamp_ntz"))
    ),
}


def build_status(warehouse: Warehouse) -> DataFrame:
    """Return raw, staging and mart row counts, unmatched counts between raw and mart, and the latest load time.

    A null id counts as unmatched. `direct_rows` counts mart rows whose class has its own crosswalk entry, and
    `strategy_rows` counts those with a strategy. Nothing is rebuilt.
    """
    tables = {RAW_SECURITIES: warehouse.source()[RAW_SECURITIES]}
    tables |= {relation: warehouse[relation] for relation in (STAGED_SECURITIES, MART)}
    return create_local_df(
        warehouse.spark,
        [measure_all(STATUS_METRICS.values(), tables)],
        ", ".join(STATUS_METRICS),
    )
