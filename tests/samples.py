"""Edge-case variants of the sample tables. All data quality issues introduced here are synthetic."""

from __future__ import annotations

import re
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# The columns of each table that are never null.
NON_NULL_COLUMNS = {
    "securities": (),
    "asset_classes": (),
    "security_classifications": (),
    "class_crosswalk": (),
    "class_crosswalk_revised": (),
    "strategy_crosswalk": (),
    "security_updates": ("update_id",),
    "feed_files": ("file_name", "feed", "delivered_at"),
    "legacy_securities": ("legacy_id",),
    "check_results": ("run_id", "book", "run_ts", "runner", "suite", "check_name"),
    "check_rules": ("rule_id",),
}
TABLES_WITH_PRIMARY_KEY = {"feed_files", "legacy_securities", "check_rules"}

LOW_CARDINALITY_ROW_COUNTS = {
    "securities": 120,
    "asset_classes": 24,
    "security_classifications": 300,
    "class_crosswalk": 10,
    "class_crosswalk_revised": 10,
    "strategy_crosswalk": 8,
    "security_updates": 200,
    "legacy_securities": 50,
    "check_results": 300,
}

# Candidate values for the low-cardinality copy, keyed by column name regex.
LOW_CARDINALITY_VALUES = {
    "^sec(urity)?_id": [
        *(f"S{number}" for number in range(40)),
        *["hot"] * 15,
        " hot",
        "",
        "\uffee",
        "😀",
    ],
    "sub_asset|src_strategy_code": ["G", " g", "V", "W", "X", ""],
    "cls_code|src_asset_class_code": [*"ABCDEFGHIJ", " a ", "", " "],
    "^(tgt_)?asset_class_code": ["EQD", "EQD", "OTHR", "FIG", "eqd ", ""],
    "^tgt_asset_class$": ["Other / Unclassified", "cls x", "EQ-DOM"],
    "priority": [1, 1, 99, 100],
    "cusip": [
        "037833100",
        "37833100",
        "38259p508",
        "000000000",
        "0",
        "1.23E+08",
        " ",
        *[None] * 20,
    ],
    "isin": [
        "US0378331005",
        "us0378331004",
        "CA38259P5081",
        "XXXXXXXXXXXX",
        "",
        *[None] * 20,
    ],
    "sedol": ["0263494", "B0YBKL7", "é263494", *[None] * 20],
    "_dt$": [
        "2025-12-30",
        "2025-12-31",
        "2026-02-25",
        "2026-03-02",
        "2026-03-03",
        "9999-12-31",
        "1500-01-01",
        "n/a",
    ],
    "(create|modify)_ts|_loaded_at": [
        *(
            "2026-03-02 6:00:00",
            "2026-03-02 06:00:00",
            "2026-03-03 6:00:00",
            "2026-03-03 6:00:01",
        ),
        *(
            "2026-03-05 6:00:01",
            "1969-12-31 23:59:59",
            "9999-12-31 23:59:59",
            "2026-02-30 1:00:00",
        ),
    ],
    "_amt$|coupon_rate": [
        "1",
        "1.5",
        "1.499999",
        "0",
        "-2",
        "999999999999.999999",
        "1e3",
        "0.0000005",
        "x",
    ],
    "status_flag|is_active": ["A", " i", "Y", "y", "N", ""],
    "classification_scheme": ["TRADE5", "house ", "HOUSE", "RISKBAND", "OTHER", " "],
    "^status$": ["pass", "passed", "pass", "fail", "warn", "A", " a"],
}


def write_dirty_copy(source: Path, target: Path) -> Path:
    """Copy the tables with extra nulls, duplicate keys and duplicate rows, in random order."""
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rng = np.random.default_rng(zlib.crc32(name.encode()))
        if "update_id" in non_null_columns:
            # A redelivered message is an exact duplicate, so corrupt messages before duplicating them.
            table = table.take(np.unique(table["update_id"], return_index=True)[1])
        row_count = table.num_rows
        for index, column in enumerate(table.column_names):
            if column not in non_null_columns:
                duplicate_key_mask = (rng.random(row_count) < 0.03) & (index == 0)
                row_indices = np.where(
                    duplicate_key_mask,
                    rng.integers(row_count, size=row_count),
                    np.arange(row_count),
                )
                indices_with_nulls = pa.array(
                    row_indices, mask=rng.random(row_count) < 0.03
                )
                table = table.set_column(
                    index, column, table[column].take(indices_with_nulls)
                )
        duplicate_indices = rng.integers(
            row_count, size=0 if name in TABLES_WITH_PRIMARY_KEY else row_count // 20
        )
        row_order = rng.permutation(
            np.concatenate([np.arange(row_count), duplicate_indices])
        )
        pq.write_table(table.take(row_order), target / f"{name}.parquet")
    return target


def write_low_cardinality_copy(source: Path, target: Path, seed: int = 0) -> Path:
    """Write small tables with low-cardinality columns to exercise every tie-breaker."""
    rng = Random(seed)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(source / f"{name}.parquet")
        if name in LOW_CARDINALITY_ROW_COUNTS:
            columns = {}
            for column in table.column_names:
                preset_values = next(
                    (
                        values
                        for pattern, values in LOW_CARDINALITY_VALUES.items()
                        if re.search(pattern, column)
                    ),
                    None,
                )
                values = preset_values or rng.sample(
                    table[column].drop_null().to_pylist(), 3
                )
                columns[column] = rng.choices(
                    values if column in non_null_columns else [*values, None],
                    k=LOW_CARDINALITY_ROW_COUNTS[name],
                )
            for key in {"update_id", "legacy_id"} & columns.keys():
                columns[key] = rng.sample(
                    range(10_000), LOW_CARDINALITY_ROW_COUNTS[name]
                )
            table = pa.table(columns, table.schema)
        pq.write_table(table, target / f"{name}.parquet")
    return target


def write_empty_copy(source: Path, target: Path) -> Path:
    """Write empty tables with the same schemas as the source tables."""
    for name in NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return target
