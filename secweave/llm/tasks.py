"""Helpers for running NumPy and Arrow code over size-bounded chunks of text inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from secweave.llm.frames import text_or_empty
from secweave.sources.scratch import create_application_folder

CHUNK_BYTES = 2 << 20

type Columns = dict[str, np.ndarray | pa.Array | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_application_folder(spark)
        spark.sparkContext.addPyFile(
            folder.write(f"{folder.name}.zip", buffer.getvalue())
        )
    _shipped_contexts.add(spark.sparkContext)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group texts into chunks of about `chunk_bytes`. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def sanitise_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark does not reject, with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` and return a struct column matching `schema_ddl`. No other column leaves the JVM."""
    ship_package(spark)
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        texts = sanitise_utf8(texts)
        batches = [
            pa.record_batch(func(texts[chunk]), schema=schema)
            for chunk in chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(map_batch, return_type)(text_or_empty())


def flat_map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of consecutive rows, sized by `text`. Each chunk may produce any number of rows."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.set_column(
                batch.schema.get_field_index("text"),
                "text",
                sanitise_utf8(batch["text"]),
            )
            for chunk in chunks(batch["text"], chunk_bytes):
                for columns in func(batch[chunk]):
                    yield pa.record_batch(columns, schema=schema)

    return df.withColumn("text", text_or_empty()).mapInArrow(map_partition, schema_ddl)
