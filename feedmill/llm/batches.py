"""Run vectorized text functions inside Spark tasks, in Arrow batches of bounded byte size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedmill.sources.files import create_file
from feedmill.workspace import new_folder

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19

# Takes UTF-8 texts as a binary array without nulls and returns one sequence per output column.
TextFunction = Callable[[pa.Array], Sequence]

_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so no install is needed."""
    sc = spark.sparkContext
    if sc in _shipped_to:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = f"{new_folder(spark, 'library')}.zip"
        create_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
    _shipped_to.add(sc)


def text_as_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def iter_chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive items into chunks and return their ``(start, end)`` index ranges.

    A chunk may exceed ``target_size``, but only by less than the size of its last item.
    """
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes of ``text``, never splitting a value."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` with a function that yields each batch's columns as plain sequences."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: TextFunction,
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text`` and return the ``keep`` columns followed by its output columns."""
    texts = df.select(*(name for name in keep if name != "text"), text_as_bytes())
    passthrough_fields = [
        f"{name} {texts.schema[name].dataType.simpleString()}" for name in keep
    ]

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield *chunk.select(keep).columns, *func(chunk["text"])

    return map_batches(texts, process_chunks, ", ".join([*passthrough_fields, schema]))


def apply_text_udf(spark: SparkSession, func: TextFunction, schema: str) -> Column:
    """Apply ``func`` to ``text`` as a struct-valued Arrow UDF. Other columns stay in the JVM."""
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch([texts], ["text"])])
        batches = [
            pa.record_batch(list(func(chunk["text"])), schema=arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic to block filter pushdown, which would evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text_as_bytes())


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
