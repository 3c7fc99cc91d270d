"""Read and write token ids as flat binary files that a training job can memory-map.

A token folder has a Parquet table ``manifest`` and three little-endian files per partition:

- ``<name>.ids``: the concatenated token ids of its documents, unsigned and ``id_bytes`` wide;
- ``<name>.offsets``: the unsigned 64-bit token offset of each document, then the final end offset;
- ``<name>.documents``: per document, a signed 64-bit id and a byte that is 1 if the id is null.

For each ``part``, the manifest records ``name``, ``documents``, ``tokens``, ``id_bytes`` and
``base``, the number of ids in all earlier parts. Unlisted files are orphans left by failed tasks.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from feedmill.llm.batches import (
    binary_array,
    iter_chunk_bounds,
    map_batches,
    text_as_bytes,
    iter_text_chunks,
)
from feedmill.llm.encoding import ENCODING_CHUNK_BYTES, load_encoder
from feedmill.operators.skew import shuffle_partitions
from feedmill.sources.files import make_folder

_PART_SCHEMA = "part int, name string, documents long, tokens long, id_bytes int"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])
_OFFSET_DTYPE = np.dtype("<u8")
_IDS_PER_READ = 2**20


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int
) -> None:
    """Encode the documents, each followed by ``end_id``, and write them in ``doc_id`` order.

    Null ids sort first, and ties are broken by a hash of the text. A null or empty text encodes
    to just ``end_id``. Token ids take two bytes if the vocabulary allows it, otherwise four. The
    folder must be shared by all executors and must not already contain a manifest.

    Each task attempt writes to a unique file name and only the successful attempt is recorded in
    the manifest, so the write is safe under executor loss and speculative execution.
    """
    folder = make_folder(documents.sparkSession, folder)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        chunks = iter_text_chunks(batches, ENCODING_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = load_encoder(tokenizer)
        partition_id = TaskContext.get().partitionId()
        id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
        name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
        num_rows = 0
        num_tokens = 0
        filesystem, stem = _resolve_filesystem(f"{folder}/{name}")
        with (
            filesystem.open_output_stream(f"{stem}.ids") as id_file,
            filesystem.open_output_stream(f"{stem}.offsets") as offset_file,
            filesystem.open_output_stream(f"{stem}.documents") as document_file,
        ):
            offset_file.write(np.zeros(1, _OFFSET_DTYPE))
            for chunk in chain([first_chunk], chunks):
                ids, offsets = encoder.encode(chunk["text"], end_id)
                id_file.write(ids.astype(f"<u{id_bytes}"))
                offset_file.write((num_tokens + offsets[1:]).astype(_OFFSET_DTYPE))
                columns = chunk["doc_id"].fill_null(0), chunk["doc_id"].is_null()
                document_file.write(
                    np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
                )
                num_rows, num_tokens = num_rows + len(chunk), num_tokens + len(ids)
        yield [partition_id], [name], [num_rows], [num_tokens], [id_bytes]

    texts = documents.select(col("doc_id").cast("long"), text_as_bytes())
    parts = map_batches(
        texts.orderBy("doc_id", xxhash64("text")), write_part, _PART_SCHEMA
    )
    base_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    parts.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Files on a mounted file system are
    memory-mapped; those in an object store are read with range requests.
    """
    manifest = spark.read.schema(f"{_PART_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    folder = make_folder(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(
                f"{folder}/{part['name']}", part["id_bytes"], part["base"]
            )

    parts = manifest.repartition(shuffle_partitions(manifest))
    return map_batches(
        parts, read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_part(stem: str, id_bytes: int, base_offset: int) -> Iterator[Sequence]:
    with (
        _open(f"{stem}.ids") as id_file,
        _open(f"{stem}.offsets") as offset_file,
        _open(f"{stem}.documents") as document_file,
    ):
        all_offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET_DTYPE).astype(
            np.int64
        )
        all_documents = np.frombuffer(document_file.read_buffer(), _DOCUMENT_DTYPE)
        for start, end in iter_chunk_bounds(np.diff(all_offsets), _IDS_PER_READ):
            offsets, documents = all_offsets[start : end + 1], all_documents[start:end]
            id_buffer = id_file.read_buffer(int(offsets[-1] - offsets[0]) * id_bytes)
            ids = np.frombuffer(id_buffer, f"<u{id_bytes}").astype("<u4")
            if len(ids) != offsets[-1] - offsets[0]:
                raise OSError(f"{stem}.ids is shorter than its offsets say")
            yield (
                pa.array(documents["id"].copy(), mask=documents["is_null"].copy()),
                base_offset + offsets[:-1],
                np.diff(offsets),
                binary_array(ids, (offsets - offsets[0]) * ids.itemsize),
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-qualified URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), os.path.normpath(path)
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
