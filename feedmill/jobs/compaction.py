"""Compact the small files left by appended loads into fewer, larger files."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_name,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    xxhash64,
)

from feedmill.operators.checksums import ROW_HASH, observe_checksum, require_same_rows
from feedmill.sources.versioned import VersionedTable

MAX_ROWS_PER_FILE = 500_000


def compact(table: VersionedTable, max_rows: int = MAX_ROWS_PER_FILE) -> list[str]:
    """Rewrite the partitions with an oversized file or too many files, and return their names.

    A partition may have up to ``1 + 2 * row_count // max_rows`` files. Its rows are hashed across
    ``ceil(row_count / max_rows)`` writer tasks, which stays within that limit regardless of skew.
    The new files are published atomically, after verifying that they contain the same rows.
    """
    if max_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    partition = table.partition_by.cast("string")
    files = table.read().select(
        partition.alias("name"), input_file_name().alias("file")
    )
    file_row_counts = files.groupBy("name", "file").count().groupBy("name")
    partition_stats = file_row_counts.agg(
        F.sum("count"), count("*"), F.max("count")
    ).collect()
    writer_counts = {
        name: math.ceil(row_count / max_rows)
        for name, row_count, file_count, largest_file_rows in partition_stats
        if largest_file_rows > max_rows or file_count > 1 + 2 * row_count // max_rows
    }
    if writer_counts:
        existing = table.read(writer_counts)
        hashed, checksum = observe_checksum(existing)
        writer_count_map = map_from_arrays(
            lit(list(writer_counts)), lit(list(writer_counts.values()))
        )
        writer_id = pmod(
            xxhash64(spark_partition_id(), ROW_HASH), writer_count_map[partition]
        )
        salted = hashed.withColumn("_writer", writer_id)
        staged = table.stage(
            salted.repartition(sum(writer_counts.values()), partition, "_writer"),
            max_rows,
        )
        require_same_rows(existing, staged.rows, "the compacted files", checksum)
        table.publish([staged], replacing=writer_counts)
    return sorted(writer_counts)
