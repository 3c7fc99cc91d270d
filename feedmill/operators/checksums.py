"""Checksums to verify that a rewrite preserved every row, without shuffling the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from feedmill.operators.records import column

ROW_HASH = "_row_hash"


class ChecksumMismatchError(RuntimeError):
    """Raised when the checksum of a job's output does not match that of its input."""


def observe_checksum(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` with ``ROW_HASH`` and a checksum observation populated by its first action."""
    observation = Observation()
    return _with_row_hash(df).observe(observation, *_checksum_aggregates()), observation


def require_same_rows(
    expected: DataFrame,
    actual: DataFrame,
    label: str,
    observation: Observation | None = None,
) -> None:
    """Raise unless both DataFrames have the same rows, including duplicates.

    Rows are compared by a sum of 64-bit hashes. A matching ``observation`` from a job that read all
    of ``expected`` saves a scan. On a mismatch the checksum is recomputed, because a retried stage
    can observe rows twice.
    """
    actual_checksum = _compute_checksum(actual.select(*map(column, expected.columns)))
    if observation and observation.get == actual_checksum.asDict():
        return
    expected_checksum = _compute_checksum(expected)
    if expected_checksum != actual_checksum:
        raise ChecksumMismatchError(
            f"the {actual_checksum[0]} rows of {label} differ from the {expected_checksum[0]} read"
        )


def _compute_checksum(df: DataFrame) -> Row:
    return _with_row_hash(df).agg(*_checksum_aggregates()).first()


def _with_row_hash(df: DataFrame) -> DataFrame:
    cols = [column(name) for name in df.columns]
    # xxhash64 skips nulls, so include null flags to detect a value that moved into a null column.
    return df.withColumn(ROW_HASH, xxhash64(*cols, *(col.isNull() for col in cols)))


def _checksum_aggregates() -> list[Column]:
    hash_sum = F.sum(F.col(ROW_HASH).cast("decimal(28,0)"))
    return [count(lit(1)).alias("rows"), hash_sum.alias("hashes")]
