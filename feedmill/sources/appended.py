"""Append-only Parquet tables partitioned by batch number."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.operators.records import conform_columns
from feedmill.sources.files import file_exists, list_names, reveal

BATCH_COLUMN = "batch_no"


class AppendTable:
    """An append-only table with one partition directory per batch, readable as plain Parquet.

    Each batch is written to a hidden staging directory and renamed when complete. The partition
    directory serves as the commit marker, so exactly-once appends need no growing commit log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return file_exists(self.spark, self._folder(batch_no))

    def append_once(self, batch_no: int, build_df: Callable[[], DataFrame]) -> None:
        """Idempotently append a batch, calling ``build_df`` only if it is not yet committed."""
        if not self.has(batch_no):
            staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
            build_df().select(*self.schema.names).write.parquet(staging_path)
            self.publish(staging_path, batch_no)

    def publish(self, staging_path: str, batch_no: int) -> None:
        """Commit a staged batch by renaming it to its partition directory."""
        reveal(self.spark, staging_path, self._folder(batch_no))

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Read one batch, or the whole table if ``batch_no`` is None."""
        path = self.path if batch_no is None else self._folder(batch_no)
        if not file_exists(self.spark, path):
            return conform_columns(self.spark.range(0).drop("id"), self.schema)
        return self.spark.read.schema(self.schema).parquet(path).drop(BATCH_COLUMN)

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_no}"


def last_batch(spark: SparkSession, path: str) -> int | None:
    """Return the highest batch number of the table at ``path``, or None if there are no batches."""
    parts = (name.partition("=") for name in list_names(spark, path))
    return max(
        (int(batch_no) for name, _, batch_no in parts if name == BATCH_COLUMN),
        default=None,
    )
