"""Helpers for starting streaming queries, and sinks that apply each micro-batch exactly once.

Every ``start_*`` function takes ``every``: a trigger interval such as ``"1 minute"`` to keep
running, or None to process the available data and stop. Each query's checkpoint is stored inside
its output directory so that the two stay in sync.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill.operators.lookups import unique_by_key
from feedmill.session import settings, get_unset_defaults
from feedmill.sources.appended import BATCH_COLUMN, AppendTable, last_batch
from feedmill.sources.versioned import VersionedTable, open_table
from feedmill.workspace import materialize

# Use RocksDB to keep state on disk: Spark's default state store holds it all on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Optional boolean column that marks a key as deleted in a keyed table.
TOMBSTONE_COLUMN = "retracted"

_QUERY_START_LOCK = threading.RLock()


@contextmanager
def state_settings(
    spark: SparkSession, partitions: int | None = None
) -> Iterator[None]:
    """Temporarily apply state store settings for queries started inside this context.

    A streaming query copies the session configuration when it starts.
    """
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    )
    with _QUERY_START_LOCK, settings(
        spark, get_unset_defaults(spark, STATE_STORE_DEFAULTS) | partition_conf
    ):
        yield


def create_stream_writer(
    stream_df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer with its checkpoint location and trigger configured."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def start_append(
    stream_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet directory. Spark's metadata log hides uncommitted files."""
    with state_settings(stream_df.sparkSession):
        return (
            create_stream_writer(stream_df, f"{folder}/_checkpoint", every)
            .format("parquet")
            .start(folder)
        )


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    writer = create_stream_writer(stream_df, f"{folder}/_checkpoint", every)
    with state_settings(stream_df.sparkSession):
        return writer.outputMode("update").foreachBatch(process_batch).start()


def start_with_running_counts(
    stream_df: DataFrame,
    key: str,
    table: AppendTable,
    transform_batch: Callable[[DataFrame, DataFrame], DataFrame],
    every: str | None = None,
    min_total: int = 1,
) -> StreamingQuery:
    """Append ``transform_batch(batch_df, totals_df)`` to a table for each micro-batch.

    ``totals_df`` holds each non-null key in the batch with its running row count, ``total``.
    It is a streaming aggregate whose updates are unioned with the batch, so the cost per batch does
    not grow with history, and hot keys are partially aggregated before the shuffle. Keys still
    below ``min_total`` are counted but excluded from ``totals_df``.
    """
    total = col("total")
    totals_df = (
        stream_df.dropna(subset=[key]).groupBy(key).agg(count("*").alias("total"))
    )

    def process_batch(combined_df: DataFrame, batch_id: int) -> None:
        # Executing the batch commits the aggregation state, so replayed batches must run too.
        materialized_df = materialize(combined_df)
        batch_df = materialized_df.filter(total.isNull()).drop("total")
        updated_totals_df = materialized_df.filter(total.isNotNull()).select(
            key, "total"
        )
        table.append_once(
            batch_id, lambda: transform_batch(batch_df, updated_totals_df)
        )

    with_totals_df = stream_df.unionByName(
        totals_df.filter(total >= min_total), allowMissingColumns=True
    )
    return start_foreach_batch(with_totals_df, table.path, process_batch, every)


class KeyedTable:
    """A merge-on-read table that stores a streaming aggregate with one row per key.

    Each upsert appends only the changed rows, and readers select the latest record per key. A
    partition is compacted once it reaches ``compact_after`` appends. ``partition_by`` must depend
    only on the keys. Columns prefixed with an underscore are internal and appear only in the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Column | None = None,
        compact_after: int = 32,
    ):
        self.log = VersionedTable(
            spark, path, f"{schema}, batch_id bigint", partition_by
        )
        self._keys = keys
        self._compact_after = compact_after

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the latest record per key from the whole table or the given partitions."""
        return self.resolve(self.log.read(partitions))

    def resolve(self, log_df: DataFrame) -> DataFrame:
        """Return the current rows in a subset of ``log``, which must include its keys' latest records."""
        return _drop_internal_columns(_get_latest_records(log_df, self._keys))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self.log.notes().get("batch_id", -1)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows. Replays write the same rows again and are idempotent.

        Do not skip a replayed batch: executing it is what commits the aggregation state.
        """
        batch_df = changes_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        self.log.commit(
            batch_df, notes={"keys": list(self._keys), "batch_id": batch_id}
        )
        appends = self.log.partitions()
        if to_compact := [
            name for name in appends if len(appends[name]) >= self._compact_after
        ]:
            self.log.commit(
                _get_latest_records(self.log.read(to_compact), self._keys),
                replacing=to_compact,
            )

    def start(
        self, aggregate_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the streaming aggregate into this table."""
        return start_foreach_batch(aggregate_df, self.log.path, self.upsert, every)


def read_table_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of an append-only, versioned or keyed table written by any job."""
    if last_batch(spark, path) is not None:
        return spark.read.parquet(path).drop(BATCH_COLUMN)
    table = open_table(spark, path)
    if keys := table.notes().get("keys"):
        return _drop_internal_columns(_get_latest_records(table.read(), keys))
    return table.read()


def _get_latest_records(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_df = unique_by_key(log_df, keys, latest_by="batch_id")
    return (
        latest_df.filter(~col(TOMBSTONE_COLUMN))
        if TOMBSTONE_COLUMN in log_df.columns
        else latest_df
    )


def _drop_internal_columns(log_df: DataFrame) -> DataFrame:
    return log_df.drop(
        "batch_id",
        TOMBSTONE_COLUMN,
        *(name for name in log_df.columns if name[0] == "_"),
    )
