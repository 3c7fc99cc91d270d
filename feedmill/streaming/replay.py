"""Replay stored tables as streams to backfill or test a streaming job.

Rows are replayed unchanged, batched by arrival time; rows with equal times share a batch.
The job is restarted for each batch, which also exercises checkpoint recovery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators.skew import shuffle_partitions
from feedmill.sources.files import reveal
from feedmill.sources.lines import stream_lines
from feedmill.sources.sinks import write_concurrently
from feedmill.streaming.sinks import await_all, state_settings
from feedmill.workspace import new_folder

DEFAULT_NUM_BATCHES = 3

_ROWS_PER_STATE_STORE = 2_000_000


def replay_tables(
    tables: Sequence[DataFrame],
    start_job: Callable[..., Sequence[StreamingQuery]],
    arrival: str = "landed_at",
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay the tables through ``start_job``, which receives one streaming DataFrame per table."""

    def start_queries(globs: Sequence[str]) -> Sequence[StreamingQuery]:
        readers = (
            table.sparkSession.readStream.schema(table.schema) for table in tables
        )
        return start_job(
            *(reader.parquet(glob) for reader, glob in zip(readers, globs))
        )

    _replay(tables, arrival, batches, start_queries)


def replay_files(
    lines: DataFrame,
    start_job: Callable[[DataFrame], Sequence[StreamingQuery]],
    pattern: str = "*",
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all files in a line table, streaming those that match ``pattern`` to ``start_job``.

    Batches are written as line tables, which preserves each line's file name, ID and exact text.
    """

    def start_queries(globs: Sequence[str]) -> Sequence[StreamingQuery]:
        return start_job(
            stream_lines(lines.sparkSession, f"{globs[0]}/*.parquet", pattern)
        )

    _replay([lines], "landed_at", batches, start_queries)


def _replay(
    tables: Sequence[DataFrame],
    arrival: str,
    batches: int,
    start_queries: Callable[[Sequence[str]], Sequence[StreamingQuery]],
) -> None:
    """Stage all batches concurrently, then publish and process them one at a time."""
    spark = tables[0].sparkSession
    arrival_times_df = reduce(
        DataFrame.union, (table.select(arrival) for table in tables)
    )
    row_count, batch_filters = _build_batch_filters(arrival_times_df, batches)
    folders = [new_folder(spark, "landing") for _ in tables]
    staging_writes = [
        partial(
            table.filter(batch_filter).write.parquet, f"{folder}/draft-{batch_index}"
        )
        for table, folder in zip(tables, folders)
        for batch_index, batch_filter in enumerate(batch_filters)
    ]
    write_concurrently(spark, staging_writes)

    # Each query start opens one state store per shuffle partition, regardless of data volume.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_STORE
    )
    num_partitions = min(target_partitions, shuffle_partitions(arrival_times_df))
    for batch_index in range(len(batch_filters)):
        for folder in folders:
            reveal(
                spark, f"{folder}/draft-{batch_index}", f"{folder}/landed-{batch_index}"
            )
        with state_settings(spark, num_partitions):
            queries = start_queries([f"{folder}/landed-*" for folder in folders])
        await_all(queries)


def _build_batch_filters(
    arrival_times_df: DataFrame, batches: int
) -> tuple[int, list[Column]]:
    """Return the row count and arrival-time filters that split rows into roughly equal batches."""
    if batches < 2:
        raise ValueError("a replay needs at least two batches")
    [arrival] = arrival_times_df.schema
    fractions = [batch_index / batches for batch_index in range(1, batches)]
    quantiles = percentile_approx(arrival.name, fractions, 100).cast("array<string>")
    row_count, boundaries = arrival_times_df.agg(count("*"), quantiles).first()

    batch_filters, above_lower_bound = [], lit(True)
    for boundary in boundaries or []:
        within_upper_bound = col(arrival.name) <= lit(boundary).cast(arrival.dataType)
        batch_filters.append(above_lower_bound & within_upper_bound)
        above_lower_bound = ~within_upper_bound
    return row_count, [*batch_filters, above_lower_bound]
