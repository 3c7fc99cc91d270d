"""Read raw text as rows of ``(line_id, file_name, landed_at, line)``.

Text files and *line tables*, which store the same four columns in Parquet, are interchangeable: a
``source`` is a line table if it ends in ``.parquet``, and otherwise a text file, directory or
glob. ``line_id`` identifies a line, and ``line_order`` sorts lines by file and position in the file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    replace,
    shiftrightunsigned,
    struct,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from feedmill.functions.text import matches_glob
from feedmill.functions.times import from_instant
from feedmill.operators.joins import JoinSide
from feedmill.operators.ordering import row_index_in_partition

LINE_SCHEMA = "line_id bigint, file_name string, landed_at timestamp_ntz, line string"
LINE_COLUMNS = ("line_id", "file_name", "landed_at", "line")

_NameFilter = Callable[[Column], Column]


def read_lines(spark: SparkSession, source: str, pattern: str = "*") -> DataFrame:
    """Read all lines, including headers, from the files whose names match ``pattern``."""
    return _read(spark, source, lambda name: matches_glob(name, pattern))


def read_listed_files(
    spark: SparkSession, source: str, files_df: DataFrame
) -> DataFrame:
    """Read lines from the files listed in the ``file_name`` column of ``files_df``.

    Files outside the min/max range of those names are pruned. If names contain a timestamp, the
    cost of reading the latest files therefore does not grow with the size of the source.
    """
    file_names = JoinSide(files_df.select("file_name"))
    min_name, max_name = file_names.rows.agg(
        F.min("file_name"), F.max("file_name")
    ).first()
    pruned_df = _read(spark, source, lambda name: name.between(min_name, max_name))
    return file_names.join_to(pruned_df, ["file_name"], "semi").select(
        *pruned_df.columns
    )


def list_files(spark: SparkSession, source: str, pattern: str = "*") -> DataFrame:
    """List each matching ``file_name`` with its latest ``landed_at``, without reading line text."""
    if _is_line_table(source):
        source_df = read_line_table(spark, source)
    else:
        source_df = (
            spark.read.format("binaryFile")
            .load(source)
            .select(*_file_metadata_columns())
        )
    matching_df = source_df.filter(matches_glob("file_name", pattern))
    return matching_df.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table, such as a quarantine directory."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def line_order(lines: DataFrame) -> Column:
    """Return the ``line_order`` sort key. Line tables use ``line_id``, which is already ordered."""
    return col("line_order" if "line_order" in lines.columns else "line_id").alias(
        "line_order"
    )


def stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits each micro-batch to about ``batch_bytes``, if set."""
    return spark.readStream.options(
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {})
    )


def stream_lines(
    spark: SparkSession, source: str, pattern: str = "*", batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from matching files as they arrive, reading each file once.

    A stream cannot assign row numbers, so text files use ``xxhash64(file_name, line)`` as the ID.
    """
    reader = stream_reader(spark, batch_bytes)
    if _is_line_table(source):
        lines = reader.schema(LINE_SCHEMA).parquet(source)
    else:
        text_df = reader.text(source).select(
            *_file_metadata_columns(), col("value").alias("line")
        )
        lines = text_df.select(xxhash64("file_name", "line").alias("line_id"), "*")
    return lines.filter(matches_glob("file_name", pattern))


def create_fields_df(spark: SparkSession, rows: Sequence[Sequence[str]]) -> DataFrame:
    """Create a DataFrame of ``fields`` arrays from a few in-memory records, such as a header."""
    records = lit([list(row) for row in rows]).cast("array<array<string>>")
    return spark.range(0, 1, numPartitions=1).select(explode(records).alias("fields"))


def _is_line_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _file_metadata_columns() -> list[Column]:
    """Return columns for the source file's name and its modification time in UTC."""
    # Spark URI-encodes the name. Escape plus signs so that url_decode does not turn them into spaces.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    modified_at = from_instant(col("_metadata.file_modification_time"))
    return [url_decode(encoded_name).alias("file_name"), modified_at.alias("landed_at")]


def _read(spark: SparkSession, source: str, name_filter: _NameFilter) -> DataFrame:
    if _is_line_table(source):
        return read_line_table(spark, source).filter(name_filter(col("file_name")))
    file_name, _ = _file_metadata_columns()
    return _read_text_splits(spark, source, name_filter(file_name))


def _read_text_splits(spark: SparkSession, path: str, file_filter: Column) -> DataFrame:
    """Read text files in parallel splits, assigning line IDs independently in each split.

    IDs within a split increment from a 62-bit hash of its file path and start offset.
    """
    split_key = "_metadata.file_path", "_metadata.file_block_start"
    return (
        spark.read.text(path)
        .filter(file_filter)
        .select(
            (
                shiftrightunsigned(xxhash64(*split_key), 2) + row_index_in_partition()
            ).alias("line_id"),
            *_file_metadata_columns(),
            col("value").alias("line"),
            struct(*split_key, row_index_in_partition().alias("row")).alias(
                "line_order"
            ),
        )
    )
