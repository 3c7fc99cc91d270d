"""Archive landed files unchanged, under a name built from a stem and a timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from feedmill.functions.values import format_time
from feedmill.operators.joins import join_unique
from feedmill.sources.lines import read_lines

ARCHIVE_STEM = "impression.data"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"

_COLUMNS = ("line_id", "file_name", "archive_name", "line")
_SCHEMA = "line_id bigint, file_name string, line string, archive_name string"


def archive_batch(
    spark: SparkSession, source: str, folder: str, stem: str = ARCHIVE_STEM
) -> None:
    """Append each file to the archive, timestamped with its latest ``landed_at``.

    Files with the same timestamp share a partition. The source files are left in place.
    """
    lines = read_lines(spark, source)
    archive_name = concat(
        lit(f"{stem}."), format_time(F.max("landed_at"), TIMESTAMP_FORMAT)
    )
    archive_names = lines.groupBy("file_name").agg(archive_name.alias("archive_name"))
    archive_rows = join_unique(lines, archive_names, ["file_name"]).select(*_COLUMNS)
    # No shuffle needed: a file's lines are contiguous, so each task writes only a few partitions.
    archive_rows.write.mode("append").partitionBy("archive_name").parquet(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived lines. Filtering on ``archive_name`` enables partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(folder).select(*_COLUMNS)
