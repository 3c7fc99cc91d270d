"""Plans that convert files and tables to formats used by other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.jobs import catalogue, export, staff
from feedmill.operators import ordering
from feedmill.plans.scratch import ScratchDir
from feedmill.sources.schemas import impression_feed_schema
from feedmill.sources.warehouse import read_impressions, read_raw, table_path

PREVIEW_LINES = 22


def flatten_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the country catalogue to JSON lines with sequential IDs."""
    scratch = ScratchDir(spark, "flatten_to_jsonl")
    input_path = table_path(data_dir, "catalogue_lines")
    flat_df = catalogue.flatten_to_jsonl(
        spark, input_path, scratch.path("out"), scratch.quarantine
    )
    return flat_df.toDF(*map(str.lower, flat_df.columns))


def flatten_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the country catalogue to ASCII CSV with sequential IDs, skipping the first line."""
    scratch = ScratchDir(spark, "flatten_to_csv")
    input_path = table_path(data_dir, "catalogue_lines")
    return catalogue.flatten_to_csv(
        spark, input_path, scratch.path("out"), scratch.quarantine, skip=1
    )


def explode_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalogue line into one row per calling code, currency or language."""
    quarantine = ScratchDir(spark, "explode_catalogue").quarantine
    return catalogue.explode_catalogue(
        spark, table_path(data_dir, "catalogue_lines"), quarantine
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_LINES`` catalogue lines in file order."""
    lines_df = read_raw(spark, data_dir, "catalogue_lines")
    preview_df = ordering.head_rows(lines_df, ["line_id"], PREVIEW_LINES)
    return preview_df.select("row_index", "line_id", "file_name", "line")


def export_impressions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the impression table as CSV feed lines that round-trip losslessly."""
    output_dir = ScratchDir(spark, "export_impressions_csv").path("out")
    return export.export_csv(
        read_impressions(spark, data_dir), impression_feed_schema(), output_dir
    )


def redelimit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the advertiser files from comma-delimited to pipe-delimited."""
    output_dir = ScratchDir(spark, "redelimit").path("out")
    return export.redelimit_files(
        spark, table_path(data_dir, "advertiser_lines"), output_dir
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the employee header with all parsed employee lines."""
    output_dir = ScratchDir(spark, "union_all").path("out")
    return staff.add_header(spark, table_path(data_dir, "employee_lines"), output_dir)


def explode_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each employee line into one row per field."""
    return staff.explode_employee_fields(read_raw(spark, data_dir, "employee_lines"))
