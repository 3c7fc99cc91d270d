"""Export delimited text for downstream systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedmill.functions.delimited import count_fields, redelimit
from feedmill.sources.files import create_file, read_file
from feedmill.sources.lines import read_lines
from feedmill.sources.schemas import parse_schema, schema_to_json
from feedmill.sources.sinks import CSV_OPTIONS, to_csv_lines, write_text

SCHEMA_FILE = "_schema.json"


def export_csv(records: DataFrame, schema: StructType, folder: str) -> DataFrame:
    """Write the schema's columns as lossless CSV with a schema file, and return the lines."""
    lines = to_csv_lines(records.select(*schema.names))
    write_text(lines, folder)
    create_file(records.sparkSession, f"{folder}/{SCHEMA_FILE}", schema_to_json(schema))
    return lines


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of an ``export_csv`` folder back losslessly."""
    schema = parse_schema(read_file(spark, f"{folder}/{SCHEMA_FILE}"))
    reader = spark.read.options(**CSV_OPTIONS)
    # By default Spark reads even a quoted '' as null; a unique nullValue sentinel prevents that.
    return reader.csv(
        folder, schema, multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex
    )


def redelimit_files(
    spark: SparkSession, source: str, folder: str, separator: str = "|"
) -> DataFrame:
    """Replace every comma with ``separator``, then write and return the lines.

    A line is ``reversible`` if it did not already contain the new separator.
    """
    redelimited = read_lines(spark, source).select(
        "line_id",
        redelimit("line", new=separator).alias("line"),
        count_fields("line").alias("field_count"),
        (~col("line").contains(separator)).alias("reversible"),
    )
    write_text(redelimited, folder)
    return redelimited
