"""Write records to directories and catalog tables without overwriting or deleting data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_csv
from pyspark.sql.types import StructType

from feedmill.functions.delimited import join_fields
from feedmill.functions.values import TIME_FORMAT, format_value
from feedmill.operators.records import column
from feedmill.sources.files import make_folder

DESTINATIONS = ("file", "table", "both")

# Nulls are omitted and empty strings are written, so the two remain distinguishable.
JSON_OPTIONS = {"timestampNTZFormat": TIME_FORMAT, "ignoreNullFields": "true"}

# Compress because every stage repeats the job's records and every record repeats its field names.
# Cap the file size because gzip is not splittable: each file is read by a single task.
STAGE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}

# Quotes are doubled rather than escaped with a backslash, and whitespace is preserved.
CSV_OPTIONS = {
    "timestampNTZFormat": TIME_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_text(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column to a new directory of UTF-8 text files."""
    lines.select("line").write.text(folder)


def write_jsonl(
    records: DataFrame, folder: str, append: bool = False, **options: str
) -> None:
    """Write records as JSON Lines. The directory must not exist unless ``append`` is set.

    Additional ``options`` are passed to the DataFrameWriter.
    """
    writer = records.write.mode("append" if append else "errorifexists")
    writer.options(**JSON_OPTIONS, **options).json(folder)


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with the given schema, failing fast on malformed records."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path, mode="FAILFAST")


def to_csv_lines(records: DataFrame, quoted: bool = True) -> DataFrame:
    """Serialize each record to a comma-separated ``line`` column.

    Quoted output is lossless: null becomes an empty field and an empty string becomes a pair of
    quotes. Without quoting, text is written verbatim.
    """
    if quoted:
        return records.select(to_csv(struct("*"), CSV_OPTIONS).alias("line"))
    fields = (
        format_value(column(field.name), field.dataType) for field in records.schema
    )
    return records.select(join_fields(fields).alias("line"))


def write_csv(records: DataFrame, folder: str, quoted: bool = True) -> None:
    """Write the output of ``to_csv_lines`` to a new directory, without a header."""
    write_text(to_csv_lines(records, quoted), folder)


def write_stages(
    spark: SparkSession, stages: Mapping[str, DataFrame], folder: str
) -> None:
    """Write a job's intermediate results as gzipped JSON Lines, one subdirectory per stage name."""
    writes = [
        partial(write_jsonl, df, f"{folder}/{name}", **STAGE_OPTIONS)
        for name, df in stages.items()
    ]
    write_concurrently(spark, writes)


def write_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], None]]
) -> None:
    """Run independent writes concurrently so that straggler tasks do not leave executors idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        for future in [pool.submit(inherit_job_group(write)) for write in writes]:
            future.result()


def append_table(records: DataFrame, table: str, location: str | None = None) -> None:
    """Create the catalog table if it is missing, then append by column name."""
    _ensure_table_and_align_columns(records, table, location).write.insertInto(table)


def table_folder(spark: SparkSession, table: str, location: str | None) -> str | None:
    """Return the storage location for a new table, or None to use the catalog default.

    Spark's default warehouse directory is local to one machine, so it is unsafe on a cluster.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local_default = warehouse_dir.startswith("file:") and warehouse_dir.endswith(
        "/spark-warehouse"
    )
    if (
        location is None
        and is_local_default
        and not spark.sparkContext.master.startswith("local")
    ):
        raise RuntimeError("give the table a location, or set spark.sql.warehouse.dir")
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if location is None and is_in_memory_catalog and "." not in table:
        # Without an explicit location, Spark rejects this directory if an earlier session wrote to it.
        location = f"{warehouse_dir}/{table.lower()}"
    return location and make_folder(spark, location)


def _ensure_table_and_align_columns(
    records: DataFrame, table: str, location: str | None
) -> DataFrame:
    """Create the table if it is missing and return the records in the table's column order.

    The table is created separately because ``saveAsTable`` would delete any existing data at the
    location that is not registered in this catalog.
    """
    spark = records.sparkSession
    if not spark.catalog.tableExists(table):
        path = table_folder(spark, table, location)
        spark.catalog.createTable(table, path, source="parquet", schema=records.schema)
    table_columns = spark.table(table).columns
    if table_columns == records.columns:
        return records
    if sorted(map(str.lower, table_columns)) != sorted(map(str.lower, records.columns)):
        raise ValueError(
            f"table {table} has the columns {table_columns}, not {records.columns}"
        )
    return records.select(*map(column, table_columns))


@dataclass(frozen=True)
class Outputs:
    """Destinations that a job appends to: a JSON Lines directory, a catalog table or both.

    The configuration is validated on construction, before the job reads or writes any data.
    """

    destination: str
    folder: str | None = None
    table: str | None = None
    table_location: str | None = None

    def __post_init__(self) -> None:
        if self.destination not in DESTINATIONS:
            raise ValueError(
                f"unknown destination {self.destination!r}; expected {DESTINATIONS}"
            )
        if self.to_files and not self.folder:
            raise ValueError(f"destination {self.destination!r} needs an output folder")
        if self.to_table and not self.table:
            raise ValueError(f"destination {self.destination!r} needs a table name")

    @property
    def to_files(self) -> bool:
        return self.destination != "table"

    @property
    def to_table(self) -> bool:
        return self.destination != "file"

    def write(self, records: DataFrame) -> None:
        """Append the records to each configured destination."""
        writes = []
        if self.to_table:
            aligned_df = _ensure_table_and_align_columns(
                records, self.table, self.table_location
            )
            writes.append(partial(aligned_df.write.insertInto, self.table))
        if self.to_files:
            writes.append(partial(write_jsonl, records, self.folder, append=True))
        write_concurrently(records.sparkSession, writes)
