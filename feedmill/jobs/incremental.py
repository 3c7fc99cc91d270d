"""Scheduled incremental load that processes each impression file exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from feedmill.feeds import parse_source_lines
from feedmill.functions.times import time_literal
from feedmill.layouts import IMPRESSION_FIELDS, IMPRESSION_FILE_PATTERN
from feedmill.operators.records import accepted, name_fields, string_schema
from feedmill.sources.appended import AppendTable, last_batch
from feedmill.sources.lines import list_files, read_listed_files
from feedmill.sources.quarantine import QUARANTINE_SCHEMA, rejected_lines


class FileLoader:
    """Incremental loader with ``records``, ``quarantine`` and ``ledger`` tables in one folder.

    A run first claims its files in the ledger and then commits their rows to each table under
    its run number. An interrupted run resumes from that claim, so files that land in the
    meantime cannot change what it loads. Files are identified by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        pattern: str = IMPRESSION_FILE_PATTERN,
    ):
        self._spark = spark
        self._source = source
        self._pattern = pattern
        record_schema = string_schema([*IMPRESSION_FIELDS, "file_name"])
        self.records = AppendTable(spark, f"{folder}/records", record_schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.ledger = AppendTable(
            spark, f"{folder}/ledger", "file_name string, run_no int"
        )

    def run(self, landed_before: dt.datetime | None = None) -> None:
        """Resume the interrupted run if there is one; otherwise load the new files."""
        if self.is_idle():
            self.claim(landed_before)
        parsed = self.parse_claimed()
        self.load_records(parsed)
        self.load_rejects(parsed)

    def is_idle(self) -> bool:
        """Return whether every claimed file has been loaded."""
        return (
            _get_last_run_id(self.records)
            == _get_last_run_id(self.quarantine)
            == _get_last_run_id(self.ledger)
        )

    def claim(self, landed_before: dt.datetime | None = None) -> None:
        """Start the next run by recording the unclaimed files in the ledger."""
        if not self.is_idle():
            raise RuntimeError(
                f"run {_get_last_run_id(self.ledger)} must be finished first"
            )
        files = list_files(self._spark, self._source, self._pattern)
        if landed_before:
            files = files.filter(col("landed_at") < time_literal(landed_before))
        run_no = _get_last_run_id(self.ledger) + 1
        new_files = files.join(self.ledger.read(), "file_name", "anti")
        self.ledger.append_once(
            run_no, lambda: new_files.withColumn("run_no", lit(run_no))
        )

    def parse_claimed(self) -> DataFrame:
        """Read and parse the files claimed by the latest run."""
        files = self.ledger.read(_get_last_run_id(self.ledger))
        return parse_source_lines(
            read_listed_files(self._spark, self._source, files), "impression"
        )

    def load_records(self, parsed: DataFrame) -> None:
        """Idempotently append the accepted lines of the claimed files."""
        records = accepted(parsed).select(*name_fields(IMPRESSION_FIELDS), "file_name")
        self._commit_once(self.records, records)

    def load_rejects(self, parsed: DataFrame) -> None:
        """Idempotently quarantine the rejected lines of the claimed files."""
        self._commit_once(self.quarantine, rejected_lines(parsed).hint("rebalance"))

    def report(self) -> DataFrame:
        """Return the run number and loaded and rejected row counts for each file in the ledger."""
        report = self.ledger.read()
        for table, count_column in (
            (self.records, "loaded_rows"),
            (self.quarantine, "rejected_rows"),
        ):
            counts = (
                table.read().groupBy("file_name").agg(count("*").alias(count_column))
            )
            report = report.join(counts, "file_name", "left").fillna(0, [count_column])
        return report

    def _commit_once(self, table: AppendTable, rows: DataFrame) -> None:
        table.append_once(_get_last_run_id(self.ledger), lambda: rows)


def _get_last_run_id(table: AppendTable) -> int:
    return last_batch(table.spark, table.path) or 0


def load_new_files(
    spark: SparkSession,
    source: str,
    folder: str,
    pattern: str = IMPRESSION_FILE_PATTERN,
    landed_before: dt.datetime | None = None,
) -> None:
    """Load the matching impression files that no earlier run has loaded. Safe to rerun.

    Files that landed at or after ``landed_before`` are left for a later run.
    """
    FileLoader(spark, source, folder, pattern).run(landed_before)
