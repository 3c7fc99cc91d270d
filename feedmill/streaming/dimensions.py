"""Dimension lookups for stream enrichment, updated incrementally as new files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.feeds import FeedFormat
from feedmill.jobs.enrich import (
    Lookup,
    build_dimension_lookup,
    extract_dimension_records,
)
from feedmill.operators.lookups import unique_by_key
from feedmill.sources.appended import AppendTable
from feedmill.sources.lines import list_files, read_lines, read_listed_files
from feedmill.sources.quarantine import QUARANTINE_SCHEMA, rejected_lines
from feedmill.sources.versioned import VersionedTable


class IncrementalDimension:
    """A country or advertiser dimension that stores the latest record per ID in ``folder``.

    Files are tracked by name and processed once. Each update first records its new files in a
    ledger under the target table version, so an interrupted update resumes with the same files
    and quarantines their rejected lines exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        kind: str,
        feed: FeedFormat,
        folder: str,
        quarantine_folder: str,
    ):
        self._spark = spark
        self._source = source
        self._kind = kind
        self._feed = feed
        schema = extract_dimension_records(
            feed.parse(read_lines(spark, source), kind), kind
        ).schema
        self._records = VersionedTable(spark, f"{folder}/records", schema)
        self._ledger = AppendTable(spark, f"{folder}/ledger", "file_name string")
        self._rejects = AppendTable(spark, quarantine_folder, QUARANTINE_SCHEMA)
        self._lookup: Lookup | None = None

    def lookup(self) -> Lookup:
        """Return an up-to-date lookup, reusing the cached one if no new files have arrived."""
        while self._claim(version := self._records.version + 1):
            self._fold_in(self._ledger.read(version), version)
            self._lookup = None
        self._lookup = self._lookup or build_dimension_lookup(
            self._records.read(), self._kind
        )
        return self._lookup

    def _claim(self, version: int) -> bool:
        """Record any new files in the ledger and return whether ``version`` has files to process."""
        source_files_df = list_files(self._spark, self._source)
        new_files_df = source_files_df.join(self._ledger.read(), "file_name", "anti")
        if not new_files_df.isEmpty():
            self._ledger.append_once(version, lambda: new_files_df)
        return self._ledger.has(version)

    def _fold_in(self, files_df: DataFrame, version: int) -> None:
        kind = self._kind
        parsed_df = self._feed.parse(
            read_listed_files(self._spark, self._source, files_df), kind
        )
        self._rejects.append_once(version, lambda: rejected_lines(parsed_df))
        combined_df = self._records.read().unionByName(
            extract_dimension_records(parsed_df, kind)
        )
        self._records.replace(
            unique_by_key(combined_df, [f"{kind}_{kind}id"], latest_by="line_order")
        )
