"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.operators.records import conform_columns
from feedmill.sources.files import create_file, file_exists, list_names, read_file

_PARTITION = "part"
_FILE_GROUP = "file_group"
_WHOLE_TABLE = "all"


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written, one directory per partition, but not yet committed."""

    folders: Mapping[str, str]
    rows: DataFrame


class VersionedTable:
    """A Parquet table with a small manifest per version that lists the active data directories.

    Overwriting Parquet in place loses data if the job fails between the delete and the write.
    Instead, each change is written to a new subdirectory and becomes visible only when the next
    manifest is created, so an interrupted job leaves the table unchanged. Files are never modified
    or deleted. Concurrent writers are not supported.

    ``partition_by`` must be a non-null, low-cardinality expression, such as a date. Partitions are
    named after its string value and can be read and replaced individually.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._version: int | None = None

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        if self._version is None:
            self._version = _latest_version(self.spark, self.path)
        while file_exists(self.spark, _manifest_path(self.path, self._version + 1)):
            self._version += 1
        return self._version

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, such as which loads have been applied."""
        return self._manifest(self.version)["notes"]

    def partitions(self) -> dict[str, list[str]]:
        """Return a mapping from partition name to its active data directories."""
        return self._manifest(self.version)["folders"]

    def unused_folders(self) -> list[str]:
        """List unreferenced data paths: replaced, or staged by an interrupted or running job."""
        active_dirs = {
            folder for folders in self.partitions().values() for folder in folders
        }
        data_dirs = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("data-")
        ]
        all_dirs = [
            folder
            for data_dir in data_dirs
            for folder in self._split(data_dir).values() or [data_dir]
        ]
        return [
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        active_dirs = self.partitions()
        selected = active_dirs if partitions is None else set(partitions)
        return self._read(
            folder for name in selected for folder in active_dirs.get(name, [])
        )

    def commit(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing``, append ``df`` and record ``notes``."""
        self.publish([self.stage(df)], replacing, notes)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the contents of the table with ``df``."""
        self.commit(df, self.partitions())

    def stage(
        self,
        df: DataFrame,
        max_rows_per_file: int | None = None,
        files_by: Column | None = None,
    ) -> StagedWrite:
        """Write data files without making them visible to readers (first phase of a commit).

        Each ``files_by`` value is written to its own subdirectory within its partition.
        """
        data_dir = f"data-{uuid.uuid4().hex}"
        records = df.select(*self.schema.names)
        options = {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        partition_exprs = {_PARTITION: self.partition_by, _FILE_GROUP: files_by}
        partition_cols = {
            name: expr for name, expr in partition_exprs.items() if expr is not None
        }
        writer = (
            records.withColumns(partition_cols)
            .write.options(**options)
            .partitionBy(*partition_cols)
        )
        writer.parquet(f"{self.path}/{data_dir}")
        folders = (
            {_WHOLE_TABLE: data_dir}
            if self.partition_by is None
            else self._split(data_dir)
        )
        return StagedWrite(folders, self._read(folders.values()))

    def publish(
        self,
        staged_writes: Iterable[StagedWrite],
        replacing: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Write the manifest that makes the changes visible (second phase of a commit)."""
        version = self.version
        manifest = self._manifest(version)
        for name in replacing:
            manifest["folders"].pop(name, None)
        for staged in staged_writes:
            for name, folder in staged.folders.items():
                manifest["folders"].setdefault(name, []).append(folder)
        manifest["notes"].update(notes or {})
        manifest["schema"] = self.schema.jsonValue()
        create_file(
            self.spark, _manifest_path(self.path, version + 1), json.dumps(manifest)
        )

    def _split(self, data_dir: str) -> dict[str, str]:
        """Map each partition written under ``data_dir`` to its subdirectory."""
        return {
            unquote(name.removeprefix(f"{_PARTITION}=")): f"{data_dir}/{name}"
            for name in list_names(self.spark, f"{self.path}/{data_dir}")
            if name.startswith(f"{_PARTITION}=")
        }

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return conform_columns(self.spark.range(0).drop("id"), self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _manifest(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"folders": {}, "notes": {}}
        return json.loads(read_file(self.spark, _manifest_path(self.path, version)))


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open an existing table for reading, using the schema from its latest manifest."""
    version = _latest_version(spark, path)
    if version == 0:
        raise FileNotFoundError(f"no table has been committed at {path}")
    manifest = json.loads(read_file(spark, _manifest_path(path, version)))
    return VersionedTable(spark, path, StructType.fromJson(manifest["schema"]))


def _latest_version(spark: SparkSession, path: str) -> int:
    names = [
        name
        for name in list_names(spark, f"{path}/_versions")
        if name.endswith(".json")
    ]
    return max((int(name.removesuffix(".json")) for name in names), default=0)


def _manifest_path(path: str, version: int) -> str:
    return f"{path}/_versions/{version:08d}.json"
