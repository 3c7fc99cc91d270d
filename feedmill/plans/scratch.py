"""Per-run scratch directories for plan outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from feedmill.sources.quarantine import Quarantine
from feedmill.sources.sinks import Outputs
from feedmill.workspace import new_folder


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir`` that holds all outputs of one run of a plan."""

    def __init__(self, spark: SparkSession, plan: str):
        self.folder = new_folder(spark, plan)
        self.quarantine = Quarantine(self.path("quarantine"))
        self._table_stem = f"{plan}_{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        """Return the path to ``name`` inside the scratch directory."""
        return f"{self.folder}/{name}"

    def outputs(self, destination: str = "table", name: str = "records") -> Outputs:
        """Return ``Outputs`` with a directory and catalog table unique to this run."""
        return Outputs(
            destination,
            folder=self.path(f"{name}_files"),
            table=f"{self._table_stem}_{name}",
            table_location=self.path(f"{name}_table"),
        )
