"""Quarantine storage for rejected lines, so that loads never drop data silently."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.records import accepted, rejected
from feedmill.sources.lines import LINE_COLUMNS, LINE_SCHEMA

QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string"


class RejectedLineError(ValueError):
    """Raised when a line fails validation in strict mode."""


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, projected to the quarantine schema."""
    return rejected(checked).select(*LINE_COLUMNS, "reason")


@dataclass(frozen=True)
class Quarantine:
    """A line table of rejected lines and their rejection reasons, which can be reprocessed later.

    Writes are append-only and not idempotent: rerunning a job appends its rejected lines again.
    """

    folder: str
    strict: bool = False

    def screen(self, checked: DataFrame) -> DataFrame:
        """Quarantine the rejected lines and return the valid ones."""
        self.set_aside(checked)
        return accepted(checked)

    def set_aside(self, *checked: DataFrame) -> None:
        """Append the rejected lines of a job's inputs to the quarantine.

        In strict mode, any rejected line then fails the job before it writes any output.
        """
        rejected_df = reduce(DataFrame.union, map(rejected_lines, checked))
        sample_row = rejected_df.first() if self.strict else None
        if self.strict and not sample_row:
            rejected_df = rejected_df.limit(0)
        # Rebalance to avoid writing one small file per input split.
        rejected_df.hint("rebalance").write.mode("append").parquet(self.folder)
        if sample_row:
            raise RejectedLineError(
                f"{sample_row.reason} in {sample_row.file_name}; all rejected lines are in {self.folder}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all quarantined lines."""
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self.folder)
