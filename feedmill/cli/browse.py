"""Commands for inspecting plans, stored tables, quarantined records and schemas."""

from __future__ import annotations

import inspect
import json

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.registry import Plan, all_plans
from feedmill.reports import schemas
from feedmill.reports.feed_quality import quarantine_report
from feedmill.sources.lines import read_lines
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.schemas import load_schema, schema_to_json
from feedmill.sources.versioned import open_table
from feedmill.streaming.sinks import read_table_snapshot


def list_plans() -> None:
    """List the registered plans and their descriptions."""
    for name, plan in all_plans().items():
        print(f"{name}: {inspect.getdoc(plan)}")


def run_plan(
    spark: SparkSession, plan: Plan, data_dir: str, folder: str | None = None
) -> None:
    """Run a plan on a warehouse folder and preview the result or write it to a new folder."""
    _write_or_show(plan(spark, data_dir), folder)


def read_table(
    spark: SparkSession, table_folder: str, folder: str | None = None
) -> None:
    """Preview a stored table, or export it to a new folder as plain Parquet."""
    _write_or_show(read_table_snapshot(spark, table_folder), folder)


def list_unused(spark: SparkSession, table_folder: str) -> None:
    """List a stored table's unreferenced folders. Run only while no job is using the table."""
    for path in open_table(spark, table_folder).unused_folders():
        print(path)


def show_quarantine(
    spark: SparkSession, quarantine_folder: str, folder: str | None = None
) -> None:
    """Show a report of rejected lines by file and reason, or write it to a new folder."""
    _write_or_show(quarantine_report(Quarantine(quarantine_folder).read(spark)), folder)


def show_schema(spark: SparkSession, schema: str) -> None:
    """Validate a schema and print each field's name, type and mode as a JSON schema file."""
    print(schema_to_json(load_schema(spark, schema)))


def propose_schema(spark: SparkSession, source: str, names: str) -> None:
    """Infer a CSV feed's schema, given its comma-separated field names, and print it as JSON."""
    schema_df = schemas.propose_schema(read_lines(spark, source), names.split(","))
    fields = schema_df.orderBy("field_no").select("name", "type", "mode").collect()
    print(json.dumps([field.asDict() for field in fields], indent=2))


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show()
