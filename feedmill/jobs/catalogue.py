"""Flatten the country catalogue from JSON lines with array fields into tabular rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from feedmill.feeds import parse_catalogue
from feedmill.functions.delimited import join_fields, join_items, quote_field
from feedmill.functions.text import strip_non_ascii, zero_pad
from feedmill.layouts import CATALOGUE_ARRAYS, CATALOGUE_VALUES
from feedmill.operators.ordering import head_rows, row_index, skip_rows
from feedmill.sources.lines import line_order, read_lines
from feedmill.sources.quarantine import Quarantine
from feedmill.sources.sinks import read_jsonl, write_jsonl, write_text
from feedmill.workspace import materialize

# CSV output columns, in file order.
CSV_COLUMNS = (
    "alpha2",
    "alpha3",
    "currencies",
    "name",
    "languages",
    "status",
    "countryCallingCodes",
    "ioc",
    "id",
)

_ORDER = ["line_order"]


def flatten_to_jsonl(
    spark: SparkSession,
    source: str,
    folder: str,
    quarantine: Quarantine,
    limit: int | None = None,
) -> DataFrame:
    """Write the catalogue as flat JSON lines with sequential ids, and return the written rows.

    A rejected line still consumes an id. ``limit`` caps the number of input lines processed.
    """
    lines = _read_in_order(spark, source)
    indexed = (
        row_index(lines, _ORDER) if limit is None else head_rows(lines, _ORDER, limit)
    )
    flattened = _flatten(indexed, quarantine)
    write_jsonl(flattened, folder)
    return read_jsonl(spark, folder, flattened.schema)


def flatten_to_csv(
    spark: SparkSession, source: str, folder: str, quarantine: Quarantine, skip: int = 0
) -> DataFrame:
    """Write the catalogue as ASCII-only CSV without the emoji, and return ``(id, line)`` rows.

    The first ``skip`` lines are omitted but still consume ids.
    """
    flattened = _flatten(
        skip_rows(_read_in_order(spark, source), _ORDER, skip), quarantine
    )
    ascii_rows = flattened.select(
        *(strip_non_ascii(name).alias(name) for name in CSV_COLUMNS)
    )
    csv_line = join_fields(quote_field(col(name)) for name in CSV_COLUMNS)
    lines = ascii_rows.select("id", csv_line.alias("line"))
    write_text(lines, folder)
    return lines


def _read_in_order(spark: SparkSession, source: str) -> DataFrame:
    lines = read_lines(spark, source)
    return lines.withColumn("line_order", line_order(lines))


def _flatten(indexed: DataFrame, quarantine: Quarantine) -> DataFrame:
    # Row indexing needs a shuffle; materialize so the quarantine and the output share it.
    entries = quarantine.screen(materialize(parse_catalogue(indexed)))
    record = col("record")
    columns = {key: record[key] for key in CATALOGUE_VALUES}
    columns |= {key: join_items(record[key]) for key in CATALOGUE_ARRAYS}
    return entries.select(
        zero_pad("row_index").alias("id"),
        *(columns[key].alias(key) for key in sorted(columns)),
    )


def explode_catalogue(
    spark: SparkSession, source: str, quarantine: Quarantine
) -> DataFrame:
    """Build a bridge table with one row per calling code, currency and language of each line."""
    entries = quarantine.screen(parse_catalogue(read_lines(spark, source)))
    unpivoted = entries.select("line_id", "record.*").unpivot(
        ["line_id", "alpha2", "status"], list(CATALOGUE_ARRAYS), "attribute", "items"
    )
    return unpivoted.select("*", posexplode("items").alias("place", "item")).select(
        "line_id",
        "attribute",
        (col("place") + 1).alias("item_no"),
        "item",
        "alpha2",
        "status",
    )
