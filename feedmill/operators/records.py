"""Parse lines into records.

Parsing never drops a line. It adds ``fields`` and a rejection ``reason``, which is null for valid
lines and otherwise names the first failed validation rule. The caller then decides whether
invalid lines are filtered out (``accepted``), quarantined or treated as fatal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedmill.functions.delimited import has_fields, split_fields
from feedmill.functions.values import parse_value


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(_identifier(name))


def _identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a column's expression into every filter that references it.
    Wrapping the expression in a single-row generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def reject(df: DataFrame, *reasons: Column) -> DataFrame:
    """Set ``reason`` to the first non-null of ``reasons``, unless the row is already rejected."""
    existing_reasons = [col("reason")] if "reason" in df.columns else []
    return df.withColumn("reason", coalesce(*existing_reasons, *reasons))


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reason`` column."""
    return df.filter(col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection ``reason``."""
    return df.filter(col("reason").isNotNull())


def parse_lines(
    lines_df: DataFrame,
    splitter: Callable[[Column], Column],
    at_least: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Split each ``line`` into ``fields``, rejecting malformed lines and invalid field counts."""
    num_fields = size("fields")
    reason = when(col("fields").isNull(), "malformed").when(
        num_fields < at_least, "too_short"
    )
    if at_most is not None:
        reason = reason.when(num_fields > at_most, "too_long")
    return with_pushdown_barrier(lines_df, "fields", splitter(col("line"))).withColumn(
        "reason", reason
    )


def split_lines(lines_df: DataFrame, at_least: int, at_most: int) -> DataFrame:
    """Like ``parse_lines``, but split on every comma and compute ``reason`` without splitting.

    Queries that do not read ``fields``, such as the quarantine write, then skip the split.
    """
    too_short = ~has_fields("line", at_least)
    too_long = has_fields("line", at_most + 1)
    reason = when(too_short, "too_short").when(too_long, "too_long")
    return lines_df.withColumns({"fields": split_fields("line"), "reason": reason})


def field_at(position: int) -> Column:
    """Return the field at a zero-based position, or null if the line is too short."""
    return get("fields", position)


def name_fields(names: Sequence[str], prefix: str = "") -> list[Column]:
    """Map fields to named columns by position. Missing trailing fields are null."""
    if not names:
        raise ValueError("a record needs at least one field name")
    return [
        F.expr(f"get(fields, {position}) AS {_identifier(prefix + name)}")
        for position, name in enumerate(names)
    ]


def type_fields(
    parsed_df: DataFrame, schema: StructType, trim_values: bool = False
) -> DataFrame:
    """Add ``record``, a struct of the fields converted to the schema's types.

    Empty and missing fields become null, and extra fields are ignored. A row is rejected if a
    field cannot be parsed as its type or a required field is null. ``trim_values`` trims spaces
    around non-string values before parsing.
    """
    values, reasons = [], []
    for position, field in enumerate(schema):
        text = field_at(position)
        is_non_empty = text != ""
        is_null = col("record")[field.name].isNull()
        if field.dataType == StringType():
            value = when(is_non_empty, text)
        else:
            value = parse_value(trim(text) if trim_values else text, field.dataType)
            reasons.append(when(is_null & is_non_empty, f"bad_{field.name}"))
        if not field.nullable:
            reasons.append(when(is_null, f"missing_{field.name}"))
        values.append(value.alias(field.name))
    return reject(with_pushdown_barrier(parsed_df, "record", struct(*values)), *reasons)


def string_schema(names: Sequence[str], prefix: str = "") -> StructType:
    """Build a schema of nullable strings with prefixed, lowercase names."""
    return StructType(
        [StructField(prefix + name.lower(), StringType()) for name in names]
    )


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match a schema by name, ignoring case. Missing ones are null."""
    existing_cols = {name.lower() for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        name = _identifier(field.name)
        value = name if field.name.lower() in existing_cols else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {name}"

    return df.selectExpr(*map(build_cast_expr, schema))


def key_by(df: DataFrame, name: str) -> DataFrame:
    """Prepend a copy of the named column as ``key``, replacing any existing ``key`` column."""
    other_cols = [_identifier(col_name) for col_name in df.columns if col_name != "key"]
    return df.selectExpr(f"{_identifier(name)} AS key", *other_cols)


def explode_fields(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into ``(field, value)`` rows, dropping null values."""
    return df.unpivot(list(id_cols), None, "field", "value").filter(
        col("value").isNotNull()
    )
