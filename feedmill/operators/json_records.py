"""Parse JSON lines into records, using the same ``reason`` convention as delimited lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedmill.operators.records import with_pushdown_barrier

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_KEY = "_end_of_line"


def parse_json_lines(
    lines_df: DataFrame,
    value_keys: Sequence[str],
    array_keys: Sequence[str],
    required_strings: Sequence[str] = (),
) -> DataFrame:
    """Parse each line into a ``record`` struct of the declared keys and a rejection ``reason``.

    A line must be exactly one JSON object. Each key in ``array_keys`` must hold an array of
    strings. Keys in ``value_keys`` are optional and accept any type unless listed in
    ``required_strings``; non-string values are read as compact JSON text. Other keys are ignored.

    Spark's typed reader silently coerces numbers to strings, so validated keys are read as
    variants, which preserve their JSON types.
    """
    validated_keys = {*required_strings, *array_keys}
    fields = [
        StructField(key, VariantType() if key in validated_keys else StringType())
        for key in (*value_keys, *array_keys)
    ]
    parsed = col("_object")
    reason = when(parsed.isNull(), "not_a_json_object")
    for key in required_strings:
        reason = reason.when(~_is_string(parsed[key]), f"bad_{key}")
    for key in array_keys:
        all_strings = forall(parsed[key].try_cast("array<variant>"), _is_string)
        reason = reason.when(~all_strings.eqNullSafe(True), f"bad_{key}")

    record = struct(
        *(parsed[key].try_cast("string").alias(key) for key in value_keys),
        *(parsed[key].try_cast("array<string>").alias(key) for key in array_keys),
    )
    parsed_df = _with_object(lines_df, fields)
    return parsed_df.withColumns({"reason": reason, "record": record}).drop("_object")


def _with_object(lines_df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add ``_object``: a struct of the fields, or null unless the line is exactly one JSON object.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, the line is
    wrapped in an array with an end marker, which must parse as the second element.
    """
    end_marker = xxhash64("line")
    wrapped = concat(lit("["), "line", lit(f',{{"{_END_KEY}":'), end_marker, lit("}]"))
    schema = ArrayType(StructType([*fields, StructField(_END_KEY, LongType())]))
    parsed_df = with_pushdown_barrier(
        lines_df, "_items", from_json(wrapped, schema, _STANDARD_JSON)
    )
    has_marker = get("_items", 1)[_END_KEY] == end_marker
    return parsed_df.withColumn("_object", when(has_marker, get("_items", 0))).drop(
        "_items"
    )


def _is_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")
