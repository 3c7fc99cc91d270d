"""Infer a draft schema for a feed from its raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from feedmill.functions.delimited import split_quoted
from feedmill.functions.values import parse_value
from feedmill.operators.records import accepted, field_at, parse_lines
from feedmill.sources.schemas import TYPES

# Types to try, narrowest first. Fields that match none of them fall back to STRING.
CANDIDATE_TYPES = ("INTEGER", "FLOAT", "BOOLEAN", "DATE", "TIMESTAMP")


def propose_schema(
    lines: DataFrame, field_names: Sequence[str], one_in_n: int = 50
) -> DataFrame:
    """Infer each field's ``type`` and ``mode`` from quoted CSV lines, including short lines.

    A field gets the narrowest type for which at most ``1 / one_in_n`` of its non-empty values fail
    to parse. ``misfits`` counts those failures, whose lines a load would reject. A number with
    leading zeros indicates a code field, which stays STRING. A field is REQUIRED if every line has
    a value. Malformed lines and lines with too many fields are excluded, because a load rejects
    them under any schema.
    """
    value, filled = col("value"), col("filled")
    valid_records = accepted(parse_lines(lines, split_quoted, at_most=len(field_names)))
    padded_fields = array(*map(field_at, range(len(field_names))))
    values = valid_records.select(posexplode(padded_fields).alias("place", "value"))
    field_stats = values.groupBy("place").agg(
        count("*").alias("lines"),
        count_if(value != "").alias("filled"),
        bool_or(value.rlike(r"^-?0[0-9]+(\.[0-9]+)?\z")).alias("holds_codes"),
        *(
            count(parse_value(value, TYPES[dtype])).alias(dtype)
            for dtype in CANDIDATE_TYPES
        ),
    )

    candidates = [
        when(
            (filled > 0)
            & ~col("holds_codes")
            & ((filled - col(dtype)) * one_in_n <= filled),
            struct(lit(dtype).alias("type"), (filled - col(dtype)).alias("misfits")),
        )
        for dtype in CANDIDATE_TYPES
    ]
    best_match = coalesce(*candidates)
    return field_stats.select(
        (col("place") + 1).alias("field_no"),
        get(lit(list(field_names)), "place").alias("name"),
        coalesce(best_match["type"], lit("STRING")).alias("type"),
        when(filled == col("lines"), "REQUIRED").otherwise("NULLABLE").alias("mode"),
        filled,
        coalesce(best_match["misfits"], lit(0)).alias("misfits"),
    )
