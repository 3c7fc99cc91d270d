"""Parse and serialize schema definitions: ``name:TYPE`` lists and JSON schema files."""

from __future__ import annotations

import json
import re
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from feedmill.sources.files import read_file

# Supported type names and their Spark data types.
TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
}
MODES = ("NULLABLE", "REQUIRED")

_FIELD_LIST = re.compile(r"\s*[\w.]+\s*:\s*\w+\s*(,\s*[\w.]+\s*:\s*\w+\s*)*")


def load_schema(spark: SparkSession, source: str) -> StructType:
    """Load a schema from an inline ``name:TYPE, ...`` list or a schema file path."""
    return parse_schema(
        source if _FIELD_LIST.fullmatch(source) else read_file(spark, source)
    )


def parse_schema(text: str) -> StructType:
    """Parse ``name:TYPE, ...``, a JSON array of fields, or such an array under ``schema.fields``."""
    if _FIELD_LIST.fullmatch(text):
        pairs = (item.split(":") for item in text.split(","))
        fields = [
            {"name": name.strip(), "type": type_name.strip()}
            for name, type_name in pairs
        ]
    else:
        fields = json.loads(text)
        if isinstance(fields, dict):
            fields = fields.get("schema", fields).get("fields")
    if not fields:
        raise ValueError("a schema needs at least one field")
    if len({field["name"].lower() for field in fields}) < len(fields):
        raise ValueError("a schema cannot name a field twice")
    return StructType([_to_struct_field(field) for field in fields])


def _to_struct_field(field: dict[str, str]) -> StructField:
    name = field["name"]
    type_name = field["type"].upper()
    mode = field.get("mode", "NULLABLE").upper()
    if type_name not in TYPES:
        raise ValueError(
            f"field {name} has type {type_name}; expected one of {', '.join(TYPES)}"
        )
    if mode not in MODES:
        raise ValueError(
            f"field {name} has mode {mode}; expected one of {', '.join(MODES)}"
        )
    return StructField(name, TYPES[type_name], nullable=mode == "NULLABLE")


def schema_to_json(schema: StructType) -> str:
    """Serialize a schema to the JSON format accepted by ``parse_schema``."""
    type_names = {data_type: name for name, data_type in TYPES.items()}
    fields = [
        {
            "name": field.name,
            "type": type_names[field.dataType],
            "mode": "NULLABLE" if field.nullable else "REQUIRED",
        }
        for field in schema
    ]
    return json.dumps(fields, indent=2)


def impression_feed_schema() -> StructType:
    """Load the 29-field schema of the small impression feed from the packaged schema file."""
    schema_file = resources.files(__package__) / "impression_feed.schema.json"
    return parse_schema(schema_file.read_text(encoding="utf-8"))
