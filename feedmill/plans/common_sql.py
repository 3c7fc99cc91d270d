"""DuckDB SQL fragments shared by the reference queries. ``f`` is a line's field list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import LongType, StructField, TimestampNTZType

from feedmill.layouts import CATALOGUE_ARRAYS
from feedmill.sources.schemas import impression_feed_schema

COMMA_FIELDS = "string_split(line, ',')"
WORD_FIELDS = "regexp_extract_all(line, '[0-9A-Za-z_'']+')"
PHRASE_FIELDS = "regexp_extract_all(line, '[0-9A-Za-z #_'']+')"

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
QUOTED_FIELDS = f"""
CASE WHEN regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN list_transform(
    regexp_extract_all(line || ',', '{_CSV_FIELD},', 1),
    lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)) END"""

IS_COMPLETED_FILE = "file_name GLOB 'impressions_data*.csv'"
TIME_FORMAT = "'%Y-%m-%dT%H:%M:%S.%f'"

FEED_COLUMNS = ", ".join(impression_feed_schema().names)

CURRENT_ADVERTISERS = """(
    SELECT * FROM advertisers WHERE advertiser_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY row_id DESC) = 1)"""

WORDS = "(SELECT *, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)"

FEED_IDS = f"""(
    SELECT line_id, landed_at, f[-1] AS impression_id,
           if(regexp_full_match(f[7], '[0-9]{{1,18}}'), TRY_CAST(f[7] AS BIGINT), NULL) AS version
    FROM (SELECT *, {COMMA_FIELDS} AS f FROM small_impression_lines)
    WHERE len(f) >= 29 AND f[-1] <> '')"""

SESSION_ROWS = """(
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time)::INTEGER AS session_no
    FROM (
        SELECT *, if(event_time <= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                   + INTERVAL 30 MINUTE, 0, 1) AS starts
        FROM impressions WHERE user_id IS NOT NULL))"""


def lines_with_fields(
    table: str, predicate: str = "true", splitter: str = COMMA_FIELDS
) -> str:
    """Build a subquery that splits each line into ``f`` and filters by ``predicate``."""
    return f"(SELECT * FROM (SELECT *, {splitter} AS f FROM {table}) WHERE {predicate})"


def latest_line_per_key(relation: str, key: str = "f[1]") -> str:
    """Build a subquery that deduplicates lines by key, keeping the highest ``line_id``."""
    rank = f"row_number() OVER (PARTITION BY {key} ORDER BY line_id DESC)"
    return f"(SELECT * FROM {relation} QUALIFY {rank} = 1)"


def indexed_lines(table: str) -> str:
    """Build a subquery that adds a zero-based ``row_index`` in ``line_id`` order."""
    return f"(SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS row_index FROM {table})"


def alias_fields(names: Sequence[str], prefix: str = "", fields: str = "f") -> str:
    """Build a select list that aliases fields by position."""
    return ", ".join(
        f'{fields}[{i}] AS "{prefix}{name}"' for i, name in enumerate(names, 1)
    )


def try_cast_timestamp(expr: str) -> str:
    """Build SQL that parses a timestamp in the feed format, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}"
    is_timestamp = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"if({is_timestamp}, TRY_CAST({expr} AS TIMESTAMP), NULL)"


def try_cast_integer(expr: str, pattern: str = "[0-9]+") -> str:
    """Build SQL that casts to BIGINT, yielding null on a ``pattern`` mismatch or overflow."""
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS BIGINT), NULL)"
    )


def window_start(timestamp: str) -> str:
    """Build SQL for the start of the 15-second window containing ``timestamp``."""
    return f"time_bucket(INTERVAL 15 SECOND, {timestamp})"


def quoted(expr: str, also: str = "false") -> str:
    """Build SQL for a CSV field, quoted if needed or if ``also`` is true. Null becomes ''."""
    needs_quotes = rf"""regexp_matches({expr}, '[,"\r\n]') OR {also}"""
    return f"""coalesce(if({needs_quotes}, '"' || replace({expr}, '"', '""') || '"', {expr}), '')"""


def csv_line(schema: Sequence[StructField]) -> str:
    """Build SQL that serializes typed columns to a CSV line, distinguishing '' from null."""
    fields = [
        (
            f"strftime({field.name}, {TIME_FORMAT})"
            if field.dataType == TimestampNTZType()
            else quoted(f"{field.name}::VARCHAR", also=f"{field.name}::VARCHAR = ''")
        )
        for field in schema
    ]
    return f"concat_ws(',', {', '.join(fields)})"


def normalize_name_sql(name: str) -> str:
    """Build SQL that trims spaces and lowercases ASCII letters, yielding null if empty."""
    translate_args = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"nullif(translate(trim({name}, ' '), {translate_args}), '')"


def typed_feed(predicate: str) -> str:
    """Build a subquery that parses the small feed into typed columns, dropping invalid lines."""
    columns, checks = [], []
    for i, field in enumerate(impression_feed_schema(), 1):
        value = f"nullif(f[{i}], '')"
        if field.dataType == TimestampNTZType():
            value = try_cast_timestamp(value)
            checks.append(f"{value} IS NOT NULL")
        elif field.dataType == LongType():
            checks.append(
                f"({value} IS NULL OR {try_cast_integer(value, '-?[0-9]+')} IS NOT NULL)"
            )
            value = try_cast_integer(value, "-?[0-9]+")
        columns.append(f"{value} AS {field.name}")
    valid_lines = lines_with_fields(
        "small_impression_lines", " AND ".join([predicate, *checks]), QUOTED_FIELDS
    )
    return f"(SELECT {', '.join(columns)}, landed_at, line_id FROM {valid_lines})"


def json_lines(relation: str = "catalogue_lines") -> str:
    """Build a subquery that adds ``j``: the parsed line, or null if it is not a JSON object."""
    parsed = f"(SELECT *, if(json_valid(line), line, NULL)::JSON AS any_json FROM {relation})"
    return f"(SELECT *, if(json_type(any_json) = 'OBJECT', any_json, NULL) AS j FROM {parsed})"


def is_string_array(key: str) -> str:
    """Build a predicate that checks whether ``key`` in ``j`` holds an array of only strings."""
    all_strings = f"list_has_all(['VARCHAR'], json_type(j, '$.{key}[*]'))"
    return f"coalesce(json_type(j, '$.{key}') = 'ARRAY' AND {all_strings}, false)"


def parse_catalogue_sql(
    relation: str = "catalogue_lines",
    arrays: Sequence[str] = CATALOGUE_ARRAYS,
    strings: Sequence[str] = (),
) -> str:
    """Build a subquery of the catalogue lines that have the required array and string keys.

    Each array is extracted as a list column.
    """
    checks = [is_string_array(key) for key in arrays]
    checks += [f"json_type(j, '$.{key}') = 'VARCHAR'" for key in strings]
    list_exprs = "".join(f", j ->> '$.{key}[*]' AS {key}" for key in arrays)
    return f"(SELECT *{list_exprs} FROM {json_lines(relation)} WHERE {' AND '.join(checks)})"


def array_join(list_expr: str, separator: str = ",") -> str:
    """Build SQL that joins list elements with ``separator``. An empty list yields ''."""
    return f"coalesce(array_to_string({list_expr}, '{separator}'), '')"
