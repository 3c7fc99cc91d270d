"""DuckDB reference queries for the conversion plans."""

from feedmill.layouts import CATALOGUE_ARRAYS, EMPLOYEE_FIELDS
from feedmill.plans.common_sql import (
    PHRASE_FIELDS,
    parse_catalogue_sql,
    csv_line,
    lines_with_fields,
    array_join,
    indexed_lines,
    quoted,
)
from feedmill.sources.schemas import impression_feed_schema

FLAT_CATALOGUE = f"""
SELECT printf('%03d', row_index) AS id, j ->> 'alpha2' AS alpha2, j ->> 'alpha3' AS alpha3,
       {array_join("countryCallingCodes")} AS countrycallingcodes, {array_join("currencies")} AS currencies,
       j ->> 'emoji' AS emoji, j ->> 'ioc' AS ioc, {array_join("languages")} AS languages,
       j ->> 'name' AS name, j ->> 'status' AS status
FROM {parse_catalogue_sql(indexed_lines("catalogue_lines"))}
"""

CATALOGUE_CSV_LINES = f"""
SELECT id, array_to_string(list_transform(plain, lambda v: {quoted("v")}), ',') AS line
FROM (
    SELECT id, list_transform(
        [alpha2, alpha3, currencies, name, languages, status, countrycallingcodes, ioc, id],
        lambda v: regexp_replace(v, '[[:^ascii:]]', '', 'g')) AS plain
    FROM ({FLAT_CATALOGUE}) WHERE id <> '000')
"""

CATALOGUE_ITEMS = "UNION ALL".join(f"""
    SELECT line_id, '{key}' AS attribute, generate_subscripts({key}, 1)::INTEGER AS item_no,
           unnest({key}) AS item, j ->> 'alpha2' AS alpha2, j ->> 'status' AS status
    FROM {parse_catalogue_sql()}
    """ for key in CATALOGUE_ARRAYS)

FIRST_CATALOGUE_LINES = f"""
SELECT row_index, line_id, file_name, line FROM {indexed_lines("catalogue_lines")} WHERE row_index < 22
"""

IMPRESSION_CSV_LINES = (
    f"SELECT {csv_line(impression_feed_schema())} AS line FROM impressions"
)

PIPE_SEPARATED_LINES = """
SELECT line_id, replace(a.line, ',', '|') AS line,
       len(string_split(a.line, ','))::INTEGER AS field_count,
       NOT contains(a.line, '|') AS reversible
FROM advertiser_lines a
"""

EMPLOYEES_WITH_HEADER = f"""
SELECT origin, len(f)::INTEGER AS field_count, {array_join("f", "|")} AS record
FROM (SELECT 'header' AS origin, {list(EMPLOYEE_FIELDS)} AS f
      UNION ALL SELECT 'data', {PHRASE_FIELDS} FROM employee_lines)
"""

EMPLOYEE_FIELD_VALUES = f"""
SELECT line_id, unnest({list(EMPLOYEE_FIELDS)}[:len(f)]) AS field, unnest(f) AS value
FROM {lines_with_fields("employee_lines", "len(f) BETWEEN 1 AND 7", PHRASE_FIELDS)}
"""
