"""DuckDB SQL reference queries for the single-step plans."""

from feedmill.layouts import (
    ADVERTISER_FIELDS,
    CATALOGUE_VALUES,
    COUNTRY_FIELDS,
    EMPLOYEE_FIELDS,
)
from feedmill.plans.common_sql import (
    CURRENT_ADVERTISERS,
    PHRASE_FIELDS,
    TIME_FORMAT,
    WORDS,
    parse_catalogue_sql,
    lines_with_fields,
    try_cast_integer,
    is_string_array,
    array_join,
    json_lines,
    latest_line_per_key,
    alias_fields,
    indexed_lines,
    quoted,
)
from feedmill.plans.loading_sql import LOADED_ADVERTISERS

_IMPRESSIONS = lines_with_fields("impression_lines", "len(f) BETWEEN 12 AND 53")
_COUNTRIES = lines_with_fields("country_lines", "len(f) <= 5")
_ADVERTISERS = lines_with_fields("advertiser_lines", "len(f) <= 4")

CATALOGUE_PARSE_RESULTS = f"""
WITH checked AS (
    SELECT line_id,
           CASE WHEN j IS NULL THEN 'not_a_json_object'
                WHEN NOT {is_string_array("countryCallingCodes")} THEN 'bad_countryCallingCodes'
                WHEN NOT {is_string_array("currencies")} THEN 'bad_currencies'
                WHEN NOT {is_string_array("languages")} THEN 'bad_languages' END AS reason,
           if(reason IS NULL, j, NULL) AS entry
    FROM {json_lines()}
)
SELECT line_id, reason, {", ".join(f"entry ->> '{key}' AS {key}" for key in CATALOGUE_VALUES)},
       json_array_length(entry, '$.countryCallingCodes')::INTEGER AS countrycallingcodes,
       json_array_length(entry, '$.currencies')::INTEGER AS currencies,
       json_array_length(entry, '$.languages')::INTEGER AS languages
FROM checked
"""

HEADER_LINE_FLAGS = f"""
SELECT line_id, {PHRASE_FIELDS} = {list(EMPLOYEE_FIELDS)} AS is_header FROM employee_lines
"""

TEXT_LINES = "SELECT line FROM text_lines"

ADVERTISER_ROWS = "SELECT * FROM advertisers"

ADVERTISER_CSV_LINES = f"""
SELECT array_to_string(list_transform(
    [row_id::VARCHAR, advertiser_id::VARCHAR, advertiser_name, advertiser_type, advertiser_region,
     strftime(loaded_at, {TIME_FORMAT})],
    lambda v: {quoted("v", also="v = ''")}), ',') AS line
FROM advertisers
"""

ENRICHMENT_STAGE_SIZES = f"""
SELECT 'impressions' AS stage, count(*) AS records, count(DISTINCT f[12]) AS keys
FROM {_IMPRESSIONS}
UNION ALL SELECT 'countries', count(*), count(DISTINCT f[1]) FROM {_COUNTRIES}
UNION ALL SELECT 'advertisers', count(*), count(DISTINCT f[1]) FROM {_ADVERTISERS}
UNION ALL SELECT 'with_country', count(*), count(DISTINCT f[3]) FROM {_IMPRESSIONS}
UNION ALL SELECT 'with_advertiser', count(*), 0 FROM {_IMPRESSIONS}
"""

ADVERTISERS_LOADED_TWICE = f"{LOADED_ADVERTISERS} UNION ALL {LOADED_ADVERTISERS}"

ADVERTISERS_PER_DESTINATION = f"""
SELECT *, unnest(['table', 'file']) AS destination FROM ({LOADED_ADVERTISERS})
"""

COMMA_SEPARATED_FIELDS = f"""
SELECT line_id, generate_subscripts(f, 1)::INTEGER AS field_no, unnest(f) AS value
FROM {lines_with_fields("advertiser_lines")}
"""

EXTRACTED_FIELDS = f"""
SELECT line_id, generate_subscripts(f, 1)::INTEGER AS field_no, unnest(f) AS value
FROM {lines_with_fields("employee_lines", splitter=PHRASE_FIELDS)}
"""

NAMED_ADVERTISER_FIELDS = f"""
SELECT line_id, {alias_fields(ADVERTISER_FIELDS, "advertiser_")} FROM {_ADVERTISERS}
"""

TYPED_EMPLOYEES = f"""
SELECT line_id, {try_cast_integer("f[1]")} AS emp_id, f[2] AS emp_name, {try_cast_integer("f[3]")} AS emp_dept
FROM {lines_with_fields("employee_lines", splitter=PHRASE_FIELDS)}
WHERE emp_id IS NOT NULL AND emp_dept IS NOT NULL
"""

IMPRESSIONS_KEYED_BY_COUNTRY = f"""
SELECT f[12] AS key, line_id, f[3] AS advertiserid, f[12] AS countryid, f[53] AS impressionid
FROM {_IMPRESSIONS}
"""

CATALOGUE_WITHOUT_EMOJI = f"""
SELECT line_id, j ->> 'alpha2' AS alpha2, j ->> 'alpha3' AS alpha3, j ->> 'ioc' AS ioc,
       j ->> 'name' AS name, j ->> 'status' AS status
FROM {parse_catalogue_sql()}
"""

JOINED_CATALOGUE_ARRAYS = f"""
SELECT line_id, {array_join("countryCallingCodes")} AS countrycallingcodes,
       {array_join("currencies")} AS currencies, {array_join("languages")} AS languages
FROM {parse_catalogue_sql()}
"""

NUMBERED_TEXT_LINES = (
    f"SELECT row_index, line_id, line FROM {indexed_lines('text_lines')}"
)

CATALOGUE_AFTER_FIRST_LINE = f"""
SELECT row_index, line_id, line FROM {indexed_lines("catalogue_lines")} WHERE row_index >= 1
"""

PADDED_CATALOGUE_IDS = f"""
SELECT line_id, printf('%03d', row_index) AS id FROM {indexed_lines("catalogue_lines")}
"""

LAST_ADVERTISER_ROWS = f"SELECT * FROM {CURRENT_ADVERTISERS}"

IMPRESSION_COUNTRIES = f"""
SELECT i.line_id, i.f[12] AS raw_key, {alias_fields(COUNTRY_FIELDS, fields="c.f")}
FROM {_IMPRESSIONS} i LEFT JOIN {latest_line_per_key(_COUNTRIES)} c ON c.f[1] = i.f[12]
"""

IMPRESSION_ADVERTISERS = f"""
SELECT i.line_id, i.f[3] AS raw_key,
       {alias_fields(ADVERTISER_FIELDS, fields="coalesce(a.f, ['', '', '', ''])")}
FROM {_IMPRESSIONS} i LEFT JOIN {latest_line_per_key(_ADVERTISERS)} a ON a.f[1] = i.f[3]
"""

EMPLOYEE_DEPARTMENT_NAMES = f"""
SELECT e.line_id, e.f[3] AS dept_id, d.f[2] AS dept_name
FROM {lines_with_fields("employee_lines", "len(f) BETWEEN 3 AND 7", PHRASE_FIELDS)} e
JOIN {latest_line_per_key(lines_with_fields("department_lines", "len(f) BETWEEN 1 AND 3", PHRASE_FIELDS))} d
  ON d.f[1] = e.f[3]
"""

SALARIES_PER_COUNTRY = f"""
SELECT f[4] AS emp_country, count(*) AS lines,
       sum({try_cast_integer("f[7]", "[0-9]{1,9}")})::BIGINT AS salaries
FROM {lines_with_fields("employee_lines", "len(f) BETWEEN 3 AND 7", PHRASE_FIELDS)} GROUP BY ALL
"""

WORDS_PER_LINE = f"SELECT line_id, word FROM {WORDS}"

SITE_COUNT_LINES = """
SELECT site_domain || ': ' || count(*) AS line
FROM impressions WHERE site_domain IS NOT NULL GROUP BY site_domain
"""

ASCII_TEXT_LINES = """
SELECT line_id, regexp_replace(line, '[[:^ascii:]]', '', 'g') AS line FROM text_lines
"""

UNQUOTED_ADVERTISER_LINES = """
SELECT row_id,
       concat(advertiser_id, ',', advertiser_name, ',', advertiser_type, ',', advertiser_region)
           AS line
FROM advertisers
"""
