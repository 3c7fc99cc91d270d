"""DuckDB SQL reference queries for the enrichment plans."""

from feedmill.layouts import (
    ADVERTISER_ATTRIBUTES,
    ADVERTISER_FIELDS,
    COUNTRY_FIELDS,
    DEPARTMENT_FIELDS,
    EMPLOYEE_FIELDS,
    IMPRESSION_FIELDS,
    SMALL_IMPRESSION_FIELDS,
)
from feedmill.plans.common_sql import (
    CURRENT_ADVERTISERS,
    PHRASE_FIELDS,
    QUOTED_FIELDS,
    lines_with_fields,
    latest_line_per_key,
    alias_fields,
    try_cast_timestamp,
)

_ATTRIBUTES_OR_BLANK = ", ".join(
    f"if(a.row_id IS NULL, '', a.{name}) AS {name}" for name in ADVERTISER_ATTRIBUTES
)

ENRICHED_IMPRESSIONS = f"""
SELECT {alias_fields(IMPRESSION_FIELDS, "impression_", "i.f")},
       {alias_fields(COUNTRY_FIELDS, "country_", "c.f")},
       {alias_fields(ADVERTISER_FIELDS, "advertiser_", "coalesce(a.f, ['', '', '', ''])")}
FROM {lines_with_fields("impression_lines", "len(f) BETWEEN 12 AND 53")} i
LEFT JOIN {latest_line_per_key(lines_with_fields("country_lines", "len(f) <= 5"))} c ON c.f[1] = i.f[12]
LEFT JOIN {latest_line_per_key(lines_with_fields("advertiser_lines", "len(f) <= 4"))} a ON a.f[1] = i.f[3]
"""

_QUOTED_DIMENSIONS = f"""
LEFT JOIN {latest_line_per_key(lines_with_fields("country_lines", "len(f) <= 5", QUOTED_FIELDS))} c
  ON c.f[1] = i.f[12]
LEFT JOIN {latest_line_per_key(lines_with_fields("advertiser_lines", "len(f) <= 4", QUOTED_FIELDS))} a
  ON a.f[1] = i.f[3]"""

ENRICHED_QUOTED_FEED = f"""
SELECT i.line_id, {alias_fields(SMALL_IMPRESSION_FIELDS, "impression_", "i.f")},
       {alias_fields(COUNTRY_FIELDS, "country_", "c.f")},
       {alias_fields(ADVERTISER_FIELDS, "advertiser_", "coalesce(a.f, ['', '', '', ''])")}
FROM {lines_with_fields("small_impression_lines", "len(f) BETWEEN 12 AND 29", QUOTED_FIELDS)} i
{_QUOTED_DIMENSIONS}
"""

DAILY_REPORT = f"""
WITH delivered AS (
    SELECT *, 1 AS precedence FROM {lines_with_fields("impression_lines", "len(f) = 53", QUOTED_FIELDS)}
    UNION ALL
    SELECT *, 0 FROM {lines_with_fields("small_impression_lines", "len(f) = 29", QUOTED_FIELDS)}
), kept AS (
    SELECT f, count(*) OVER (PARTITION BY f[-1]) AS copies FROM delivered
    WHERE {try_cast_timestamp("f[1]")} IS NOT NULL AND f[-1] <> ''
    QUALIFY row_number() OVER (
        PARTITION BY f[-1] ORDER BY landed_at DESC, precedence DESC, line_id DESC) = 1
)
SELECT i.f[1][:10]::DATE AS event_day, i.f[12] AS country_id, i.f[3] AS advertiser_id,
       c.f[3] AS country_name, if(a.f IS NULL, '', a.f[2]) AS advertiser_name,
       count(*) AS impressions, sum(copies)::BIGINT AS deliveries,
       count(DISTINCT nullif(i.f[2], '')) AS users
FROM kept i {_QUOTED_DIMENSIONS}
GROUP BY ALL
"""

STAR_ENRICHED_IMPRESSIONS = f"""
WITH countries AS {lines_with_fields("country_lines", "len(f) = 5")}
SELECT impression_id, event_time, i.advertiser_id, country_id, {_ATTRIBUTES_OR_BLANK},
       served.f[3] AS served_country, billed.f[5] AS billing_currency
FROM impressions i
LEFT JOIN {CURRENT_ADVERTISERS} a ON a.advertiser_id = i.advertiser_id
LEFT JOIN {latest_line_per_key("countries")} served ON served.f[1] = country_id
LEFT JOIN {latest_line_per_key("countries", "f[2]")} billed ON billed.f[2] = a.advertiser_region
"""

ADVERTISER_AS_OF_IMPRESSION = f"""
WITH versions AS (
    SELECT * FROM advertisers
    QUALIFY row_number() OVER (PARTITION BY advertiser_id, loaded_at ORDER BY row_id DESC) = 1
)
SELECT impression_id, event_time, i.advertiser_id, a.row_id AS advertiser_row_id,
       {_ATTRIBUTES_OR_BLANK}
FROM impressions i
ASOF LEFT JOIN versions a ON a.advertiser_id = i.advertiser_id AND event_time >= loaded_at
"""

BACKFILLED_IMPRESSIONS = f"""
WITH chosen AS (
    SELECT *, loaded_at < '2025-02-05' AS in_first_pass FROM advertisers
    QUALIFY row_number() OVER (
        PARTITION BY advertiser_id ORDER BY in_first_pass DESC, row_id DESC) = 1
)
SELECT impression_id, event_time, i.advertiser_id, {_ATTRIBUTES_OR_BLANK},
       CASE in_first_pass WHEN true THEN 'matched' WHEN false THEN 'backfilled'
            ELSE 'missing' END AS status
FROM impressions i LEFT JOIN chosen a ON a.advertiser_id = i.advertiser_id
"""

EMPLOYEES_WITH_DEPARTMENT = f"""
SELECT {alias_fields(EMPLOYEE_FIELDS, "emp_", "e.f")}, {alias_fields(DEPARTMENT_FIELDS, "dept_", "d.f")}
FROM {lines_with_fields("employee_lines", "len(f) BETWEEN 3 AND 7", PHRASE_FIELDS)} e
JOIN {latest_line_per_key(lines_with_fields("department_lines", "len(f) BETWEEN 1 AND 3", PHRASE_FIELDS))} d
  ON d.f[1] = e.f[3]
"""

POSITIONAL_RECORDS = f"""
SELECT e.line_id, e.f[3] AS dept_key, (len(e.f) + len(d.f))::INTEGER AS field_count,
       array_to_string(e.f || d.f, '|') AS record
FROM {lines_with_fields("employee_lines", splitter=PHRASE_FIELDS)} e
JOIN {latest_line_per_key(lines_with_fields("department_lines", splitter=PHRASE_FIELDS))} d ON d.f[1] = e.f[3]
"""
