"""DuckDB SQL reference queries for the loading plans."""

from feedmill.layouts import IMPRESSION_FIELDS, SMALL_IMPRESSION_FIELDS
from feedmill.plans.common_sql import (
    FEED_COLUMNS,
    IS_COMPLETED_FILE,
    PHRASE_FIELDS,
    QUOTED_FIELDS,
    WORD_FIELDS,
    lines_with_fields,
    try_cast_integer,
    alias_fields,
    try_cast_timestamp,
    typed_feed,
    window_start,
)

WINDOWED_IMPRESSIONS = f"""
SELECT {alias_fields(IMPRESSION_FIELDS)},
       {window_start(try_cast_timestamp("f[1]"))} AS window_start,
       window_start + INTERVAL 15 SECOND AS window_end
FROM {lines_with_fields("impression_lines", f"{IS_COMPLETED_FILE} AND len(f) <= 53")}
"""

CONTROL_TOTALS = f"""
WITH records AS (
    SELECT 'impression' AS source, f FROM {lines_with_fields("impression_lines", "len(f) <= 53")}
    UNION ALL SELECT 'advertiser', f FROM {lines_with_fields("advertiser_lines", "len(f) <= 4")}
    UNION ALL SELECT 'country', f FROM {lines_with_fields("country_lines", "len(f) <= 5")}
), positions AS (
    SELECT source, unnest(generate_series(1, width))::INTEGER AS field_no
    FROM (VALUES ('impression', 53), ('advertiser', 4), ('country', 5)) sources(source, width)
)
SELECT source, unnest(['file', 'table']) AS destination, field_no,
       count(f) AS row_count,
       count(f) - count(f[field_no]) AS null_count,
       count(*) FILTER (f[field_no] = '') AS empty_count
FROM positions LEFT JOIN records USING (source)
GROUP BY source, field_no
"""

LOADED_COUNTRIES = f"""
SELECT {try_cast_integer("f[1]")} AS countryid, f[2] AS countryabbrev, f[3] AS countryname,
       f[4] AS countrylocale, f[5] AS countrycurrency
FROM {lines_with_fields("country_lines", "len(f) >= 5", WORD_FIELDS)}
WHERE countryid IS NOT NULL
"""

LOADED_ADVERTISERS = f"""
SELECT {try_cast_integer("trim(f[1], ' ')")} AS advertiserid, f[2] AS advertisername,
       f[3] AS advertisertype, f[4] AS advertiserregion
FROM {lines_with_fields("advertiser_lines", "len(f) BETWEEN 1 AND 4", PHRASE_FIELDS)}
WHERE advertiserid IS NOT NULL
"""

TYPED_IMPRESSIONS = f"SELECT {FEED_COLUMNS} FROM {typed_feed('len(f) <= 29')}"

CONFORMED_FEEDS = f"""
SELECT 'full' AS feed, line_id, {alias_fields(IMPRESSION_FIELDS, "impression_")}
FROM {lines_with_fields("impression_lines", "len(f) = 53", QUOTED_FIELDS)}
UNION ALL BY NAME
SELECT 'small' AS feed, line_id, {alias_fields(SMALL_IMPRESSION_FIELDS, "impression_")}
FROM {lines_with_fields("small_impression_lines", "len(f) = 29", QUOTED_FIELDS)}
"""

REPLAYED_LINES = f"""
SELECT line_id, status, {alias_fields(IMPRESSION_FIELDS, fields="recovered")}
FROM (
    SELECT line_id,
           CASE WHEN f IS NULL THEN 'malformed' WHEN len(f) <= 53 THEN 'recovered'
                ELSE 'too_long' END AS status,
           if(len(f) <= 53, f, NULL) AS recovered
    FROM {lines_with_fields("impression_lines", "len(string_split(line, ',')) > 53", QUOTED_FIELDS)})
"""

FILE_LEDGER = f"""
SELECT file_name,
       CASE WHEN max(landed_at) < '2025-02-05' THEN 1
            WHEN max(landed_at) < '2025-02-08' THEN 2 ELSE 3 END AS run_no,
       count(*) FILTER (len(f) <= 53) AS loaded_rows,
       count(*) FILTER (len(f) > 53) AS rejected_rows
FROM {lines_with_fields("impression_lines", IS_COMPLETED_FILE)}
GROUP BY file_name
"""

ARCHIVED_LINES = """
SELECT line_id, file_name,
       'impression.data.'
           || strftime(max(landed_at) OVER (PARTITION BY file_name), '%Y-%m-%dT%H-%M-%S')
           AS archive_name,
       line
FROM small_impression_lines
"""
