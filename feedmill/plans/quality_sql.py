"""DuckDB reference queries for the data quality plans."""

from feedmill.layouts import CATALOGUE_ARRAYS
from feedmill.plans.common_sql import (
    CURRENT_ADVERTISERS,
    FEED_IDS,
    QUOTED_FIELDS,
    parse_catalogue_sql,
    lines_with_fields,
    try_cast_integer,
    latest_line_per_key,
    normalize_name_sql,
    try_cast_timestamp,
    window_start,
)
from feedmill.sources.schemas import impression_feed_schema

_DIMENSION_LINES = f"""(
    SELECT 'country' AS dimension, f[1] AS raw_key, line_id, line
    FROM {lines_with_fields("country_lines", "len(f) <= 5")}
    UNION ALL
    SELECT 'advertiser', f[1], line_id, line FROM {lines_with_fields("advertiser_lines", "len(f) <= 4")})"""

FILE_QUALITY = f"""
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (line = '') AS blank_lines,
       count(*) FILTER (line <> '' AND len(f) < 53) AS short_lines,
       count(*) FILTER (len(f) > 53) AS long_lines,
       count(*) FILTER (len(f) = 53 AND event_time IS NULL) AS bad_time_lines,
       count(*) FILTER (len(f) = 53 AND event_time IS NOT NULL) AS good_lines,
       count(*) FILTER (line <> '' AND line_id > first_line_id) AS resent_lines
FROM (SELECT *, {try_cast_timestamp("f[1]")} AS event_time,
             min(line_id) OVER (PARTITION BY line) AS first_line_id
      FROM {lines_with_fields("impression_lines")})
GROUP BY file_name
"""

_BAD_INTEGERS = " ".join(
    f"WHEN f[{field_no}] <> '' AND {try_cast_integer(f'f[{field_no}]', '-?[0-9]+')} IS NULL THEN 'bad_{field.name}'"
    for field_no, field in enumerate(impression_feed_schema(), 1)
    if field.dataType.typeName() == "long"
)

REJECTION_REASONS = f"""
SELECT file_name,
       CASE WHEN f IS NULL THEN 'malformed' WHEN len(f) > 29 THEN 'too_long'
            WHEN f[1] = '' THEN 'missing_event_time'
            WHEN {try_cast_timestamp("f[1]")} IS NULL THEN 'bad_event_time' {_BAD_INTEGERS} END AS reason,
       count(*) AS lines, min(line_id) AS first_line_id, arg_min(line, line_id) AS first_line
FROM {lines_with_fields("small_impression_lines", splitter=QUOTED_FIELDS)}
WHERE reason IS NOT NULL GROUP BY ALL
"""

PROPOSED_SCHEMA = f"""
WITH cells AS (
    SELECT field_no::INTEGER AS field_no, f[field_no] AS v
    FROM {lines_with_fields("small_impression_lines", "len(f) <= 29", QUOTED_FIELDS)},
         range(1, 30) places(field_no)
), counts AS (
    SELECT field_no, count(*) AS n, count(*) FILTER (v <> '') AS filled,
        count(*) FILTER (regexp_full_match(v, '-?0[0-9]+([.][0-9]+)?')) AS codes, [
        count({try_cast_integer("v", "-?[0-9]+")}),
        count(*) FILTER (regexp_full_match(v, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')),
        count(*) FILTER (lower(v) IN ('true', 'false')),
        count({try_cast_timestamp("(v || 'T00:00:00.000000')")}),
        count({try_cast_timestamp("v")})] AS fits
    FROM cells GROUP BY field_no
), chosen AS (
    SELECT *, list_position(list_transform(
        fits, lambda x: filled > 0 AND codes = 0 AND 50 * (filled - x) <= filled), true) AS best
    FROM counts
)
SELECT field_no, {impression_feed_schema().names}[field_no] AS name,
       coalesce(['INTEGER', 'FLOAT', 'BOOLEAN', 'DATE', 'TIMESTAMP'][best], 'STRING') AS type,
       if(filled = n, 'REQUIRED', 'NULLABLE') AS mode, filled,
       coalesce(filled - fits[best], 0) AS misfits
FROM chosen
"""

_DRIFT_CELLS = " UNION ALL ".join(
    f"SELECT landed_at::DATE AS load_day, '{name}' AS column_name, {name}::VARCHAR AS v"
    " FROM impressions"
    for name in impression_feed_schema().names[1:]
)

LOAD_DRIFT = f"""
WITH counts AS (SELECT *, count(*) AS n FROM ({_DRIFT_CELLS}) GROUP BY ALL), loads AS (
    SELECT landed_at::DATE AS load_day, count(*) AS load_rows,
           lag(landed_at::DATE) OVER (ORDER BY landed_at::DATE) AS previous_day,
           lag(count(*)) OVER (ORDER BY landed_at::DATE) AS previous_rows
    FROM impressions GROUP BY 1 QUALIFY previous_day IS NOT NULL
), compared AS (
    SELECT l.load_day, column_name, load_rows, previous_rows, v,
           sum(if(c.load_day = l.load_day, n, 0)) AS now_rows,
           sum(if(c.load_day = previous_day, n, 0)) AS earlier_rows,
           min(c.load_day) AS first_day
    FROM loads l JOIN counts c ON c.load_day <= l.load_day GROUP BY ALL
)
SELECT load_day, column_name, load_rows, previous_rows,
       sum(abs(now_rows / load_rows - earlier_rows / previous_rows)) / 2 AS distance,
       count(*) FILTER (first_day = load_day) AS new_values,
       sum(if(first_day = load_day, now_rows, 0))::BIGINT AS new_value_rows
FROM compared GROUP BY 1, 2, 3, 4
"""

FEED_DIFFERENCES = f"""
SELECT impression_id,
       CASE WHEN t.n IS NULL THEN 'feed_only' WHEN f.n IS NULL THEN 'table_only'
            WHEN f.v IS DISTINCT FROM t.v THEN 'version_differs'
            WHEN f.n <> t.n THEN 'count_differs' END AS status,
       coalesce(f.n, 0) AS feed_rows, coalesce(t.n, 0) AS table_rows,
       f.v AS feed_version, t.v AS table_version
FROM (SELECT impression_id, count(*) AS n, max(version) AS v FROM {FEED_IDS} GROUP BY ALL) f
FULL JOIN (SELECT impression_id, count(*) AS n, max(creative_version) AS v
           FROM impressions WHERE impression_id IS NOT NULL GROUP BY ALL) t USING (impression_id)
WHERE status IS NOT NULL
"""

COLUMN_PROFILES = f"""
WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (event_time, landed_at))::VARCHAR FROM impressions
), tallies AS (
    SELECT column_name, v, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY ALL
    UNION ALL SELECT unnest({impression_feed_schema().names[1:]}), NULL, 0
)
SELECT column_name,
       coalesce(max(n) FILTER (v IS NULL), 0) AS null_count,
       coalesce(max(n) FILTER (v = ''), 0) AS empty_count,
       count(v) AS distinct_count, max(length(v))::INTEGER AS max_length,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM tallies GROUP BY column_name
"""

TRAFFIC_GAPS = f"""
SELECT lag(w) OVER (ORDER BY w) + INTERVAL 15 SECOND AS gap_start, w AS gap_end,
       date_diff('second', gap_start, w) // 15 AS empty_windows,
       lag(n) OVER (ORDER BY w) AS impressions_before, n AS impressions_after
FROM (SELECT {window_start("event_time")} AS w, count(*) AS n FROM impressions GROUP BY ALL)
QUALIFY gap_start < gap_end
"""

ARRIVAL_LAGS = """
WITH lags AS (
    SELECT date_trunc('hour', event_time) AS event_hour,
           epoch_us(landed_at) - epoch_us(event_time) AS lag_us
    FROM impressions
)
SELECT event_hour, n AS impressions, early_rows, late_rows,
       sorted[(50 * n + 99) // 100] AS p50_lag_us, sorted[(95 * n + 99) // 100] AS p95_lag_us,
       sorted[(99 * n + 99) // 100] AS p99_lag_us, sorted[n] AS max_lag_us
FROM (SELECT event_hour, count(*) AS n, count(*) FILTER (lag_us < 0) AS early_rows,
             count(*) FILTER (lag_us > 3600000000) AS late_rows,
             list(lag_us ORDER BY lag_us) AS sorted
      FROM lags GROUP BY event_hour)
"""

UNMATCHED_KEYS = f"""
WITH known AS {_DIMENSION_LINES}, wanted AS (
    SELECT line_id, unnest(['country', 'advertiser']) AS dimension, unnest([f[12], f[3]]) AS raw_key
    FROM {lines_with_fields("impression_lines", "len(f) BETWEEN 12 AND 53")}
), misses AS (
    SELECT dimension, raw_key, count(*) AS impressions, min(line_id) AS first_line_id
    FROM wanted ANTI JOIN known USING (dimension, raw_key) GROUP BY ALL
)
SELECT *, regexp_full_match(raw_key, ' *[0-9]+ *') AND EXISTS (
    SELECT 1 FROM known k
    WHERE k.dimension = m.dimension AND regexp_full_match(k.raw_key, ' *[0-9]+ *')
      AND ltrim(trim(k.raw_key, ' '), '0') = ltrim(trim(m.raw_key, ' '), '0')) AS repairable
FROM misses m
"""

DUPLICATE_KEYS = f"""
SELECT dimension, raw_key, count(*) AS line_count, count(DISTINCT line) AS variants,
       max(line_id) AS winning_line_id, arg_max(line, line_id) AS winning_line
FROM {_DIMENSION_LINES} GROUP BY ALL HAVING count(*) > 1
"""

COUNTRY_NAME_MISMATCHES = f"""
SELECT country_id, country_name, dimension_name, count(*) AS impressions,
       count(*) / sum(count(*)) OVER (PARTITION BY country_id) AS share
FROM impressions
JOIN (SELECT f[1] AS country_id, f[3] AS dimension_name
      FROM {latest_line_per_key(lines_with_fields("country_lines", "len(f) BETWEEN 3 AND 5"))}) USING (country_id)
WHERE country_name IS NOT NULL
GROUP BY country_id, country_name, dimension_name
QUALIFY lower(trim(country_name, ' ')) <> lower(trim(dimension_name, ' '))
"""

# DuckDB's levenshtein counts bytes, so it is only a prefilter: one edit can change up to 4 bytes.
ADVERTISER_NAME_MATCHES = f"""
WITH feed AS (
    SELECT {normalize_name_sql("f[51]")} AS feed_name, count(*) AS impressions
    FROM {lines_with_fields("impression_lines", "len(f) = 53")} WHERE feed_name IS NOT NULL GROUP BY ALL
), near AS (
    SELECT feed_name, advertiser_id, (feed_name <> name)::INTEGER AS distance
    FROM feed
    JOIN (SELECT advertiser_id, {normalize_name_sql("advertiser_name")} AS name FROM {CURRENT_ADVERTISERS})
      ON length(name) BETWEEN length(feed_name) - 1 AND length(feed_name) + 1
    WHERE CASE WHEN levenshtein(feed_name, name) <= 4 THEN list_bool_or(list_transform(
        generate_series(1, length(name) + 1),
        lambda i: left(feed_name, i - 1) = left(name, i - 1) AND (
            substr(feed_name, i + 1) IN (substr(name, i), substr(name, i + 1))
            OR substr(feed_name, i) = substr(name, i + 1)))) END
    QUALIFY distance = min(distance) OVER (PARTITION BY feed_name)
)
SELECT feed_name, impressions, min(advertiser_id) AS advertiser_id, min(distance) AS distance,
       count(advertiser_id) AS candidates
FROM feed LEFT JOIN near USING (feed_name) GROUP BY ALL
"""

ADVERTISER_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT advertiser_id AS id, {normalize_name_sql("advertiser_name")} AS name
    FROM advertisers WHERE advertiser_id IS NOT NULL
), reachable(id, other) AS (
    SELECT id, id FROM holders
    UNION
    SELECT r.id, b.id FROM reachable r JOIN holders a ON a.id = r.other JOIN holders b USING (name)
)
SELECT id AS advertiser_id, min(other) AS group_id, count(*) AS group_size
FROM reachable GROUP BY id
"""

CATALOGUE_CHANGES = f"""
WITH arrays AS (
    SELECT line_id, j ->> 'alpha2' AS alpha2, j ->> 'name' AS name,
           unnest({list(CATALOGUE_ARRAYS)}) AS attribute,
           unnest([{", ".join(CATALOGUE_ARRAYS)}]) AS items
    FROM {parse_catalogue_sql(strings=("alpha2", "name"))}
), pairs AS (
    SELECT *, lag(items) OVER entry AS earlier, lag(line_id) OVER entry AS previous_line_id
    FROM arrays WINDOW entry AS (PARTITION BY alpha2, name, attribute ORDER BY line_id)
)
SELECT line_id, attribute, item, if(list_contains(items, item), 'added', 'removed') AS change,
       alpha2, name, previous_line_id
FROM (SELECT *, unnest(list_distinct(items || earlier)) AS item FROM pairs)
WHERE list_contains(items, item) <> list_contains(earlier, item)
"""
