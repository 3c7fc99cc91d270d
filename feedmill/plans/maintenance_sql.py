"""DuckDB SQL reference queries for the maintenance plans."""

from feedmill.jobs.star_schema import NAME_COLUMNS
from feedmill.plans.common_sql import (
    CURRENT_ADVERTISERS,
    FEED_COLUMNS,
    QUOTED_FIELDS,
    lines_with_fields,
    try_cast_integer,
    latest_line_per_key,
    typed_feed,
)

DISTINCT_IMPRESSIONS = f"SELECT DISTINCT {FEED_COLUMNS} FROM impressions"

LATEST_DELIVERIES = f"""
SELECT *, if(impression_id IS NULL, 1, count(*) OVER (PARTITION BY impression_id)) AS deliveries
FROM impressions
QUALIFY impression_id IS NULL OR row_number() OVER (
    PARTITION BY impression_id
    ORDER BY landed_at DESC, {FEED_COLUMNS.replace(",", " DESC NULLS LAST,")}) = 1
"""

USER_KEYS = """
SELECT user_id, min(landed_at) AS first_landed_at,
       row_number() OVER (ORDER BY min(landed_at), user_id) - 1 AS user_key,
       printf('%03d', user_key) AS user_code
FROM impressions WHERE user_id IS NOT NULL GROUP BY user_id
"""

RESTATED_DAYS = f"""
WITH restated AS (
    SELECT event_time, landed_at FROM impressions WHERE event_time::DATE <> '2025-02-05'
    UNION ALL
    SELECT event_time, min(landed_at) FROM impressions WHERE event_time::DATE = '2025-02-05'
    GROUP BY {FEED_COLUMNS}
)
SELECT * FROM (SELECT event_time::DATE AS event_day, count(*) AS rows_before
               FROM impressions GROUP BY ALL)
JOIN (SELECT event_time::DATE AS event_day, count(*) AS rows_after,
             max(landed_at) AS last_landed_at
      FROM restated GROUP BY ALL) USING (event_day)
"""

MERGED_IMPRESSIONS = f"""
WITH winners AS {latest_line_per_key(typed_feed("len(f) = 29 AND f[29] <> ''"), "impression_id")}
SELECT *, 'kept' AS action FROM impressions ANTI JOIN winners USING (impression_id)
UNION ALL
SELECT * EXCLUDE (line_id),
       if(impression_id IN (SELECT impression_id FROM impressions), 'updated', 'inserted')
FROM winners
"""

DAILY_COUNTS = """
SELECT event_time::DATE AS event_day, advertiser_id, count(*) AS impressions,
       count(*) FILTER (landed_at::DATE > event_time::DATE) AS late_impressions,
       count(DISTINCT landed_at::DATE) AS loads, max(landed_at::DATE) AS last_load
FROM impressions GROUP BY ALL
"""

UPSERTED_ADVERTISERS = f"""
WITH incoming AS (
    SELECT line_id, {try_cast_integer("f[1]")} AS advertiser_id,
           list_transform(f[2:4], lambda v: nullif(v, '')) AS new_values
    FROM {lines_with_fields("advertiser_lines", "len(f) = 4", QUOTED_FIELDS)}
    WHERE advertiser_id IS NOT NULL
), merged AS (
    SELECT advertiser_id, old_values, coalesce(new_values, old_values) AS v
    FROM (SELECT advertiser_id, [advertiser_name, advertiser_type, advertiser_region] AS old_values
          FROM {CURRENT_ADVERTISERS})
    FULL JOIN {latest_line_per_key("incoming", "advertiser_id")} USING (advertiser_id)
)
SELECT advertiser_id, v[1] AS advertiser_name, v[2] AS advertiser_type, v[3] AS advertiser_region,
       CASE WHEN old_values IS NULL THEN 'inserted'
            WHEN v IS DISTINCT FROM old_values THEN 'updated' ELSE 'unchanged' END AS action
FROM merged
"""

ADVERTISER_VERSIONS = """
WITH loads AS (
    SELECT *, [advertiser_name, advertiser_type, advertiser_region] AS v
    FROM advertisers WHERE advertiser_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY advertiser_id, loaded_at ORDER BY row_id DESC) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY advertiser_id ORDER BY loaded_at)
)
SELECT advertiser_id, (row_number() OVER by_time)::INTEGER AS version_no,
       advertiser_name, advertiser_type, advertiser_region,
       loaded_at AS valid_from, lead(loaded_at) OVER by_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW by_time AS (PARTITION BY advertiser_id ORDER BY loaded_at)
"""

NAMES_PER_ADVERTISER = """
SELECT advertiser_id, count(*) AS row_count, count(advertiser_name) AS name_count,
       coalesce(string_agg(advertiser_name, '|' ORDER BY row_id), '') AS names
FROM advertisers WHERE advertiser_id IS NOT NULL GROUP BY advertiser_id
"""

_NAMED_IDS = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, {dimension}_id::VARCHAR AS member_id, {name} AS name,"
    f" event_time FROM impressions WHERE {dimension}_id IS NOT NULL"
    for dimension, name in NAME_COLUMNS.items()
)

DIMENSION_MEMBERS = f"""
WITH pairs AS ({_NAMED_IDS}), usual AS (
    SELECT dimension, member_id, name AS member_name FROM pairs WHERE name IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY dimension, member_id ORDER BY count(*) DESC, name) = 1
)
SELECT dimension, member_id, member_name, count(*) AS impressions,
       count(*) FILTER (name IS DISTINCT FROM member_name) AS deviating_rows,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM pairs LEFT JOIN usual USING (dimension, member_id) GROUP BY 1, 2, 3
"""
