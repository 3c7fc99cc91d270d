"""DuckDB SQL for the expected final output of each streaming plan, computed over full tables."""

from feedmill.plans.common_sql import FEED_COLUMNS, FEED_IDS, SESSION_ROWS, window_start

ADVERTISER_WINDOW_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, advertiser_id,
       count(*) AS impressions
FROM (SELECT *, {window_start("event_time")} AS window_start FROM impressions)
GROUP BY window_start, advertiser_id
"""

ON_TIME_SLIDING_COUNTS = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, country_id,
       count(*) AS impressions
FROM (SELECT country_id,
             {window_start("event_time")} - to_seconds(unnest([0, 15, 30, 45])) AS window_start
      FROM impressions WHERE landed_at <= event_time + INTERVAL 1 HOUR)
GROUP BY window_start, country_id
"""

SESSIONS = f"""
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS impressions
FROM {SESSION_ROWS} GROUP BY user_id, session_no
"""

FIRST_DELIVERIES = f"""
SELECT * FROM impressions
QUALIFY impression_id IS NULL OR row_number() OVER (
    PARTITION BY impression_id
    ORDER BY landed_at, {FEED_COLUMNS.replace(",", " NULLS FIRST,")}) = 1
"""

DELIVERY_ALERTS = """
WITH totals AS (
    SELECT order_id, landed_at, count(*) OVER (PARTITION BY order_id ORDER BY landed_at) AS total
    FROM impressions WHERE order_id IS NOT NULL
)
SELECT order_id, (10 ** digits)::BIGINT AS milestone, min(landed_at) AS reached_at,
       min(total) AS delivered
FROM (SELECT *, unnest(range(1, length(total::VARCHAR))) AS digits FROM totals)
GROUP BY ALL
"""

FEED_MATCHES = f"""
SELECT line_id, impression_id, advertiser_id, feed.landed_at AS feed_landed_at,
       impressions.landed_at AS table_landed_at
FROM {FEED_IDS} feed JOIN impressions USING (impression_id)
WHERE impressions.landed_at BETWEEN feed.landed_at - INTERVAL 6 HOUR
                                AND feed.landed_at + INTERVAL 6 HOUR
"""

LATEST_ADVERTISER_LOADS = """
SELECT advertiser_id, row_id, advertiser_name, advertiser_type, advertiser_region, loaded_at,
       count(*) OVER (PARTITION BY advertiser_id) AS rows_seen
FROM advertisers WHERE advertiser_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY advertiser_id)
"""
