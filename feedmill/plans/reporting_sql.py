"""DuckDB reference queries for the reporting plans."""

from feedmill.plans.common_sql import (
    CURRENT_ADVERTISERS,
    PHRASE_FIELDS,
    SESSION_ROWS,
    parse_catalogue_sql,
    lines_with_fields,
    try_cast_integer,
    latest_line_per_key,
    window_start,
)
from feedmill.plans.enrichment_sql import ENRICHED_IMPRESSIONS

IMPRESSIONS_BY_COUNTRY_ADVERTISER = f"""
SELECT country_countryname, advertiser_advertisername, count(*) AS impressions
FROM ({ENRICHED_IMPRESSIONS}) GROUP BY ALL
"""

WINDOW_SUMMARY = f"""
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, count(*) AS impressions,
       count(DISTINCT user_id) AS users, count(DISTINCT advertiser_id) AS advertisers
FROM (SELECT *, {window_start("event_time")} AS window_start FROM impressions)
GROUP BY window_start
"""

GEO_ROLLUP = """
SELECT CASE grouping(country_id, region_name, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region'
            WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country_id, region_name, city, count(*) AS impressions, count(DISTINCT user_id) AS users
FROM impressions GROUP BY ROLLUP (country_id, region_name, city)
"""

TOP_ADVERTISERS_PER_COUNTRY = f"""
WITH ranked AS (
    SELECT country_id, advertiser_id, count(*) AS impressions,
           row_number() OVER (PARTITION BY country_id ORDER BY count(*) DESC, advertiser_id) AS r,
           count(*) / sum(count(*)) OVER (PARTITION BY country_id) AS share
    FROM impressions WHERE country_id IS NOT NULL AND advertiser_id IS NOT NULL
    GROUP BY country_id, advertiser_id
)
SELECT country_id, r::INTEGER AS rank_no, advertiser_id,
       if(row_id IS NULL, '', a.advertiser_name) AS advertiser_name, impressions, share
FROM ranked LEFT JOIN {CURRENT_ADVERTISERS} a USING (advertiser_id) WHERE r <= 5
"""

ORDER_DELIVERY = """
WITH active AS (
    SELECT order_id, event_time::DATE AS event_day, count(*) AS n
    FROM impressions WHERE order_id IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT order_id,
           unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE
               AS event_day
    FROM active GROUP BY order_id
), filled AS (
    SELECT order_id, event_day, coalesce(n, 0) AS n
    FROM calendar LEFT JOIN active USING (order_id, event_day)
)
SELECT order_id, event_day, n AS impressions, (sum(n) OVER by_day)::BIGINT AS running_total,
       running_total / sum(n) OVER (PARTITION BY order_id) AS delivered_share,
       n - lag(n) OVER by_day AS day_change
FROM filled WINDOW by_day AS (PARTITION BY order_id ORDER BY event_day)
"""

BROWSER_OS_MIX = """
SELECT os, coalesce(regexp_extract(browser, '^([A-Za-z]+)/([0-9]+)', 1), '') AS browser_family,
       coalesce(regexp_extract(browser, '^([A-Za-z]+)/([0-9]+)', 2), '') AS major_version,
       count(*) AS impressions, count(*) / sum(count(*)) OVER (PARTITION BY os) AS os_share
FROM impressions GROUP BY os, browser_family, major_version
"""

TRAFFIC_PROFILE = """
WITH slots AS (
    SELECT 'hour' AS kind, unnest(range(24)) AS slot UNION ALL SELECT 'weekday', unnest(range(7))
), seen AS (
    SELECT event_time, unnest(['hour', 'weekday']) AS kind,
           unnest([hour(event_time), dayofweek(event_time)]) AS slot
    FROM impressions
)
SELECT kind, slot::INTEGER AS slot, n AS impressions,
       n / greatest(max(n) OVER (PARTITION BY kind), 1) AS rate
FROM (SELECT kind, slot, count(event_time) AS n
      FROM slots LEFT JOIN seen USING (kind, slot) GROUP BY ALL)
"""

IMPRESSIONS_BY_LANGUAGE = f"""
WITH active AS (
    SELECT line_id, j ->> 'alpha2' AS alpha2,
           list_filter(list_distinct(languages), lambda item: item <> '') AS spoken
    FROM {parse_catalogue_sql(arrays=["languages"], strings=["alpha2"])} WHERE (j ->> 'status') = 'active'
), served AS (
    SELECT if(len(spoken) > 0, spoken, ['']) AS languages
    FROM impressions
    LEFT JOIN {latest_line_per_key(lines_with_fields("country_lines", "len(f) BETWEEN 2 AND 5"))} c
           ON c.f[1] = country_id
    LEFT JOIN {latest_line_per_key("active", "alpha2")} entry ON alpha2 = c.f[2]
)
SELECT language, count(*) AS impressions, fsum(weight) AS weighted_impressions
FROM (SELECT unnest(languages) AS language, 1 / len(languages) AS weight FROM served) GROUP BY ALL
"""

REACH_FREQUENCY = """
WITH viewers AS (
    SELECT advertiser_id, least(count(DISTINCT impression_id), 10)::INTEGER AS frequency
    FROM impressions
    WHERE user_id IS NOT NULL AND advertiser_id IS NOT NULL AND impression_id IS NOT NULL
    GROUP BY advertiser_id, user_id
)
SELECT advertiser_id, frequency, count(*) AS users,
       sum(count(*)) OVER (PARTITION BY advertiser_id ORDER BY frequency DESC)::BIGINT
           AS users_at_least,
       sum(count(*)) OVER (PARTITION BY advertiser_id)::BIGINT AS reach
FROM viewers GROUP BY advertiser_id, frequency
"""

FREQUENCY_CAP_BREACHES = """
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, advertiser_id ORDER BY epoch_us(event_time)
                             RANGE 86399999999 PRECEDING) AS n
    FROM (SELECT DISTINCT user_id, advertiser_id, event_time FROM impressions
          WHERE user_id IS NOT NULL AND advertiser_id IS NOT NULL)
)
SELECT user_id, advertiser_id, count(*) AS views, count(*) FILTER (n > 3) AS breaches,
       max(n) AS peak_load, min(event_time) FILTER (n > 3) AS first_breach_at
FROM loads GROUP BY ALL HAVING max(n) > 3
"""

USER_SESSIONS = f"""
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS impressions, count(DISTINCT advertiser_id) AS advertisers,
       first(site_domain ORDER BY event_time, site_domain) FILTER (site_domain IS NOT NULL)
           AS entry_site
FROM {SESSION_ROWS} GROUP BY ALL
"""

TARGETING_PAIR_COUNTS = """
SELECT left(piece, strpos(piece, '=') - 1) AS target_key,
       substr(piece, strpos(piece, '=') + 1) AS target_value,
       count(*) AS impressions, count(DISTINCT user_id) AS users
FROM (SELECT user_id, unnest(list_distinct(string_split(custom_targeting, ';'))) AS piece
      FROM impressions)
WHERE strpos(piece, '=') > 1 GROUP BY ALL
"""

_IS_FREQUENT = """count(*) OVER (PARTITION BY items)
    >= (SELECT greatest(5, count(DISTINCT user_id) / 500) FROM usual)"""

_LARGER_ITEMSET_CTES = ", ".join(f"""sets_of_{size} AS (
    SELECT user_id, list_append(fewer, segment) AS items
    FROM sets_of_{size - 1} smaller(user_id, fewer) JOIN usual USING (user_id)
    WHERE segment > fewer[-1] QUALIFY {_IS_FREQUENT})""" for size in (2, 3, 4))

FREQUENT_SEGMENT_SETS = f"""
WITH pieces AS (
    SELECT user_id, count(*) OVER (PARTITION BY user_id) AS user_rows,
           unnest(list_distinct(string_split(custom_targeting, ';'))) AS piece
    FROM impressions WHERE user_id IS NOT NULL
), usual AS (
    SELECT user_id, substr(piece, 5) AS segment FROM pieces WHERE piece LIKE 'aud=_%'
    GROUP BY ALL HAVING 2 * count(*) >= max(user_rows)
), sets_of_1 AS (
    SELECT user_id, [segment] AS items FROM usual QUALIFY {_IS_FREQUENT}
), {_LARGER_ITEMSET_CTES}
SELECT array_to_string(items, ';') AS segments, len(items)::INTEGER AS set_size, count(*) AS users,
       count(*) / (SELECT count(DISTINCT user_id) FROM usual) AS support
FROM (FROM sets_of_1 UNION ALL FROM sets_of_2 UNION ALL FROM sets_of_3 UNION ALL FROM sets_of_4)
GROUP BY items
"""

RESERVE_PRICE_BY_BUYER = f"""
SELECT f[50] AS buyer, f[47] AS deal_type, count(*) AS impressions,
       count(*) FILTER (lower(f[37]) = 'true') AS companions, count(price) AS priced,
       sum(price) AS total_price, max(price) AS max_price,
       sum(price)::DOUBLE / count(price) AS mean_price
FROM (SELECT f, if(regexp_full_match(f[49], '[0-9]{{1,9}}([.][0-9]{{1,4}})?'),
                   TRY_CAST(f[49] AS DECIMAL(38, 4)), NULL) AS price
      FROM {lines_with_fields("impression_lines", "len(f) = 53 AND f[50] <> ''")})
GROUP BY ALL
"""

DEPARTMENT_PAYROLL = f"""
WITH employees AS (
    SELECT f[1] AS emp_id, f[3] AS emp_dept, {try_cast_integer("f[7]", "[0-9]{1,9}")} AS salary
    FROM {latest_line_per_key(lines_with_fields("employee_lines", "len(f) = 7", PHRASE_FIELDS))}
)
SELECT f[1] AS dept_id, f[2] AS dept_name, count(emp_id) AS headcount,
       sum(salary)::BIGINT AS payroll, median(salary)::DOUBLE AS median_salary,
       first(emp_id ORDER BY salary DESC, emp_id) FILTER (salary IS NOT NULL) AS top_earner_id
FROM {latest_line_per_key(lines_with_fields("department_lines", "len(f) BETWEEN 1 AND 3", PHRASE_FIELDS))}
LEFT JOIN employees ON emp_dept = f[1]
GROUP BY ALL
"""
