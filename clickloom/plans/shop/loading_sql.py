"""DuckDB SQL reference queries for the shop ingestion jobs."""

from clickloom.plans.lines_sql import feed_fields, is_id
from clickloom.plans.shop.season_sql import LOG_CTE

PARSED_BEHAVIOR_LINES = f"""
WITH lines AS ({feed_fields("behavior", ",")}),
good AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS INTEGER) AS behavior, nullif(f[4], '') AS user_geohash,
           TRY_CAST(f[5] AS BIGINT) AS category_id, try_strptime(f[6], '%Y-%m-%d %H') AS ts
    FROM lines
    WHERE len(f) = 6 AND {is_id("f[1]")} AND {is_id("f[2]")} AND f[3] IN ('1', '2', '3', '4')
      AND (f[5] = '' OR {is_id("f[5]")})
      AND regexp_full_match(f[6], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3])')
      AND year(try_strptime(f[6], '%Y-%m-%d %H')) > 0
)
SELECT lines.line_id, good.line_id IS NOT NULL AS accepted, good.* EXCLUDE (line_id)
FROM lines LEFT JOIN good ON good.line_id = lines.line_id
"""

PARSED_CATALOG_LINES = f"""
WITH lines AS ({feed_fields("catalog", ",")}),
good AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS item_id, nullif(f[2], '') AS item_geohash,
           TRY_CAST(f[3] AS BIGINT) AS category_id
    FROM lines WHERE len(f) = 3 AND {is_id("f[1]")} AND (f[3] = '' OR {is_id("f[3]")})
)
SELECT lines.line_id, good.line_id IS NOT NULL AS accepted, good.* EXCLUDE (line_id)
FROM lines LEFT JOIN good ON good.line_id = lines.line_id
"""

WINDOW_DAY_COUNTS = f"""
WITH {LOG_CTE},
windows (window_name, first_day, last_day) AS (VALUES
    ('train_features', DATE '2014-11-18', DATE '2014-12-16'),
    ('train_labels', DATE '2014-12-17', DATE '2014-12-17'),
    ('test_features', DATE '2014-11-19', DATE '2014-12-17'),
    ('test_labels', DATE '2014-12-18', DATE '2014-12-18'),
    ('final_features', DATE '2014-11-20', DATE '2014-12-18'))
SELECT window_name, event_day, count(*) AS event_rows, count(DISTINCT (user_id, item_id)) AS pairs,
       count(*) FILTER (behavior = 4) AS buys
FROM catalog_log JOIN windows ON event_day BETWEEN first_day AND last_day
GROUP BY ALL
"""

DAILY_CATALOG_EVENTS = f"""
WITH {LOG_CTE}
SELECT event_day, behavior, count(*) AS event_rows, count(DISTINCT (user_id, item_id)) AS pairs
FROM catalog_log GROUP BY ALL
"""

DAILY_OPEN_CARTS = """
SELECT ts::DATE AS event_day, user_id, item_id,
       count(*) FILTER (behavior = 3) AS cart_n, count(*) FILTER (behavior = 1) AS click_n
FROM behavior_log GROUP BY ALL
HAVING bool_or(behavior = 3) AND NOT bool_or(behavior = 4)
"""
