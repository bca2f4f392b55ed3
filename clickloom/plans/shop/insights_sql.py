"""DuckDB SQL reference queries for the behaviour log analytics jobs."""

from clickloom.plans.shop.season_sql import LOG_CTE, WEEKDAY_BUYS


def shared_prefixes_sql(key: str) -> str:
    """Build a query for the longest geohash prefix shared by two events with the same key.

    Comparing adjacent values in sort order is sufficient to find the longest common prefix.
    """
    return f"""
        SELECT {key}, count(*) AS located_rows,
               CASE WHEN count(*) = 1 THEN min(place) ELSE first(common ORDER BY length(common) DESC, common) END
                   AS shared_prefix
        FROM (SELECT {key}, place,
                     left(place, len([n FOR n IN range(1, length(place) + 1) IF left(place, n) = left(previous, n)]))
                         AS common
              FROM (SELECT {key}, user_geohash AS place,
                           lag(user_geohash, 1, '') OVER (PARTITION BY {key} ORDER BY user_geohash) AS previous
                    FROM behavior_log WHERE user_geohash <> ''))
        GROUP BY {key}
    """


BUYS_WITH_CALENDAR = f"""
WITH {LOG_CTE}
SELECT user_id, item_id, category_id, ts, event_day, isodow(ts)::INTEGER AS weekday_no,
       DATE '2014-12-18' - event_day AS days_before,
       date_diff('hour', event_hour, TIMESTAMP '2014-12-18 00:00:00') AS hours_before
FROM log
WHERE behavior = 4 AND event_day BETWEEN '2014-12-04' AND '2014-12-17' AND event_day <> '2014-12-12'
"""

CLICK_TO_BUY_HOURS = f"""
WITH {LOG_CTE},
buys AS (
    SELECT *, lag(buy_ts) OVER (PARTITION BY user_id, item_id ORDER BY buy_ts) AS previous_buy
    FROM (SELECT DISTINCT user_id, item_id, event_hour AS buy_ts FROM log WHERE behavior = 4)
)
SELECT user_id, item_id, buy_ts, date_diff('hour', min(event_hour), buy_ts) AS delay_hours
FROM buys JOIN log USING (user_id, item_id)
WHERE behavior = 1 AND event_hour < buy_ts AND (previous_buy IS NULL OR event_hour > previous_buy)
GROUP BY user_id, item_id, buy_ts
"""

CATEGORY_WEEKDAY_BUYS = f"SELECT category_id, {WEEKDAY_BUYS} FROM behavior_log WHERE behavior = 4 GROUP BY category_id"

USER_GEOHASH_PREFIXES = f"""
SELECT user_id, coalesce(located_rows, 0) AS located_rows, coalesce(shared_prefix, '') AS shared_prefix
FROM (SELECT DISTINCT user_id FROM behavior_log) LEFT JOIN ({shared_prefixes_sql("user_id")}) USING (user_id)
"""

FILLED_CATALOG = f"""
SELECT item_id, coalesce(nullif(item_geohash, ''), shared_prefix, '') AS item_geohash, category_id,
       nullif(item_catalog.item_geohash, '') IS NULL AS was_missing
FROM item_catalog LEFT JOIN ({shared_prefixes_sql("item_id")}) USING (item_id)
"""

GEO_FEATURES = f"""
WITH {LOG_CTE},
recent AS (SELECT * FROM catalog_log WHERE event_day BETWEEN '2014-11-18' AND '2014-12-16'),
located AS (
    SELECT user_id, item_id, unnest([left(user_geohash, n) FOR n IN range(1, length(user_geohash) + 1)]) AS prefix,
           count(*) OVER (PARTITION BY user_id) AS buys, count(DISTINCT user_id) OVER (PARTITION BY item_id) AS buyers
    FROM recent WHERE behavior = 4 AND user_geohash <> ''
),
user_areas AS (
    SELECT user_id, first(prefix ORDER BY length(prefix) DESC, prefix) AS user_area
    FROM (SELECT user_id, prefix FROM located GROUP BY ALL HAVING 5 * count(*) >= 4 * max(buys)) GROUP BY user_id
),
buyer_areas AS (
    SELECT item_id, first(prefix ORDER BY length(prefix) DESC, prefix) AS buyer_area
    FROM (SELECT item_id, prefix FROM located GROUP BY ALL HAVING 5 * count(DISTINCT user_id) >= 4 * max(buyers))
    GROUP BY item_id
),
compared AS (
    SELECT *, CASE WHEN user_area IS NOT NULL THEN coalesce(item_geohash, buyer_area) END AS place,
           len([n FOR n IN range(1, length(place) + 1) IF left(place, n) = left(user_area, n)])::INTEGER AS shared
    FROM (SELECT DISTINCT user_id, item_id FROM recent)
    LEFT JOIN user_areas USING (user_id) LEFT JOIN buyer_areas USING (item_id)
    LEFT JOIN (SELECT DISTINCT item_id, item_geohash FROM item_catalog WHERE item_geohash <> '') USING (item_id)
)
SELECT user_id, item_id, user_area, buyer_area, first(place ORDER BY shared DESC, place) AS nearest_place,
       max(shared) AS shared_chars
FROM compared GROUP BY ALL
"""
