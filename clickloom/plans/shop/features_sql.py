"""DuckDB SQL reference queries for the feature jobs. Each query builder takes the name of an events table."""

from clickloom.plans.shop.season_sql import (
    BUY_SECOND_ORDER,
    BEHAVIOR_CODES,
    FUNNEL_ORDER,
    LOG_CTE,
    WEEKDAY_BUYS,
    alias_columns,
    count_per_behavior,
    trailing_count_exprs,
)


def pair_activity_sql(events_table: str) -> str:
    return f"""
        SELECT user_id, item_id, {count_per_behavior("*", "n", BUY_SECOND_ORDER)},
               {count_per_behavior("DISTINCT event_day", "days", BUY_SECOND_ORDER)},
               CASE WHEN click_n = 0 THEN 0 ELSE buy_n / click_n END AS conversion
        FROM {events_table} GROUP BY user_id, item_id
    """


def buy_gaps_sql(events_table: str, keys: str) -> str:
    return f"""
        SELECT {keys}, avg(gap) AS gap
        FROM (SELECT {keys},
                     date_diff('hour', lag(event_hour) OVER (PARTITION BY {keys} ORDER BY event_hour), event_hour)
                         AS gap
              FROM (SELECT DISTINCT {keys}, event_hour FROM {events_table} WHERE behavior = 4))
        GROUP BY {keys}
    """


def pair_recency_sql(events_table: str, as_of: str = "2014-12-18") -> str:
    return f"""
        SELECT user_id, item_id,
               coalesce(last_buy <= last_fav, false)::INTEGER AS fav_pending,
               coalesce(last_buy <= last_cart, false)::INTEGER AS cart_pending,
               CASE WHEN last_buy > last_click THEN NULL ELSE DATE '{as_of}' - last_click::DATE END
                   AS click_age_days,
               last_click::DATE - (
                   SELECT max(event_day) FROM {events_table} AS buy
                   WHERE buy.user_id = latest.user_id AND buy.item_id = latest.item_id
                     AND buy.behavior = 4 AND buy.event_hour < latest.last_click) AS buy_to_click_days,
               coalesce(gap, 0) AS gap_hours
        FROM (SELECT user_id, item_id,
                     {", ".join(f"max(event_hour) FILTER (behavior = {BEHAVIOR_CODES[name]}) AS last_{name}" for name in BEHAVIOR_CODES)}
              FROM {events_table} GROUP BY ALL) AS latest
        LEFT JOIN ({buy_gaps_sql(events_table, "user_id, item_id")}) USING (user_id, item_id)
    """


def user_activity_sql(events_table: str) -> str:
    return f"""
        SELECT user_id, {count_per_behavior("DISTINCT item_id", "items", BUY_SECOND_ORDER)}, {count_per_behavior("*", "n", FUNNEL_ORDER)},
               buy_n / greatest(click_n, 1) AS buy_per_click, buy_n / greatest(fav_n, 1) AS buy_per_fav,
               buy_n / greatest(cart_n, 1) AS buy_per_cart
        FROM {events_table} GROUP BY user_id
    """


def item_profile_sql(events_table: str) -> str:
    return f"""
        SELECT totals.*, buyers.* EXCLUDE (item_id),
               CASE WHEN buy_users = 0 THEN 0 ELSE buy_n / buy_users END AS buys_per_buyer,
               coalesce(gap, 0) AS gap_hours
        FROM (SELECT item_id, {count_per_behavior("DISTINCT user_id", "users", FUNNEL_ORDER)}, {count_per_behavior("*", "n", FUNNEL_ORDER)}
              FROM {events_table} GROUP BY item_id) AS totals
        JOIN (SELECT item_id, count(*) FILTER (buys = 1) AS buyers_1, count(*) FILTER (buys = 2) AS buyers_2,
                     count(*) FILTER (buys = 3) AS buyers_3, count(*) FILTER (buys > 3) AS buyers_more
              FROM (SELECT item_id, user_id, count(*) FILTER (behavior = 4) AS buys FROM {events_table} GROUP BY ALL)
              GROUP BY item_id) AS buyers USING (item_id)
        LEFT JOIN ({buy_gaps_sql(events_table, "item_id")}) USING (item_id)
    """


def weekly_counts_sql(events_table: str, key: str) -> str:
    count_exprs = ", ".join(
        f"""count(*) FILTER (behavior = {BEHAVIOR_CODES[name]} AND event_day <> DATE '2014-12-12'
                             AND (DATE '2014-12-16' - event_day) // 7 + 1 = {week}) AS {name}_week{week}"""
        for name in BUY_SECOND_ORDER
        for week in (1, 2, 3)
    )
    return f"SELECT {key}, {count_exprs} FROM {events_table} WHERE event_day BETWEEN '2014-11-18' AND '2014-12-16' GROUP BY {key}"


PAIR_ACTIVITY = f"WITH {LOG_CTE} {pair_activity_sql('log')}"

PAIR_CONVERSION = (
    f"SELECT user_id, item_id, conversion FROM ({PAIR_ACTIVITY}) WHERE click_n > 0"
)

PAIR_TRAILING_COUNTS = f"""
WITH {LOG_CTE}
SELECT user_id, item_id, {alias_columns(trailing_count_exprs("2014-12-18"))}
FROM log WHERE event_day BETWEEN '2014-11-19' AND '2014-12-17' GROUP BY user_id, item_id
"""

PAIR_WEEKDAY_BUYS = f"SELECT user_id, item_id, {WEEKDAY_BUYS} FROM behavior_log GROUP BY user_id, item_id"

PAIR_RECENCY = f"""
WITH {LOG_CTE}, history AS (SELECT * FROM log WHERE event_day <= '2014-12-17')
{pair_recency_sql("history")}
"""

DAILY_ITEM_RANKS = """
SELECT *, rank() OVER (PARTITION BY user_id, event_day ORDER BY click_n DESC) AS click_rank,
       rank() OVER (PARTITION BY user_id, event_day ORDER BY fav_n DESC) AS fav_rank
FROM (SELECT user_id, ts::DATE AS event_day, item_id,
             count(*) FILTER (behavior = 1) AS click_n, count(*) FILTER (behavior = 2) AS fav_n
      FROM behavior_log GROUP BY ALL HAVING click_n > 0)
"""

BEHAVIOR_TIMELINES = """
SELECT user_id, item_id, behavior, list_sort(list(DISTINCT strftime(ts, '%Y-%m-%d %H'))) AS active_hours
FROM behavior_log WHERE behavior BETWEEN 1 AND 4 GROUP BY ALL
"""

USER_ACTIVITY = user_activity_sql("behavior_log")

USER_WEEKLY_COUNTS = f"WITH {LOG_CTE} {weekly_counts_sql('log', 'user_id')}"

USER_PROMO_COUNTS = f"""
SELECT user_id, {count_per_behavior("*", "n", BUY_SECOND_ORDER)}
FROM behavior_log WHERE ts::DATE = '2014-12-12' AND behavior BETWEEN 1 AND 4
GROUP BY user_id HAVING count(DISTINCT behavior) = 4
"""

ITEM_PROFILE = f"WITH {LOG_CTE} {item_profile_sql('log')}"

ITEM_WEEKLY_COUNTS = f"WITH {LOG_CTE} {weekly_counts_sql('log', 'item_id')}"
