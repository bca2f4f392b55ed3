"""DuckDB reference queries for the purchase training data jobs."""

from clickloom.plans.shop.features_sql import (
    item_profile_sql,
    pair_activity_sql,
    pair_recency_sql,
    user_activity_sql,
    weekly_counts_sql,
)
from clickloom.plans.shop.season_sql import (
    LOG_CTE,
    WEEKDAY_BUYS,
    alias_columns,
    bought_on,
    trailing_count_exprs,
)


def prefix_columns(query: str, key: str, prefix: str) -> str:
    return rf"""(SELECT {key}, COLUMNS(* EXCLUDE ({key})) AS "{prefix}\0" FROM ({query}))"""


def training_set(user_query: str, item_query: str) -> str:
    return f"""
        WITH {LOG_CTE},
        history AS (SELECT * FROM catalog_log WHERE event_day BETWEEN '2014-11-18' AND '2014-12-16'),
        recent AS (SELECT user_id, item_id, {alias_columns(trailing_count_exprs("2014-12-17"))} FROM history GROUP BY user_id, item_id)
        SELECT *, ({bought_on("2014-12-17", "pairs")})::INTEGER AS label
        FROM ({pair_activity_sql("history")}) AS pairs
        JOIN recent USING (user_id, item_id)
        JOIN {prefix_columns(user_query, "user_id", "u_")} USING (user_id)
        JOIN {prefix_columns(item_query, "item_id", "i_")} USING (item_id)
    """


def format_decimal(column: str) -> str:
    rounded = f"(round_even({column}::DECIMAL(38, 15) * 1000000000, 0)::DECIMAL(28, 0) * 0.000000001)::DECIMAL(28, 9)"
    return f"rtrim(rtrim({rounded}::VARCHAR, '0'), '.')"


def labeled_pair_lines(day: str) -> str:
    history = f"(SELECT * FROM log WHERE event_day BETWEEN DATE '{day}' - 29 AND DATE '{day}' - 1)"
    return f"""
        SELECT DATE '{day}' AS target_day, user_id, item_id, label,
               label || ',' || user_id || '-' || item_id || ','
                     || concat_ws('-', *COLUMNS(* EXCLUDE (user_id, item_id, label))) AS feature_line
        FROM (
            SELECT user_id, item_id, label,
                   coalesce(COLUMNS(* EXCLUDE (user_id, item_id, label, gap_hours))::VARCHAR, 'null')
            FROM (SELECT * REPLACE ({format_decimal("conversion")} AS conversion) FROM ({pair_activity_sql(history)}))
            JOIN (SELECT user_id, item_id, {WEEKDAY_BUYS}, {alias_columns(trailing_count_exprs(day))} FROM {history} GROUP BY ALL)
                USING (user_id, item_id)
            JOIN ({pair_recency_sql(history, day)}) USING (user_id, item_id)
            JOIN (SELECT DISTINCT user_id, item_id, (behavior = 4)::INTEGER AS label FROM log WHERE event_day = '{day}')
                USING (user_id, item_id))
    """


CLICKED_PROFILES_CTE = f"""
profiles AS (
    SELECT user_id, item_id, click_n, click_days, buy_n, buy_days, conversion,
           click_age_days, buy_to_click_days, fav_pending, cart_pending, gap_hours
    FROM ({pair_activity_sql("history")}) JOIN ({pair_recency_sql("history")}) USING (user_id, item_id)
    WHERE click_n > 0
)
"""

PURCHASE_TARGETS = f"""
WITH {LOG_CTE} SELECT DISTINCT user_id, item_id FROM catalog_log WHERE behavior = 4 AND event_day = '2014-12-18'
"""

TRAINING_SET = training_set(user_activity_sql("history"), item_profile_sql("history"))

WEEKLY_TRAINING_SET = training_set(
    f"SELECT * FROM ({user_activity_sql('history')}) JOIN ({weekly_counts_sql('history', 'user_id')}) USING (user_id)",
    f"SELECT * FROM ({item_profile_sql('history')}) JOIN ({weekly_counts_sql('history', 'item_id')}) USING (item_id)",
)

PROFILE_FEATURE_SET = f"""
WITH {LOG_CTE},
history AS (SELECT * FROM log WHERE event_day BETWEEN '2014-11-18' AND '2014-12-17'),
{CLICKED_PROFILES_CTE}
SELECT profiles.*, users.* EXCLUDE (user_id),
       i_click_n, i_fav_n, i_cart_n, i_buy_n, i_click_users, i_fav_users, i_cart_users, i_buy_users,
       i_buys_per_buyer, i_buyers_1, i_buyers_2, i_buyers_3, i_buyers_more, i_gap_hours
FROM profiles
JOIN {prefix_columns(user_activity_sql("history"), "user_id", "u_")} AS users USING (user_id)
JOIN {prefix_columns(item_profile_sql("history"), "item_id", "i_")} USING (item_id)
"""

SPARSE_FEATURE_LINES = f"""
WITH {LOG_CTE},
history AS (SELECT * FROM log WHERE event_day BETWEEN '2014-11-19' AND '2014-12-18'),
{CLICKED_PROFILES_CTE}
SELECT user_id, item_id,
       concat_ws(' ', user_id || '-' || item_id, '1:' || click_n, '2:' || click_days, '3:' || buy_n, '4:' || buy_days,
                 '5:' || {format_decimal("conversion")}, '6:' || click_age_days, '7:' || buy_to_click_days,
                 '8:' || fav_pending, '9:' || cart_pending, '10:' || {format_decimal("gap_hours")}) AS sparse_line
FROM profiles
"""

DENSE_TRAINING_LINES = f"""
WITH {LOG_CTE},
pairs AS (
    SELECT user_id, item_id, [{", ".join(trailing_count_exprs("2014-12-17").values())}] AS counts
    FROM log WHERE event_day BETWEEN '2014-11-18' AND '2014-12-16' GROUP BY user_id, item_id
),
labeled AS (SELECT *, ({bought_on("2014-12-17", "pairs")})::INTEGER AS label FROM pairs)
SELECT user_id, item_id, label,
       label || ',' || user_id || '-' || item_id || ',' || array_to_string(counts, ' ') AS dense_line
FROM labeled WHERE label = 0 OR list_sum(counts) > 0
"""

LABELED_PAIR_LINES = f"WITH {LOG_CTE} {labeled_pair_lines('2014-12-17')} UNION ALL {labeled_pair_lines('2014-12-18')}"

EVENT_LABELS = f"""
WITH {LOG_CTE},
known AS (
    SELECT user_id, item_id, count(*) FILTER (behavior = 1) AS click_n, count(*) FILTER (behavior = 4) AS buy_n
    FROM log WHERE event_day BETWEEN '2014-11-18' AND '2014-12-17' GROUP BY user_id, item_id HAVING click_n > 0
)
SELECT known.*, (behavior = 4)::INTEGER AS label
FROM known JOIN log USING (user_id, item_id) WHERE event_day = '2014-12-18'
"""
