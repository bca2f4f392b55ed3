"""DuckDB reference queries for the expected output of the rule-based jobs."""

from clickloom.plans.shop.season_sql import (
    LOG_CTE,
    EVALUATION_METRICS,
    bought_on,
    trailing_count_exprs,
)


def open_carts_sql(events_table: str) -> str:
    return f"""
        SELECT DISTINCT event_day AS rule_day, user_id, item_id
        FROM {events_table} AS cart
        WHERE behavior = 3 AND NOT EXISTS (
            SELECT 1 FROM {events_table} AS buy
            WHERE buy.behavior = 4 AND buy.user_id = cart.user_id AND buy.event_day = cart.event_day
              AND (buy.item_id = cart.item_id OR buy.category_id = cart.category_id))
    """


DAILY_PREDICTIONS_CTE = f"""
daily_predictions AS (
    SELECT rule_day, user_id, item_id, count(*) FILTER (behavior = 4) / count(*) FILTER (behavior = 1) AS conversion,
           (row_number() OVER (PARTITION BY rule_day ORDER BY conversion DESC, user_id, item_id))::INTEGER AS place
    FROM ({open_carts_sql("catalog_log")}) AS carts JOIN catalog_log USING (user_id, item_id)
    WHERE event_day <= rule_day
      AND (SELECT bool_and(buy.event_day = '2014-12-12') FROM catalog_log AS buy
           WHERE buy.behavior = 4 AND buy.user_id = carts.user_id AND buy.event_day <= carts.rule_day) IS NOT TRUE
    GROUP BY rule_day, user_id, item_id
    HAVING bool_or(behavior = 1)
    QUALIFY place <= 500
)
"""

ACTIVITY_SCORES_CTE = f"""
scores AS (
    SELECT user_id, item_id,
           count(*) FILTER (behavior BETWEEN 1 AND 4)
               + count(DISTINCT (behavior, event_day)) FILTER (behavior BETWEEN 1 AND 4)
               + {" + ".join(trailing_count_exprs("2014-12-18").values())} AS score,
           bool_or(behavior = 3 AND event_day = '2014-12-17')
               AND NOT bool_or(behavior = 4 AND event_day = '2014-12-17') AS is_open_cart
    FROM catalog_log WHERE event_day BETWEEN '2014-11-19' AND '2014-12-17' GROUP BY user_id, item_id
)
"""

ACTUAL_PAIRS = "(SELECT count(DISTINCT (user_id, item_id)) FROM catalog_log WHERE behavior = 4 AND event_day = {day})"

RULE_PREDICTIONS = f"""
WITH {LOG_CTE}, {DAILY_PREDICTIONS_CTE}
SELECT user_id, item_id, conversion, place FROM daily_predictions WHERE rule_day = '2014-12-18'
"""

DAILY_RULE_SCORES = f"""
WITH {LOG_CTE}, {DAILY_PREDICTIONS_CTE},
counts AS (
    SELECT rule_day,
           (SELECT count(*) FROM daily_predictions AS p WHERE p.rule_day = days.rule_day) AS predicted,
           {ACTUAL_PAIRS.format(day="days.rule_day + 1")} AS actual,
           (SELECT count(DISTINCT (user_id, item_id)) FROM daily_predictions AS p JOIN log USING (user_id, item_id)
            WHERE p.rule_day = days.rule_day AND behavior = 4 AND event_day = p.rule_day + 1) AS hits
    FROM (SELECT DATE '2014-11-18' + n::INTEGER AS rule_day FROM range(30) AS numbers (n)) AS days
)
SELECT *, {EVALUATION_METRICS} FROM counts
"""

CARTS_OF_UNLISTED_USERS = f"""
WITH {LOG_CTE}
SELECT * FROM (
    SELECT 'all' AS log_scope, * FROM ({open_carts_sql("log")})
    UNION ALL
    SELECT 'catalog', * FROM ({open_carts_sql("catalog_log")})
)
WHERE rule_day IN ('2014-12-17', '2014-12-18')
  AND user_id NOT IN (SELECT user_id FROM excluded_users WHERE user_id IS NOT NULL)
"""

PROMO_BUYERS = """
SELECT user_id, bool_and(ts::DATE = '2014-12-12') AS only_promo
FROM behavior_log WHERE behavior = 4 GROUP BY user_id HAVING bool_or(ts::DATE = '2014-12-12')
"""

CART_RULE_SCORES = f"""
WITH {LOG_CTE},
rules (rule_name, first_day, last_day) AS (VALUES
    ('cart_not_bought', DATE '2014-12-17', DATE '2014-12-17'),
    ('strict_1_day', DATE '2014-12-17', DATE '2014-12-17'),
    ('strict_3_days', DATE '2014-12-15', DATE '2014-12-17'),
    ('bought', DATE '2014-12-17', DATE '2014-12-17'),
    ('promo_not_bought', DATE '2014-12-12', DATE '2014-12-12')),
guesses AS (
    SELECT rule_name, user_id, item_id
    FROM rules JOIN catalog_log ON event_day BETWEEN first_day AND last_day
    GROUP BY rule_name, user_id, item_id
    HAVING CASE rule_name
        WHEN 'bought' THEN bool_or(behavior = 4)
        WHEN 'promo_not_bought' THEN NOT bool_or(behavior = 4)
        WHEN 'cart_not_bought' THEN bool_or(behavior = 3) AND NOT bool_or(behavior = 4)
        ELSE count(*) FILTER (behavior = 3) = 1 AND bool_or(behavior = 1) AND NOT bool_or(behavior = 4) END
),
marked AS (SELECT *, {bought_on("2014-12-18", "guesses")} AS is_hit FROM guesses),
counts AS (
    SELECT rule_name, count(user_id) AS predicted, {ACTUAL_PAIRS.format(day="'2014-12-18'")} AS actual,
           count(*) FILTER (is_hit) AS hits
    FROM rules LEFT JOIN marked USING (rule_name) GROUP BY rule_name
)
SELECT *, {EVALUATION_METRICS} FROM counts
"""

CART_RULE_HITS = f"""
WITH {LOG_CTE},
carts AS (
    SELECT user_id, item_id FROM catalog_log WHERE event_day = '2014-12-17' AND behavior = 3
    EXCEPT
    SELECT user_id, item_id FROM catalog_log WHERE event_day = '2014-12-17' AND behavior = 4
)
SELECT *, {bought_on("2014-12-18", "carts")} AS is_hit FROM carts
"""

REPURCHASE_CANDIDATES = f"""
WITH {LOG_CTE}
SELECT user_id, item_id FROM catalog_log WHERE event_day BETWEEN '2014-11-18' AND '2014-12-18'
GROUP BY user_id, item_id HAVING bool_or(behavior = 4) AND count(*) FILTER (behavior = 3) > 1
"""

REPURCHASE_RULE_SCORES = f"""
WITH {LOG_CTE},
buyers AS (
    SELECT user_id, item_id, count(*) FILTER (behavior = 3) AS carts
    FROM catalog_log WHERE event_day BETWEEN '2014-11-18' AND '2014-12-17'
    GROUP BY user_id, item_id HAVING bool_or(behavior = 4)
),
marked AS (SELECT *, {bought_on("2014-12-18", "buyers")} AS is_hit FROM buyers),
counts AS (
    SELECT carts_above, count(user_id) AS predicted, {ACTUAL_PAIRS.format(day="'2014-12-18'")} AS actual,
           count(*) FILTER (is_hit) AS hits
    FROM (VALUES (0), (1), (2), (3)) AS thresholds (carts_above) LEFT JOIN marked ON carts > carts_above
    GROUP BY carts_above
)
SELECT *, {EVALUATION_METRICS} FROM counts
"""

TOP_PAIRS_BY_ACTIVITY = f"""
WITH {LOG_CTE}, {ACTIVITY_SCORES_CTE}
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY score DESC, user_id, item_id))::INTEGER AS place,
       user_id, item_id, score
FROM (SELECT 'overall' AS ranking, * FROM scores UNION ALL SELECT 'open_cart', * FROM scores WHERE is_open_cart)
QUALIFY place <= 461
"""

ACTIVITY_SCORE_AREAS = f"""
WITH {LOG_CTE}, {ACTIVITY_SCORES_CTE},
labeled AS (SELECT score, {bought_on("2014-12-18", "scores")} AS is_positive FROM scores),
points AS (
    SELECT DISTINCT score,
           sum(is_positive::INTEGER) OVER above / sum(is_positive::INTEGER) OVER () AS recall,
           sum((NOT is_positive)::INTEGER) OVER above / sum((NOT is_positive)::INTEGER) OVER () AS fallout,
           avg(is_positive::INTEGER) OVER above AS exactness
    FROM labeled WINDOW above AS (ORDER BY score DESC)
),
trapezoids AS (
    SELECT (fallout - lag(fallout, 1, 0) OVER down) * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER down)
               * (exactness + coalesce(lag(exactness) OVER down, exactness)) / 2 AS pr
    FROM points WINDOW down AS (ORDER BY score DESC)
)
SELECT count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
       CASE WHEN positives * negatives > 0 THEN (SELECT sum(roc) FROM trapezoids) END AS roc_auc,
       CASE WHEN positives * negatives > 0 THEN (SELECT sum(pr) FROM trapezoids) END AS pr_auc
FROM labeled
"""

REPEAT_PURCHASES = f"""
WITH {LOG_CTE},
counts AS (
    SELECT target, user_id, item_id, behavior, count(*) AS event_rows
    FROM catalog_log JOIN (VALUES (DATE '2014-12-18'), (DATE '2014-12-19')) AS targets(target)
        ON event_day BETWEEN target - 30 AND target - 1
    GROUP BY target, user_id, item_id, behavior
    QUALIFY bool_or(behavior = 4) OVER (PARTITION BY target, user_id, item_id)
),
bought AS (SELECT DISTINCT user_id, item_id, 1 AS hit FROM catalog_log WHERE behavior = 4 AND event_day = '2014-12-18'),
chosen AS (
    SELECT code AS behavior, n AS events_above,
           2 * count(hit) / greatest(count(target) + (SELECT count(*) FROM bought), 1) AS backtest_f1
    FROM (SELECT * FROM unnest([1, 2, 3, 4]) AS codes(code), unnest([0, 1, 2, 3]) AS thresholds(n))
    LEFT JOIN (SELECT * FROM counts LEFT JOIN bought USING (user_id, item_id) WHERE target = '2014-12-18')
        ON behavior = code AND event_rows > n
    GROUP BY code, n QUALIFY row_number() OVER (PARTITION BY code ORDER BY backtest_f1 DESC, n) = 1
)
SELECT behavior, user_id, item_id, event_rows, events_above, backtest_f1
FROM counts JOIN chosen USING (behavior) WHERE target = '2014-12-19' AND event_rows > events_above
"""
