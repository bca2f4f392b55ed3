"""DuckDB reference queries for the readership jobs."""

from clickloom.plans.news.cleaning_sql import site_time

VISIT_DAY = f"{site_time('visit_epoch')}::DATE"

ARTICLE_FEATURES = f"""
SELECT news_id, count(*) AS visits, count(DISTINCT user_id) AS readers, count(DISTINCT {VISIT_DAY}) AS visit_days
FROM news_visits GROUP BY news_id
"""

READER_FEATURES = f"""
SELECT user_id, (SELECT count(DISTINCT news_id) FROM news_visits WHERE user_id = daily.user_id) AS articles,
       count(*) AS active_days, avg(visits) AS daily_mean, var_pop(visits) AS daily_variance,
       list(visits ORDER BY visits)[count(*) // 2 + 1] AS daily_median
FROM (SELECT user_id, count(*) AS visits FROM news_visits GROUP BY user_id, {VISIT_DAY}) AS daily
GROUP BY user_id
"""

VISIT_COUNTS = (
    "SELECT user_id, news_id, count(*) AS visits FROM news_visits GROUP BY ALL"
)

REPEAT_READERS = """
SELECT user_id, count(*) AS visits, count(DISTINCT news_id) AS articles
FROM news_visits
WHERE user_id IN (SELECT user_id FROM news_visits GROUP BY user_id, news_id HAVING count(*) > 1)
GROUP BY user_id
"""

DUPLICATE_VISIT_TIMES = """
SELECT user_id, visit_epoch, count(*) AS visits, count(DISTINCT news_id) AS articles
FROM news_visits GROUP BY ALL HAVING count(*) > 1
"""

ARTICLE_DAILY_VISITS = f"""
SELECT news_id, {VISIT_DAY} AS visit_day, count(*) AS visits, count(DISTINCT user_id) AS readers
FROM news_visits GROUP BY ALL
"""

LATEST_VISITS = """
SELECT user_id, seq, news_id, visit_epoch, count(*) OVER (PARTITION BY user_id) AS visits
FROM news_visits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visit_epoch DESC, seq DESC) = 1
"""

BUSIEST_READER_AND_ARTICLE_VISITS = """
SELECT 'reader' AS lookup_kind, * FROM news_visits
WHERE user_id = (SELECT user_id FROM news_visits GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
UNION ALL
SELECT 'article', * FROM news_visits
WHERE news_id = (SELECT news_id FROM news_visits GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""
