"""DuckDB SQL reference queries for the news export and warehouse jobs."""

from clickloom.plans.news.cleaning_sql import CLEANED_VISITS_CTE

EXPORTED_LINES = rf"""
WITH {CLEANED_VISITS_CTE}
SELECT seq,
       concat_ws(chr(9), user_id, news_id, visit_epoch, strftime(visit_ts, '%Y-%m-%d %H:%M:%S'),
                 epoch(post_ts)::BIGINT - 8 * 3600, strftime(post_ts, '%Y-%m-%d %H:%M:%S'),
                 regexp_replace(coalesce(news_title, ''), '[\t\r\n]', ' ', 'g'),
                 regexp_replace(coalesce(news_content, ''), '[\t\r\n]', ' ', 'g')) AS tsv_line
FROM cleaned
"""

WAREHOUSE_COUNTS = f"""
WITH {CLEANED_VISITS_CTE}
SELECT unnest(['visits', 'visit_ages']) AS table_name, count(*) AS row_count,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT news_id) AS distinct_articles
FROM cleaned
UNION ALL
SELECT 'stale_visits', count(*), count(DISTINCT user_id), count(DISTINCT news_id) FROM cleaned WHERE age_seconds > 86400
UNION ALL
SELECT 'oldest_visits', count(DISTINCT news_id), NULL, count(DISTINCT news_id) FROM cleaned WHERE given_ts IS NULL
UNION ALL
SELECT unnest(['article_regions', 'articles']), count(DISTINCT news_id), NULL, count(DISTINCT news_id) FROM cleaned
UNION ALL
SELECT 'readers', count(DISTINCT user_id), count(DISTINCT user_id), NULL FROM cleaned
"""

TRANSFERRED_VISITS = """
SELECT seq, user_id, news_id, visit_epoch, news_title, post_text, length(news_content) AS content_chars
FROM news_visits
"""

REWRITTEN_VISITS = """
SELECT seq, user_id, news_id, visit_epoch, news_title, nullif(post_text, 'NULL') AS post_text
FROM news_visits WHERE news_content IS DISTINCT FROM 'NULL'
"""
