"""DuckDB reference query for the popularity baseline."""

from clickloom.plans.news.training_data_sql import UNSEEN_PAIRS_CTE

POPULAR_UNSEEN_ARTICLES = f"""
WITH {UNSEEN_PAIRS_CTE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, news_id))::INTEGER AS place,
       news_id, score
FROM unseen JOIN (SELECT news_id, count(DISTINCT user_id) AS score FROM news_visits GROUP BY news_id) USING (news_id)
QUALIFY place <= 3
"""
