"""DuckDB SQL reference queries for the recommender training data jobs."""

from clickloom.plans.lines_sql import feed_fields, is_id
from clickloom.plans.news.cleaning_sql import CLEANED_VISITS_CTE

UNSEEN_PAIRS_CTE = """
unseen AS (
    SELECT user_id, news_id FROM (SELECT DISTINCT user_id FROM news_visits), (SELECT DISTINCT news_id FROM news_visits)
    EXCEPT
    SELECT user_id, news_id FROM news_visits
)
"""

HOLDOUTS = """
WITH times AS (
    SELECT user_id, visit_epoch, row_number() OVER (PARTITION BY user_id ORDER BY visit_epoch DESC) AS n
    FROM news_visits QUALIFY n <= 2
)
SELECT user_id, ['validation', 'train_positive'][n] AS holdout, max(seq) AS seq, arg_max(news_id, seq) AS news_id,
       visit_epoch, count(*) AS tied_rows
FROM times JOIN news_visits USING (user_id, visit_epoch) GROUP BY user_id, n, visit_epoch
"""

IMPLICIT_POSITIVES = f"""
SELECT seq, user_id, news_id, visit_epoch FROM news_visits ANTI JOIN ({HOLDOUTS}) USING (user_id, news_id, visit_epoch)
"""

UNSEEN_LISTS = f"""
WITH {UNSEEN_PAIRS_CTE}
SELECT user_id, count(news_id) AS unseen, coalesce(string_agg(news_id, '-' ORDER BY news_id), '') AS news_ids
FROM (SELECT DISTINCT user_id FROM news_visits) LEFT JOIN unseen USING (user_id) GROUP BY user_id
"""

CANDIDATE_PAIRS = f"""
WITH lists AS (
    SELECT line_id, f[1] AS reader, string_split(f[2], '-') AS pieces
    FROM ({feed_fields("candidates", chr(9))}) WHERE len(f) = 2 AND {is_id("f[1]")}
)
SELECT line_id, place::INTEGER AS place, TRY_CAST(reader AS BIGINT) AS user_id, TRY_CAST(piece AS BIGINT) AS news_id
FROM (SELECT line_id, reader, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM lists)
WHERE {is_id("piece")}
"""

UNSEEN_PAIRS_WITH_DETAILS = f"""
WITH {CLEANED_VISITS_CTE}, {UNSEEN_PAIRS_CTE}
SELECT unseen.user_id, news_id, post_ts, news_title, content_chars
FROM unseen
JOIN (SELECT news_id, post_ts, news_title, length(news_content) AS content_chars
      FROM cleaned QUALIFY seq = min(seq) OVER (PARTITION BY news_id)) USING (news_id)
"""
