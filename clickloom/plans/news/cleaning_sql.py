"""DuckDB reference queries for the news cleaning jobs."""

from clickloom.plans.lines_sql import feed_fields, is_id


def site_time(epoch: str) -> str:
    return f"make_timestamp(({epoch} + 8 * 3600) * 1000000)"


def publish_time(text: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({text}, '[0-9]{{4}}年[0-9]{{2}}月[0-9]{{2}}日(([01][0-9]|2[0-3]):[0-9]{{2}})?')
                  AND {text} NOT LIKE '0000%'
             THEN try_strptime({text}, ['%Y年%m月%d日%H:%M', '%Y年%m月%d日']) END"""


CLEANED_VISITS_CTE = f"""
parsed AS (SELECT *, {site_time("visit_epoch")} AS visit_ts, {publish_time("post_text")} AS given_ts FROM news_visits),
filled AS (
    SELECT *, coalesce(given_ts, min(visit_ts) FILTER (given_ts IS NULL) OVER (PARTITION BY news_id)) AS filled_ts
    FROM parsed
),
checked AS (
    SELECT *, min(ceil(date_diff('second', filled_ts, visit_ts) / 86400)) OVER article < 0 AS is_repaired,
           min(visit_ts) OVER article AS first_ts
    FROM filled WINDOW article AS (PARTITION BY news_id)
),
cleaned AS (
    SELECT *, CASE WHEN is_repaired THEN first_ts ELSE filled_ts END AS post_ts,
           date_diff('second', post_ts, visit_ts) AS age_seconds, ceil(age_seconds / 86400)::BIGINT AS age_days,
           CASE WHEN is_repaired THEN 'repaired' WHEN given_ts IS NULL THEN 'imputed' ELSE 'given' END AS post_source
    FROM checked
)
"""

PARSED_VISIT_LINES = f"""
WITH lines AS ({feed_fields("visits", chr(9))}),
good AS MATERIALIZED (
    SELECT * FROM lines
    WHERE len(f) = 6 AND {is_id("f[1]")} AND {is_id("f[2]")} AND regexp_full_match(f[3], '[0-9]{{1,10}}')
)
SELECT lines.line_id, good.line_id IS NOT NULL AS accepted, good.f[1]::BIGINT AS user_id, good.f[2]::BIGINT AS news_id,
       {site_time("good.f[3]::BIGINT")} AS visit_ts, {publish_time("good.f[6]")} AS post_ts,
       good.f[4] AS news_title, good.f[5] AS news_content
FROM lines LEFT JOIN good ON good.line_id = lines.line_id
"""

CLEAN_VISITS = f"WITH {CLEANED_VISITS_CTE} SELECT seq, user_id, news_id, visit_ts, post_ts, age_days, post_source FROM cleaned"

REPAIRED_VISITS = f"""
WITH {CLEANED_VISITS_CTE}
SELECT seq, user_id, news_id, filled_ts AS old_post_ts, post_ts AS new_post_ts FROM cleaned WHERE filled_ts <> post_ts
"""

OLDEST_UNDATED_VISITS = f"""
WITH {CLEANED_VISITS_CTE}
SELECT news_id, min(visit_epoch) AS visit_epoch, min(visit_ts) AS visit_ts
FROM parsed WHERE given_ts IS NULL GROUP BY news_id
"""

STALE_VISITS = f"WITH {CLEANED_VISITS_CTE} SELECT seq, user_id, news_id FROM cleaned WHERE age_seconds > 86400"

CLICK_DECAY = f"""
WITH {CLEANED_VISITS_CTE}
SELECT age_days, count(seq) AS visits
FROM range(1, 51) AS ages (age_days) LEFT JOIN cleaned USING (age_days) GROUP BY age_days
"""
