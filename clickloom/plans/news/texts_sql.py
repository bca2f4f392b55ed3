"""DuckDB SQL reference queries for the article text jobs."""

ARTICLE_REGIONS = """
SELECT news_id,
       coalesce(array_to_string((SELECT list_sort(list(DISTINCT code)) FROM region_terms
                                 WHERE term <> '' AND contains(news_content, term)), '-'), '') AS region_codes
FROM news_visits WHERE seq IN (SELECT min(seq) FROM news_visits GROUP BY news_id)
"""

DISTINCT_TEXTS = """
SELECT 'title' AS text_kind, coalesce(news_title, '') AS body FROM news_visits
UNION
SELECT 'content', coalesce(news_content, '') FROM news_visits
"""

LEXICON_PATTERN_CTE = """
alternatives AS (
    SELECT string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC, word) AS longest_first
    FROM (SELECT DISTINCT word FROM lexicon WHERE word <> '')
)
"""

WORD_FILTER = r"""
word NOT IN (SELECT word FROM lexicon WHERE is_stop OR tag IN ('x', 'zg', 'uj', 'ul', 'e', 'd', 'uz', 'y', 'w', 'en'))
AND NOT starts_with(word, chr(127))
AND NOT regexp_full_match(word, '[a-zA-Z0-9\s\vμξγπрукнвш]|\d\d|\d*%|\d*\.\d*%?')
"""

VOCABULARY = f"""
WITH {LEXICON_PATTERN_CTE},
words AS (
    SELECT DISTINCT text_kind, unnest(regexp_extract_all(body, longest_first)) AS word
    FROM ({DISTINCT_TEXTS}), alternatives
)
SELECT text_kind, word, row_number() OVER (PARTITION BY text_kind ORDER BY word) - 1 AS word_id
FROM words WHERE {WORD_FILTER}
"""

TAGGED_WORDS = rf"""
WITH {LEXICON_PATTERN_CTE},
texts AS (
    SELECT 'title' AS text_kind, min(seq) AS first_seq, news_title AS body FROM news_visits GROUP BY ALL
    UNION ALL
    SELECT 'content', min(seq), news_content FROM news_visits GROUP BY ALL
),
pieces AS (
    SELECT text_kind, first_seq, unnest(cut) AS piece, generate_subscripts(cut, 1) AS number
    FROM (SELECT *, regexp_extract_all(body, concat(longest_first || '|', '(?s:.)')) AS cut FROM texts, alternatives)
),
placed AS (
    SELECT *, 1 + sum(length(piece)) OVER so_far - length(piece) AS start_at,
           count(*) FILTER (listed OR NOT is_letter) OVER so_far AS run
    FROM (SELECT *, piece IN (SELECT word FROM lexicon) AS listed, regexp_full_match(piece, '\pL') AS is_letter
          FROM pieces)
    WINDOW so_far AS (PARTITION BY text_kind, first_seq ORDER BY number)
),
words AS (
    SELECT text_kind, first_seq, min(start_at)::INTEGER AS start_at, string_agg(piece, '' ORDER BY number) AS word,
           listed
    FROM placed WHERE listed OR is_letter GROUP BY text_kind, first_seq, run, listed
)
SELECT words.*, coalesce(tags, []) AS tags, {WORD_FILTER} AND word NOT IN ('ê', 'é', 'è', 'á', 'à', 'í', 'ü', 'ú') AS kept
FROM words LEFT JOIN (SELECT word, list_sort(list_distinct(list(tag))) AS tags FROM lexicon GROUP BY word) USING (word)
"""

READER_INTERESTS = f"""
WITH {LEXICON_PATTERN_CTE},
reads AS (
    SELECT user_id, 'title' AS text_kind, news_title AS body FROM news_visits
    UNION ALL
    SELECT user_id, 'content', news_content FROM news_visits
),
words AS (
    SELECT text_kind, md5(body) AS digest, unnest(regexp_extract_all(body, longest_first)) AS word
    FROM ({DISTINCT_TEXTS}), alternatives
)
SELECT *, occurrences * ln((SELECT count(DISTINCT user_id) FROM news_visits)
                           / count(*) OVER (PARTITION BY text_kind, word)) AS weight
FROM (SELECT text_kind, user_id, word, word_id, count(*) AS occurrences
      FROM (SELECT user_id, text_kind, md5(body) AS digest FROM reads)
      JOIN words USING (text_kind, digest) JOIN ({VOCABULARY}) USING (text_kind, word) GROUP BY ALL)
"""

CONCATENATED_TEXTS = """
string_agg(coalesce(news_title, ''), '   ' ORDER BY seq) AS titles,
string_agg(coalesce(news_content, ''), '   ' ORDER BY seq) AS contents
"""

READER_TEXT_PROFILES = (
    f"SELECT user_id, {CONCATENATED_TEXTS} FROM news_visits GROUP BY user_id"
)

READER_TEXT_SEGMENTS = f"""
SELECT user_id, segment, {CONCATENATED_TEXTS}
FROM (SELECT *, (dense_rank() OVER (PARTITION BY user_id ORDER BY seq) - 1) // 10000 AS segment FROM news_visits)
GROUP BY user_id, segment
"""
