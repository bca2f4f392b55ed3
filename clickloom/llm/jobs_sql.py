"""DuckDB reference queries for the parts of the corpus jobs expressible in SQL. Tests compare job output to them."""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

BASE_QUALITY_STATISTICS_SQL = f"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '{WORD_PATTERN}') AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM documents
), windows AS (
    SELECT row, unnest(range(1, len(words) - 6)) AS start,
        unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS phrase
    FROM split
), repeated AS (
    SELECT row, start FROM windows QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1
), covered AS (
    SELECT row, count(DISTINCT place) AS places
    FROM (SELECT row, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row)
"""

BM25_TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', 0, item_id, text FROM benchmark
), counted AS (
    SELECT kind, row, id, term, count(*) AS tf
    FROM (
        SELECT kind, row, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    ) GROUP BY ALL
), postings AS (
    SELECT row, id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY row) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE kind = 'document'
), corpus AS (
    SELECT count(DISTINCT row) AS docs, sum(tf) AS terms FROM postings
), scored AS (
    SELECT item.id AS item_id, doc_id, sum(
        item.tf * floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * postings.tf) // (1000 * postings.tf + 12 * (75 + (25 * n * docs) // terms)))
    )::BIGINT AS score
    FROM counted item JOIN postings USING (term), corpus
    WHERE kind = 'item' GROUP BY item.id, postings.row, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""
