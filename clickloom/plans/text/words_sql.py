"""DuckDB reference queries for the word count jobs."""

WORD_COUNTS = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents) GROUP BY word
"""

FREQUENT_WORDS = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents) GROUP BY word HAVING count(*) >= 2
"""

FREQUENT_WORD_LETTERS = f"""
SELECT letter, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(word, '(?s).')) AS letter FROM ({FREQUENT_WORDS})) GROUP BY letter
"""
