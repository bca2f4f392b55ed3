"""DuckDB reference queries for the table maintenance jobs."""

CURRENT_CELLS = """
SELECT row_key, col_family, coalesce(qualifier, '') AS qualifier, cell_value, seq
FROM cell_puts QUALIFY seq = max(seq) OVER (PARTITION BY row_key, col_family, coalesce(cell_puts.qualifier, ''))
"""

LIVE_ROWS_IN_RANGE = f"""
WITH cells AS ({CURRENT_CELLS})
SELECT row_key, col_family, qualifier, cell_value
FROM cells
WHERE row_key >= '4' AND row_key < 'c'
  AND row_key IN (SELECT row_key FROM cells WHERE col_family = 'state' AND qualifier = '' AND cell_value = 'live')
"""

TABLE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
           count(DISTINCT {key}) AS distinct_keys, count(*) - count({key}) AS null_keys
    FROM {table}
    """
    for table, keys in {
        "behavior_log": ("user_id", "item_id", "category_id"),
        "item_catalog": ("item_id", "category_id"),
        "news_visits": ("user_id", "news_id"),
        "movie_ratings": ("user_id", "movie_id"),
    }.items()
    for key in keys
)
