"""DuckDB reference query for assembling matrix row vectors."""

ROW_VECTORS = """
WITH entries AS (SELECT * FROM matrix_entries WHERE col_id >= 0 AND isfinite(entry_value)),
cells AS (
    SELECT row_id, col_id, coalesce(sum(entry_value), 0) AS cell
    FROM (SELECT row_id, unnest(range((SELECT max(col_id) + 1 FROM entries))) AS col_id
          FROM (SELECT DISTINCT row_id FROM entries))
    LEFT JOIN entries USING (row_id, col_id) GROUP BY row_id, col_id
)
SELECT row_id, list(cell ORDER BY col_id) AS row_values FROM cells GROUP BY row_id
"""
