"""DuckDB reference queries for the feature file readers."""

from clickloom.plans.lines_sql import is_id


def is_number(expr: str) -> str:
    return (
        rf"(regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND coalesce(isfinite(TRY_CAST({expr} AS DOUBLE)), false))"
    )


TOKENS = "[token FOR token IN string_split(raw_line, ' ') IF token <> '']"

SPARSE_EXAMPLES = f"""
WITH lines AS (
    SELECT line_id, layout, tokens[1] AS head, string_split(head, '-') AS ids,
           [string_split(token, ':') FOR token IN tokens[2:]] AS entries,
           [TRY_CAST(entry[1] AS INTEGER) FOR entry IN entries] AS indices
    FROM (SELECT *, {TOKENS} AS tokens FROM example_lines WHERE layout IN ('sparse_labeled', 'sparse_keyed'))
    WHERE len(tokens) > 0 AND NOT starts_with(tokens[1], '#')
),
good AS (
    SELECT line_id, CASE WHEN layout = 'sparse_labeled' THEN TRY_CAST(head AS INTEGER) END AS label,
           CASE WHEN layout = 'sparse_keyed' THEN TRY_CAST(ids[1] AS BIGINT) END AS user_id,
           TRY_CAST(ids[2] AS BIGINT) AS item_id,
           coalesce(max(list_max(indices)) OVER (PARTITION BY layout), 0) AS width,
           [n - 1 FOR n IN indices] AS feature_indices,
           [TRY_CAST(entry[2] AS DOUBLE) FOR entry IN entries] AS feature_values
    FROM lines
    WHERE CASE WHEN layout = 'sparse_labeled' THEN head IN ('0', '1')
               ELSE len(ids) = 2 AND {is_id("ids[1]")} AND {is_id("ids[2]")} END
      AND len(entries) = len([entry FOR entry IN entries
                              IF len(entry) = 2 AND regexp_full_match(entry[1], '[0-9]+') AND {is_number("entry[2]")}])
      AND indices = list_sort(list_distinct([n FOR n IN indices IF n BETWEEN 1 AND 999999]))
)
SELECT lines.line_id, layout, good.line_id IS NOT NULL AS accepted, good.* EXCLUDE (line_id)
FROM lines LEFT JOIN good ON good.line_id = lines.line_id
"""

DENSE_EXAMPLES = f"""
WITH lines AS (
    SELECT line_id, layout, starts_with(layout, 'imported') AS is_imported, string_split(tokens[1], ',') AS head,
           CASE WHEN is_imported THEN head WHEN layout = 'dense_keyed' THEN string_split(head[1], '-') END AS ids,
           CASE WHEN is_imported THEN tokens[-1] WHEN layout = 'dense_labeled' THEN head[1] END AS label_text,
           CASE WHEN is_imported THEN tokens[2:-2] ELSE head[2:] || tokens[2:] END AS numbers
    FROM (SELECT *, {TOKENS} AS tokens FROM example_lines
          WHERE layout IN ('dense_labeled', 'dense_keyed', 'imported_train', 'imported_test'))
),
good AS (
    SELECT line_id, CASE WHEN layout <> 'imported_test' THEN TRY_CAST(label_text AS INTEGER) END AS label,
           TRY_CAST(ids[1] AS BIGINT) AS user_id, TRY_CAST(ids[2] AS BIGINT) AS item_id,
           TRY_CAST(numbers AS DOUBLE[]) AS features
    FROM lines
    WHERE len(head) = 2 AND coalesce(label_text, '0') IN ('0', '1')
      AND (ids IS NULL OR len(ids) = 2 AND {is_id("ids[1]")} AND {is_id("ids[2]")})
      AND len(numbers) = CASE WHEN is_imported THEN 88 ELSE 20 END
      AND len(numbers) = len([n FOR n IN numbers IF {is_number("n")}])
)
SELECT lines.line_id, layout, good.line_id IS NOT NULL AS accepted, good.* EXCLUDE (line_id)
FROM lines LEFT JOIN good ON good.line_id = lines.line_id
"""
