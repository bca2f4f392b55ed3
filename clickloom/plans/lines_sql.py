"""DuckDB SQL fragments shared by the reference queries for the ingestion jobs."""


def feed_fields(feed: str, separator: str) -> str:
    """Build a query that strips the trailing carriage return from each feed line and splits it into the list ``f``."""
    return rf"""
        SELECT line_id, feed, string_split(regexp_replace(raw_line, '\r$', ''), '{separator}') AS f
        FROM landing_lines WHERE feed = '{feed}'
    """


def is_id(expr: str) -> str:
    return f"regexp_full_match({expr}, '[0-9]{{1,18}}')"
