"""Shared DuckDB SQL fragments for the shop jobs' reference queries."""

BEHAVIOR_CODES = {"click": 1, "fav": 2, "cart": 3, "buy": 4}
FUNNEL_ORDER = ("click", "fav", "cart", "buy")
BUY_SECOND_ORDER = ("click", "buy", "fav", "cart")

LOG_CTE = """
log AS (SELECT *, ts::DATE AS event_day, date_trunc('hour', ts) AS event_hour FROM behavior_log),
catalog_log AS (SELECT * FROM log WHERE item_id IN (SELECT item_id FROM item_catalog))
"""

EVALUATION_METRICS = """
CASE WHEN hits = 0 THEN 0 ELSE hits / predicted END AS precision_rate,
CASE WHEN hits = 0 THEN 0 ELSE hits / actual END AS recall_rate,
CASE WHEN hits = 0 THEN 0 ELSE 2 * hits / (predicted + actual) END AS f1
"""

WEEKDAY_BUYS = ", ".join(
    f"count(*) FILTER (behavior = 4 AND isodow(ts) = {iso_weekday}) AS buys_{name}"
    for iso_weekday, name in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), 1
    )
)


def count_per_behavior(expression: str, suffix: str, behaviors: tuple[str, ...]) -> str:
    """Build a select list with one count per behaviour, aliased as ``<behaviour>_<suffix>``."""
    return ", ".join(
        f"count({expression}) FILTER (behavior = {BEHAVIOR_CODES[name]}) AS {name}_{suffix}"
        for name in behaviors
    )


def trailing_count_exprs(target_day: str) -> dict[str, str]:
    """Return the 20 count expressions for trailing windows before ``target_day``, keyed by column name."""
    return {
        f"{name}_last{days}": f"count(*) FILTER (behavior = {BEHAVIOR_CODES[name]} AND event_day >= DATE '{target_day}' - {days})"
        for name in BUY_SECOND_ORDER
        for days in (1, 2, 3, 7, 14)
    }


def alias_columns(columns: dict[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())


def bought_on(day: str, pairs_table: str) -> str:
    """Build a predicate that checks whether the current user-item pair in ``pairs_table`` has a purchase on ``day``."""
    return f"""EXISTS (
        SELECT 1 FROM log AS buy
        WHERE buy.behavior = 4 AND buy.event_day = DATE '{day}'
          AND buy.user_id = {pairs_table}.user_id AND buy.item_id = {pairs_table}.item_id)"""
