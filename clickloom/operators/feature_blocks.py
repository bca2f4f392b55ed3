"""Feature blocks: named SQL aggregates over events, which can be combined in one ``groupBy``.

The log is scanned and shuffled once per table, regardless of the number of features. Every aggregate has a small
fixed-size buffer, so rows are partially aggregated before the shuffle and hot users or items do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_date

from clickloom.functions.behavior import BEHAVIOR_CODES, is_behavior, event_day
from clickloom.functions.dates import WEEKDAYS, to_epoch_day, to_epoch_hour

FeatureBlock = Mapping[str, str]

# The two behaviour orderings used in feature tables. They determine each feature's position in exported files.
FUNNEL_ORDER = ("click", "fav", "cart", "buy")
BUY_SECOND_ORDER = ("click", "buy", "fav", "cart")

TRAILING_SPANS = (1, 2, 3, 7, 14)
WEEKS = (1, 2, 3)

# ``active_days`` tracks dates in a bigint bitmask, one bit per day.
DAYS_PER_MASK = 64


def aggregate(df: DataFrame, keys: Sequence[str], block: FeatureBlock) -> DataFrame:
    """Group by ``keys`` and compute the block's feature columns."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in block.items())
    )


def with_event_columns(log: DataFrame) -> DataFrame:
    """Add the columns that feature blocks reference: ``is_<behaviour>``, ``day``, ``day_no`` and ``hour_no``."""
    day = event_day(log)
    flags = {f"is_{behavior}": is_behavior(behavior) for behavior in BEHAVIOR_CODES}
    return log.withColumns(
        {
            **flags,
            "day": day,
            "day_no": unix_date(day),
            "hour_no": to_epoch_hour(col("ts")),
        }
    )


def event_counts(behaviors: Sequence[str] = BUY_SECOND_ORDER) -> dict[str, str]:
    """Count events per behaviour, including duplicates."""
    return {f"{behavior}_n": f"count_if(is_{behavior})" for behavior in behaviors}


def active_days(behaviors: Sequence[str] = BUY_SECOND_ORDER) -> dict[str, str]:
    """Count distinct dates per behaviour. A group's events must fall within ``DAYS_PER_MASK`` consecutive days."""
    day_bit = f"shiftleft(1L, pmod(day_no, {DAYS_PER_MASK}))"
    return {
        f"{behavior}_days": f"bigint(bit_count(bit_or(if(is_{behavior}, {day_bit}, 0L))))"
        for behavior in behaviors
    }


def trailing_counts(target_day: date) -> dict[str, str]:
    """Count events per behaviour in the 1, 2, 3, 7 and 14 days before ``target_day``."""
    return {
        f"{behavior}_last{span}": f"count_if(is_{behavior} AND {_days_before(target_day, 1, span)})"
        for behavior in BUY_SECOND_ORDER
        for span in TRAILING_SPANS
    }


def weekly_counts(target_day: date, skip_day: date) -> dict[str, str]:
    """Count events per behaviour in each of the three weeks before ``target_day``, excluding ``skip_day``."""
    return {
        f"{behavior}_week{week}": (
            f"count_if(is_{behavior} AND day_no != {to_epoch_day(skip_day)} "
            f"AND {_days_before(target_day, 7 * week - 6, 7 * week)})"
        )
        for behavior in BUY_SECOND_ORDER
        for week in WEEKS
    }


def weekday_buys() -> dict[str, str]:
    """Count purchases per day of the week, from Monday to Sunday."""
    return {
        f"buys_{name}": f"count_if(is_buy AND weekday(day) = {index})"
        for index, name in enumerate(WEEKDAYS)
    }


def last_hours(behaviors: Sequence[str]) -> dict[str, str]:
    """Find the epoch hour of each behaviour's latest event, or null if there is none."""
    return {
        f"last_{behavior}": f"max(if(is_{behavior}, hour_no, NULL))"
        for behavior in behaviors
    }


def _days_before(target_day: date, min_days: int, max_days: int) -> str:
    return f"day_no BETWEEN {to_epoch_day(target_day) - max_days} AND {to_epoch_day(target_day) - min_days}"
