"""User-, item- and category-level features.

Distinct counts are rolled up from the pair table, which has one row per user-item pair. This avoids the row
expansion that ``count_distinct`` would cause on the event log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from clickloom.functions.behavior import USER_ITEM_KEYS, is_behavior
from clickloom.functions.dates import DayRange, to_epoch_hour
from clickloom.operators import feature_blocks as blocks
from clickloom.operators.events import filter_events
from clickloom.operators.pair_features import mean_gap

EVENT_TOTALS = {
    f"{behavior}_n": f"sum({behavior}_n)" for behavior in blocks.FUNNEL_ORDER
}
USER_DISTINCT_ITEMS = {
    f"{behavior}_items": f"count_if({behavior}_n > 0)"
    for behavior in blocks.BUY_SECOND_ORDER
}
USER_RATIOS = {
    f"buy_per_{name}": f"sum(buy_n) / greatest(sum({name}_n), 1)"
    for name in ("click", "fav", "cart")
}
ITEM_DISTINCT_USERS = {
    f"{behavior}_users": f"count_if({behavior}_n > 0)"
    for behavior in blocks.FUNNEL_ORDER
}
ITEM_BUYERS = {
    "buyers_1": "count_if(buy_n = 1)",
    "buyers_2": "count_if(buy_n = 2)",
    "buyers_3": "count_if(buy_n = 3)",
    "buyers_more": "count_if(buy_n > 3)",
}
ITEM_RATIOS = {"buys_per_buyer": "sum(buy_n) / greatest(count_if(buy_n > 0), 1)"}


def count_events(
    log: DataFrame, keys: Sequence[str] = tuple(USER_ITEM_KEYS)
) -> DataFrame:
    """Count click, buy, favourite and cart events per key. Keys with only other behaviour codes get zeros."""
    return blocks.aggregate(blocks.with_event_columns(log), keys, blocks.event_counts())


def user_activity(pair_counts: DataFrame) -> DataFrame:
    """Compute each user's distinct item and event counts by behaviour, and purchases per click, favourite and cart.

    A zero denominator is treated as 1, so three purchases with no cart events give a ``buy_per_cart`` of 3.
    """
    return blocks.aggregate(
        pair_counts, ["user_id"], USER_DISTINCT_ITEMS | EVENT_TOTALS | USER_RATIOS
    )


def item_profile(pair_counts: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each item's distinct user and event counts by behaviour, repeat-purchase stats and mean purchase gap.

    ``log`` must hold the events that ``pair_counts`` was derived from; only its purchases are read.
    """
    return item_profile_from_gaps(pair_counts, purchase_gaps(log, ["item_id"]))


def item_profile_from_gaps(pair_counts: DataFrame, gaps: DataFrame) -> DataFrame:
    """Compute ``item_profile`` from precomputed per-item ``purchase_gaps``."""
    profile = blocks.aggregate(
        pair_counts,
        ["item_id"],
        ITEM_DISTINCT_USERS | EVENT_TOTALS | ITEM_BUYERS | ITEM_RATIOS,
    )
    return profile.join(gaps, "item_id", "left").fillna(0.0, ["gap_hours"])


def purchase_gaps(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean gap in hours between consecutive distinct purchase hours, for each key with a purchase."""
    purchase_hours = (
        log.filter(is_behavior("buy"))
        .select(*keys, to_epoch_hour(col("ts")).alias("hour"))
        .distinct()
    )
    return purchase_hours.groupBy(*keys).agg(
        mean_gap(F.min("hour"), F.max("hour"), count("*")).alias("gap_hours")
    )


def weekly_counts(
    log: DataFrame, keys: Sequence[str], window: DayRange, promo_day: date
) -> DataFrame:
    """Count events in each of the window's last three weeks, excluding the promotion day as an outlier."""
    events = blocks.with_event_columns(filter_events(log, window))
    return blocks.aggregate(
        events, keys, blocks.weekly_counts(window.next_day, promo_day)
    )


def weekday_buys(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count purchases by day of week for every key in ``log``."""
    return blocks.aggregate(blocks.with_event_columns(log), keys, blocks.weekday_buys())


def user_promo_counts(
    log: DataFrame, promo_day: date, require_all: bool = True
) -> DataFrame:
    """Count each user's events on the promotion day. By default, keep only users with all four behaviours."""
    counts = count_events(filter_events(log, DayRange.single(promo_day)), ["user_id"])
    return counts.filter(least(*blocks.event_counts()) > 0) if require_all else counts
