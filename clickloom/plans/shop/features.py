"""Standalone user-item pair, user and item feature tables for exploration and external models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.behavior import USER_ITEM_KEYS
from clickloom.functions.dates import DayRange
from clickloom.operators import entity_features, pair_features
from clickloom.operators.events import filter_events, filter_through_day
from clickloom.plans.shop.season import (
    PROMO_DAY,
    TEST_DAY,
    TRAIN_DAY,
    WINDOW_DAYS,
    read_log,
)
from clickloom.task_size import with_small_tasks


@with_small_tasks("behavior_log", store=True)
def pair_activity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pair's event and active-day counts per behaviour, and its conversion rate, over the full log."""
    return pair_features.pair_activity(read_log(spark, source))


def pair_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the conversion rate (purchases per click) of every clicked pair over the full log."""
    counts_df = entity_features.count_events(
        filter_events(read_log(spark, source), behaviors=["click", "buy"])
    )
    return pair_features.filter_clicked_pairs(counts_df).select(
        *USER_ITEM_KEYS, pair_features.conversion_rate().alias("conversion")
    )


def daily_item_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank clicked items per user and day by click count and by favourite count to measure relative interest."""
    return pair_features.daily_ranks(read_log(spark, source))


@with_small_tasks("behavior_log", store=True)
def pair_trailing_counts(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TEST_DAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count each pair's events per behaviour in the 1, 2, 3, 7 and 14 days before the target day."""
    return pair_features.trailing_counts(
        read_log(spark, source), DayRange.before(target_day, window_days)
    )


@with_small_tasks("behavior_log", store=True)
def pair_weekday_buys(spark: SparkSession, source: str) -> DataFrame:
    """Count each pair's purchases by day of week."""
    return entity_features.weekday_buys(read_log(spark, source), USER_ITEM_KEYS)


@with_small_tasks("behavior_log", store=True)
def pair_recency_flags(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TEST_DAY,
    require_purchase: bool = True,
) -> DataFrame:
    """Compute each pair's pending actions, click recency and mean purchase gap from events before the target day."""
    history_df = filter_through_day(read_log(spark, source), target_day - timedelta(1))
    return pair_features.pair_recency(history_df, target_day, require_purchase)


def behavior_timelines(spark: SparkSession, source: str) -> DataFrame:
    """Collect the distinct event hours for each pair and behaviour."""
    return pair_features.behavior_timelines(read_log(spark, source))


def user_activity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's distinct item counts, event counts and conversion rates by behaviour."""
    return entity_features.user_activity(
        entity_features.count_events(read_log(spark, source))
    )


def user_weekly_counts(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
    promo_day: date = PROMO_DAY,
) -> DataFrame:
    """Count each user's behaviours in each of the three weeks before the target day, excluding the promotion day."""
    window = DayRange.before(target_day, window_days)
    return entity_features.weekly_counts(
        read_log(spark, source), ["user_id"], window, promo_day
    )


def user_promo_counts(
    spark: SparkSession,
    source: str,
    *,
    promo_day: date = PROMO_DAY,
    require_all: bool = True,
) -> DataFrame:
    """Count promotion-day events per user and behaviour, by default only for users with all four behaviours."""
    return entity_features.user_promo_counts(
        read_log(spark, source), promo_day, require_all
    )


def item_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each item's distinct user counts, event counts, repeat purchase metrics and mean purchase gap."""
    events_df = read_log(spark, source)
    return entity_features.item_profile(
        entity_features.count_events(events_df), events_df
    )


def item_weekly_counts(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
    promo_day: date = PROMO_DAY,
) -> DataFrame:
    """Count each item's behaviours in each of the three weeks before the target day, excluding the promotion day."""
    window = DayRange.before(target_day, window_days)
    return entity_features.weekly_counts(
        read_log(spark, source), ["item_id"], window, promo_day
    )
