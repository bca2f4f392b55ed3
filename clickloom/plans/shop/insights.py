"""Behaviour log analytics: purchase timing, click-to-purchase delay and geolocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.concurrency import run_concurrently
from clickloom.functions.behavior import USER_ITEM_KEYS, is_behavior
from clickloom.functions.dates import DayRange
from clickloom.operators import geo, sketches
from clickloom.operators.entity_features import weekday_buys
from clickloom.operators.events import (
    add_calendar_columns,
    make_catalog_filter,
    distinct_pairs,
    filter_events,
    restrict_to_catalog,
)
from clickloom.operators.joins import join_lookup
from clickloom.operators.pair_features import click_to_buy_delays
from clickloom.plans.shop.season import (
    PROMO_DAY,
    TEST_DAY,
    TRAIN_DAY,
    WINDOW_DAYS,
    read_catalog,
    read_log,
)
from clickloom.sources.tables import write_table
from clickloom.sources.text import export_delimited
from clickloom.task_size import with_small_tasks
from clickloom.workspace import materialize, output_folder


def filter_buys_with_calendar(
    spark: SparkSession,
    source: str,
    *,
    target_day: date = TEST_DAY,
    days: int = 14,
    promo_day: date = PROMO_DAY,
) -> DataFrame:
    """Return purchases in the window before the target day with calendar columns, excluding the promotion day."""
    purchases_df = filter_events(
        read_log(spark, source),
        DayRange.before(target_day, days),
        ["buy"],
        skip_days=[promo_day],
    )
    return add_calendar_columns(
        purchases_df.select(*USER_ITEM_KEYS, "category_id", "ts"), target_day
    )


def click_to_buy_hours(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the hours from first click to purchase, for sizing the feature lookback window."""
    delays_df = click_to_buy_delays(read_log(spark, source))
    return export_delimited(
        delays_df,
        f"{output_folder(spark, output, 'click_to_buy_hours')}/buy_delays",
        ",",
    )


def approx_buy_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of the hours from first click to purchase, per purchase date."""
    return sketches.daily_delay_quantiles(click_to_buy_delays(read_log(spark, source)))


def category_weekday_buys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count each category's purchases by day of week to show weekly seasonality."""
    counts_df = weekday_buys(
        filter_events(read_log(spark, source), behaviors=["buy"]), ["category_id"]
    )
    return export_delimited(
        counts_df,
        f"{output_folder(spark, output, 'category_weekday_buys')}/weekday_buys",
        ",",
    )


def approx_category_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users and items per category and behaviour from stored daily sketches.

    Sketches are written to ``daily_sketches``, so ``merge_reach`` can merge any date range without rescanning the log.
    """
    sketches_df = sketches.daily_reach_sketches(read_log(spark, source))
    output_dir = output_folder(spark, output, "approx_category_reach")
    return sketches.merge_reach(
        write_table(sketches_df, f"{output_dir}/daily_sketches")
    )


@with_small_tasks("behavior_log", store=True)
def user_geohash_prefix(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each user's location as the longest geohash prefix shared by two of their events."""
    return geo.shared_prefixes(read_log(spark, source), "user_id")


@with_small_tasks("behavior_log")
def fill_item_geohash(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing catalog geohashes from the user geohashes on each item's events."""
    output_dir = output_folder(spark, output, "fill_item_geohash")
    catalog_df = read_catalog(spark, source)
    geotagged_df = read_log(spark, source).filter(~geo.is_blank("user_geohash"))
    imputation_events_df = restrict_to_catalog(
        geotagged_df, catalog_df.filter(geo.is_blank("item_geohash"))
    )
    prefixes_df = write_table(
        geo.shared_prefixes(imputation_events_df, "item_id"),
        f"{output_dir}/item_prefixes",
    )
    return write_table(
        geo.fill_item_geohashes(catalog_df, prefixes_df), f"{output_dir}/filled_catalog"
    )


def build_geo_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
    share: float = 0.8,
) -> DataFrame:
    """Compute each user's purchase area, each item's buyer area and the user-item proximity of each catalog pair.

    An area is the smallest geohash cell covering ``share`` of the geotagged purchases (or buyers, for items) in the
    window before the target day.
    """
    output_dir = output_folder(spark, output, "build_geo_features")
    catalog_df = read_catalog(spark, source)
    events_df = filter_events(
        read_log(spark, source), DayRange.before(target_day, window_days)
    )
    catalog_filter = make_catalog_filter(catalog_df)
    geotagged_df = events_df.filter(is_behavior("buy") & ~geo.is_blank("user_geohash"))
    purchases_df = materialize(
        catalog_filter(geotagged_df.select(*USER_ITEM_KEYS, "user_geohash"))
    )
    pairs_df, user_areas_df, buyer_areas_df = run_concurrently(
        spark,
        lambda: materialize(catalog_filter(events_df, distinct_pairs)),
        lambda: write_table(
            geo.user_areas(purchases_df, share), f"{output_dir}/user_areas"
        ),
        lambda: write_table(
            geo.buyer_areas(purchases_df, share), f"{output_dir}/buyer_areas"
        ),
    )
    joined_df = join_lookup(
        join_lookup(pairs_df, user_areas_df, ["user_id"], "left"),
        buyer_areas_df,
        ["item_id"],
        "left",
        pairs_df,
    )
    pair_areas_df = materialize(
        joined_df.select(*USER_ITEM_KEYS, "user_area", "buyer_area")
    )
    return write_table(
        geo.with_nearest_place(
            pair_areas_df, geo.item_places(catalog_df, buyer_areas_df)
        ),
        f"{output_dir}/geo_features",
    )
